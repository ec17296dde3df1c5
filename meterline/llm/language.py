"""Language identification with string kernels.

Two texts are as alike as the sets of 1- to 3-byte n-grams present in them overlap (a blended
spectrum of presence). Each text is compared with a few landmark texts of every language, and a
one-versus-rest kernel ridge regression on the Nyström features of these landmarks gives a score
for each language. Scoring is two matrix products for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.shingles import chunks, text_bytes
from meterline.llm.tables import keeps_columns
from meterline.session import read_table

#: Labelled texts of each language that the model is fitted on, and how many of them are landmarks.
SAMPLE = 512
LANDMARKS = 48
#: Cells that n-grams are hashed to.
CELLS = 1 << 14
#: Texts whose cells are held at once (64 kB each).
_ROWS = 128
_RIDGE = 1e-3
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For ranges of rows: the first row, and for each row the cells that hold one of its n-grams."""
    data, offsets = text_bytes(texts)
    ranges = ((a, min(a + _ROWS, last)) for first, last in chunks(offsets) for a in range(first, last, _ROWS))
    for first, last in ranges:
        raw = _LOWER[data[offsets[first] : offsets[last]]]
        codes, cells = np.zeros(len(raw), np.uint32), []
        for n in range(3):
            codes = codes[: len(raw) - n] * np.uint32(257) + raw[n:] + np.uint32(1) if n else raw + np.uint32(1)
            cells.append((codes * np.uint32(2654435761)) >> np.uint32(18))
        present = np.zeros((last - first, CELLS), np.float32)
        ends = offsets[first : last + 1] - offsets[first]
        for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            for n in range(3):
                present[row, cells[n][a : max(a, b - n)]] = 1
        yield first, present


def _kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both counts."""
    sizes = np.sqrt(np.outer(present.sum(1), landmarks.sum(1)))
    return (present @ landmarks.T) / np.maximum(sizes, 1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, present in _presence(batch["text"]):
            rows = [x.tobytes() for x in np.packbits(present.astype(bool), axis=1)]
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(first, len(rows)), pa.array(rows)], ["lang", "present"])


class LanguageModel:
    """Fitted on the columns ``doc_id``, ``text`` and ``lang`` of ``labelled``.

    At most ``SAMPLE`` texts of each language are used, taken by a hash of doc_id; rows without a
    language or text are left out. Without any labelled text every prediction is ``und``.
    """

    def __init__(self, labelled: DataFrame) -> None:
        usable = labelled.where("lang is not null and doc_id is not null and text <> ''")
        chosen = usable.selectExpr("doc_id", "row_number() over (partition by lang order by xxhash64(doc_id), doc_id) as turn").where(F.col("turn") <= SAMPLE)
        ids = [x.doc_id for x in chosen.select("doc_id").collect()]
        sample = usable.where(F.col("doc_id").isin(ids)).select("lang", "text").mapInArrow(_packed, "lang string, present binary").toPandas()
        sample = sample.sort_values(["lang", "present"], ignore_index=True)
        self.languages = sorted(sample["lang"].unique())
        if not self.languages:
            return
        present = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in sample["present"]]), axis=1).astype(np.float32)
        self.landmarks = present[(sample.groupby("lang").cumcount() < LANDMARKS).to_numpy()]
        values, vectors = np.linalg.eigh(_kernel(self.landmarks, self.landmarks).astype(float))
        kept = values > 1e-6 * values[-1]
        nystrom = vectors[:, kept] / np.sqrt(values[kept])
        features = _kernel(present, self.landmarks) @ nystrom
        targets = np.where(sample["lang"].to_numpy()[:, None] == np.array(self.languages)[None], 1.0, -1.0)
        # Languages with fewer texts count as much as the others.
        weight = 1 / sample.groupby("lang")["lang"].transform("size").to_numpy(float)[:, None]
        gram = features.T @ (features * weight) + _RIDGE * np.eye(features.shape[1]) / len(features)
        self.weights = (nystrom @ np.linalg.solve(gram, features.T @ (targets * weight))).astype(np.float32)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's columns before ``text``, then its best language and that language's score."""
        for batch in batches:
            best, scores = np.zeros(len(batch), int), np.zeros(len(batch))
            for first, present in _presence(batch["text"]):
                values = _kernel(present, self.landmarks) @ self.weights
                best[first : first + len(values)] = values.argmax(1)
                scores[first : first + len(values)] = np.clip((values.max(1) + 1) / 2, 0, 1)
            names = pa.array(self.languages).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names, pa.array(scores)], [*batch.schema.names[:-1], "best", "value"])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept for testing, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 if the text is null or
    has no letter. ``score`` is from 0 to 1, higher where the model is surer. Other columns are
    ignored; repeated rows get equal results.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = docs.select("doc_id", _has_letter(F.col("text")).alias("letters"), "text").mapInArrow(model.score, "doc_id long, letters boolean, best string, value double")
    return scored.select("doc_id", F.when(F.col("letters"), F.col("best")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("value")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    test = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, LanguageModel(docs.where(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def language_of(model: LanguageModel) -> Column:
    """A function from a text column to each text's best language, for any text."""

    @F.arrow_udf(T.StringType())
    def best(texts: pa.Array) -> pa.Array:
        (scored,) = model.score(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
        return scored.column("best")

    return best


@keeps_columns
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` without the texts that have no language, each with its language in ``lang``.

    The languages are learned from the rows that have one; those without get the one that the model
    finds. Null texts and texts without a letter go. With ``keep``, texts go too that the model finds in
    another language, whatever their ``lang`` says. If no row has a language, letters alone decide, and
    ``lang`` stays null. Repeated rows are treated alike, and rows without a doc_id like all others.
    """
    docs = docs.where(_has_letter(F.col("text")))
    model = LanguageModel(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    if not model.languages:
        return docs
    found = docs.withColumn("found_lang", language_of(model)("text"))
    kept = found if keep is None else found.where(F.col("found_lang").isin(keep))
    return kept.withColumn("lang", F.coalesce("lang", "found_lang")).drop("found_lang")

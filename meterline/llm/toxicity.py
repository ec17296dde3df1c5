"""Toxicity scores from weak supervision.

Words and word beginnings that labelled toxic texts hold far more often than others become a
lexicon, split into many voters. A generative label model then estimates, without the labels, how
often each voter is right and which voters err together, and gives every sampled text a posterior
probability. A linear classifier trained on these posteriors scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.language import held_out
from meterline.llm.shingles import words
from meterline.session import read_table

#: Labelled texts of either kind that voters and classifier are learned from, taken by a hash of doc_id.
SAMPLE = 8000
#: Entries of the lexicon, and the voters that they are dealt to.
ENTRIES = 768
VOTERS = 16
#: Whole words, and their first 4, 5 and 6 bytes.
_HEADS = (None, 4, 5, 6)


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of all words and word beginnings."""
    for head in _HEADS:
        for first, hashes, begins in words(texts, head):
            yield np.repeat(np.arange(first, first + len(begins) - 1), np.diff(begins)), hashes ^ np.uint64(head or 0)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term the toxic and other texts that hold it, within each batch."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        found = list(_terms(batch["text"]))
        pairs = np.unique(np.rec.fromarrays([np.concatenate([x[1] for x in found]), np.concatenate([x[0] for x in found])], names="term,row"))
        terms, at = np.unique(pairs.term, return_inverse=True)
        hits = np.bincount(at, toxic[pairs.row], len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(hits), pa.array(np.bincount(at, minlength=len(terms)) - hits)], ["term", "toxic", "other"])


def _present(texts: pa.Array, entries: np.ndarray) -> np.ndarray:
    """Which of the sorted ``entries`` each text holds."""
    present = np.zeros((len(texts), len(entries)), bool)
    for rows, hashes in _terms(texts):
        at = np.minimum(np.searchsorted(entries, hashes), len(entries) - 1)
        hit = entries[at] == hashes
        present[rows[hit], at[hit]] = True
    return present


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The posterior probability that each row is positive, from 0/1 ``votes`` (rows x voters).

    Expectation maximisation of each voter's hit and false-alarm rate and of the share of positive
    rows. Voters whose errors go together within the estimated classes share their weight: each
    counts as one over the sum of its absolute error correlations.
    """
    posterior = np.clip(votes.mean(1) * 2, 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        hit = (posterior @ votes + 1) / (posterior.sum() + 2)
        alarm = np.minimum(((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 2), hit)
        errors = votes - np.outer(posterior, hit) - np.outer(1 - posterior, alarm)
        spread = np.sqrt((errors**2).mean(0)) + 1e-9
        together = np.abs(errors.T @ errors / len(errors)) / np.outer(spread, spread)
        weight = 1 / np.where(together > 0.2, together, 0).sum(1).clip(1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(hit / alarm)) + (1 - votes) @ (weight * np.log((1 - hit) / (1 - alarm)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _linear(features: np.ndarray, targets: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression on probabilities, with the intercept last, by accelerated gradient steps."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    step = 4 / (np.linalg.eigvalsh(x.T @ x / len(x))[-1] + 1e-6)
    now = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - targets) / len(x)
        new = ahead - step * (slope + 1e-5 * ahead)
        ahead, now = new + i / (i + 3) * (new - now), new
    return now


class ToxicityModel:
    """Learned from the texts of ``docs`` (``doc_id``, ``text``) with a row in ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1, and null texts, are left out.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame) -> None:
        texts = docs.where("text is not null").select("doc_id", "text")
        usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(texts.select("doc_id"), "doc_id", "left_semi")
        turn = "row_number() over (partition by toxic order by xxhash64(doc_id), doc_id) as turn"
        # Only ids are shuffled; the chosen ones, at most SAMPLE of either kind, go to where the texts are.
        chosen = usable.selectExpr("doc_id", "toxic", turn).where(F.col("turn") <= SAMPLE).select("doc_id", "toxic")
        sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
        totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
        counts = sample.mapInArrow(_counts, "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        # Shares of the toxic and of the other texts that hold a term; innocent terms are no evidence.
        toxic, other = F.col("toxic") / max(totals["toxic"], 1), F.col("other") / max(totals["all"] - totals["toxic"], 1)
        top = counts.where("toxic >= 3").where(other * 100 <= toxic).orderBy(F.desc("toxic"), "other", "term").limit(ENTRIES).toPandas()
        terms = top["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        self.entries = terms[order]
        if not len(terms):
            return
        packed = sample.select("text").mapInArrow(self._packed, "present binary").toPandas()["present"]
        present = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in packed]), axis=1)[:, : len(terms)].astype(float)
        voter = order % VOTERS
        votes = np.column_stack([present[:, voter == v].max(1) for v in range(VOTERS) if (voter == v).any()])
        self.weights = _linear(present, label_model(votes))

    def _packed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in np.packbits(_present(batch["text"], self.entries), axis=1)], pa.binary())], ["present"])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = _present(batch["text"], self.entries) @ self.weights[:-1] + self.weights[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is from 0 to 1, higher where the text is likelier toxic; null and empty texts get the
    score of a text without any entry of the lexicon. ``predicted`` is 1 from a score of 0.5.
    Without toxic examples every score is 0. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    scored = rows.mapInArrow(model.score, "doc_id long, score double") if len(model.entries) else rows.select("doc_id", F.lit(0.0).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learned from four fifths of its ``labels``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    test = held_out(F.col("doc_id"), 5, 0)
    return score_toxicity(docs, ToxicityModel(docs, labels.where(~test))).select("doc_id", test.alias("held_out"), "score", "predicted")

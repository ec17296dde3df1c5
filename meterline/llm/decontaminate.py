"""Documents that hold benchmark passages, found by latent semantic retrieval and checked in full.

Benchmark items are cut into passages and weighed by TF-IDF, with document frequencies from the
whole corpus. A randomised SVD of these vectors gives a latent space in which every window of every
document is compared with all passages by cosine. Candidates are confirmed by the longest common
subsequence of words, or, for looser paraphrases, by a shorter one together with the passage's
closing words, which hold the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.shingles import words
from meterline.llm.tables import keeps_columns, rows_without, written
from meterline.session import read_table

#: Words of a benchmark passage at most; those with fewer than ``LEAST_WORDS`` prove no leak.
PASSAGE_WORDS = 64
LEAST_WORDS = 8
#: Dimensions of the latent space.
RANK = 256
#: Passages that are searched for in one pass over the documents; further ones take further passes.
#: With more passages than dimensions, exact copies could fall below ``COSINE``.
BLOCK = RANK
#: Words of a document window, and from one window to the next.
WINDOW, STEP = 32, 16
#: Least cosine of a candidate; least share of a passage's words, in order, for a leak, and with its answer.
COSINE, COPIED, PARAPHRASED = 0.35, 0.7, 0.5
ANSWER_WORDS = 4


def _passages(benchmark: DataFrame) -> DataFrame:
    """``item_id, terms`` for each passage, with the hashes of its words in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, terms = [], []
            for first, hashes, begins in words(batch["text"]):
                for row, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True), first):
                    parts = max(1, -(-(b - a) // PASSAGE_WORDS))
                    for part in np.array_split(hashes[a:b].view(np.int64), parts):
                        if len(part) >= LEAST_WORDS:
                            ids.append(batch["item_id"][row].as_py())
                            terms.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    found = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, terms array<long>")
    return found.groupBy("terms").agg(F.min("item_id").alias("item_id"))


class LatentPassages:
    """The latent space of up to ``BLOCK`` passages, and the search for them in document texts."""

    def __init__(self, passages: DataFrame, docs: DataFrame) -> None:
        rows = passages.toPandas()
        self.items = rows["item_id"].to_numpy()
        self.terms = [np.asarray(x, np.int64).view(np.uint64) for x in rows["terms"]]
        self.vocabulary = np.unique(np.concatenate(self.terms))
        counts = docs.mapInArrow(self._document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        seen = np.zeros(len(self.vocabulary))
        seen[counts["term"]] = counts["n"]
        total = seen.max(initial=0) if not len(counts) else docs.count()
        self.idf = np.log((total + 1) / (seen + 0.5)).clip(0.01)
        self._fit(passages)
        self.latent = np.stack([self._project(np.searchsorted(self.vocabulary, x)[None]) for x in self.terms])[:, 0]
        self.norms = np.linalg.norm(self.latent, axis=1)
        self.places = [self._places(x) for x in self.terms]
        self.numbers = [np.unique(np.searchsorted(self.vocabulary, x)) for x in self.terms]

    @staticmethod
    def _places(terms: np.ndarray) -> dict[int, int]:
        """For each word of a passage, its positions as bits."""
        places: dict[int, int] = {}
        for i, x in enumerate(terms.tolist()):
            places[x] = places.get(x, 0) | 1 << i
        return places

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, or its length for other words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def _document_counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(self.vocabulary) + 1, np.int64)
            for _, hashes, begins in words(batch["text"]):
                known = self._known(hashes)
                row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                once = np.unique(row * (len(self.vocabulary) + 1) + known)
                total += np.bincount(once % (len(self.vocabulary) + 1), minlength=len(total))
            held = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    def _fit(self, passages: DataFrame) -> None:
        """Top right singular vectors by subspace iteration; tasks multiply their passages, sums meet here."""
        rank = min(RANK, len(self.terms), len(self.vocabulary))
        basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(self.vocabulary), rank)))[0]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                product = np.zeros_like(basis)
                for terms in batch["terms"]:
                    at = np.searchsorted(self.vocabulary, terms.values.to_numpy().view(np.uint64))
                    weights = self.idf[at]
                    np.add.at(product, at, np.outer(weights, weights @ basis[at]))
                held = np.flatnonzero(product.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array([x.tobytes() for x in product[held]], pa.binary())], ["term", "row"])

        for _ in range(3):
            parts = passages.select("terms").mapInArrow(multiply, "term long, row binary").toPandas()
            product = np.zeros_like(basis)
            np.add.at(product, parts["term"].to_numpy(), np.stack([np.frombuffer(x) for x in parts["row"]]))
            basis = np.linalg.qr(product)[0]
        #: The last row is for words outside the vocabulary.
        self.basis = np.vstack([basis * self.idf[:, None], np.zeros(rank)]).astype(np.float32)

    def _project(self, windows: np.ndarray) -> np.ndarray:
        """The latent vector of each row of word numbers, added up word by word to stay in the cache."""
        total = self.basis[windows[:, 0]]
        for i in range(1, windows.shape[1]):
            total += self.basis[windows[:, i]]
        return total

    def _windows(self, known: np.ndarray, chosen: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Latent vectors of the ``chosen`` windows; a step's words are projected once for all windows over them."""
        ahead = chosen[:, None] + np.arange(WINDOW // STEP)
        steps = np.unique(ahead[ahead < len(start)])
        at = start[steps, None] + np.arange(STEP)
        parts = self._project(np.where(at < end[steps, None], known[np.minimum(at, len(known) - 1)], len(self.vocabulary)))
        vectors = np.zeros((len(chosen), parts.shape[1]), np.float32)
        for step in ahead.T:
            inside = np.flatnonzero((step < len(start)) & (end[np.minimum(step, len(end) - 1)] == end[chosen]))
            vectors[inside] += parts[np.searchsorted(steps, step[inside])]
        return vectors

    def _common(self, passage: int, region: list[int]) -> int:
        """Length of the longest common subsequence, a machine word of matches at a time."""
        places, every = self.places[passage], (1 << len(self.terms[passage])) - 1
        row = every
        for x in region:
            hit = row & places.get(x, 0)
            row = ((row + hit) | (row - hit)) & every
        return len(self.terms[passage]) - row.bit_count()

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaks in each text: where they are, in words, and how sure."""
        mass = np.append(self.idf**2, 0)
        least = (COSINE * self.norms.min()) ** 2
        for batch in batches:
            found: dict[tuple[int, int], tuple] = {}
            for first, hashes, begins in words(batch["text"]):
                known = self._known(hashes)
                padded = np.append(known, np.full(WINDOW, len(self.vocabulary)))
                rows = np.repeat(np.arange(len(begins) - 1), -(-np.diff(begins) // STEP))
                each = np.arange(len(rows)) - np.searchsorted(rows, rows)
                start, end = begins[rows] + each * STEP, begins[rows + 1]
                total = np.append(0, np.cumsum(mass[padded]))
                likely = total[np.minimum(start + WINDOW, end)] - total[start] >= least / 4
                likely = np.flatnonzero(likely)
                for a in range(0, len(likely), 1024):
                    part = likely[a : a + 1024]
                    vectors = self._windows(padded, part, start, end)
                    cosine = vectors @ self.latent.T / np.maximum(np.outer(np.linalg.norm(vectors, axis=1), self.norms), 1e-9)
                    for w, p in zip(*np.nonzero(cosine >= COSINE), strict=True):
                        row, s, size = int(rows[part][w]), int(start[part][w]), len(self.terms[p])
                        if found.get((first + row, p), (0,))[0] >= 1:
                            continue
                        low, high = max(int(begins[row]), s - size), min(int(begins[row + 1]), s + WINDOW + size)
                        region, own = known[low:high], self.numbers[p]
                        shared = own[np.minimum(np.searchsorted(own, region), len(own) - 1)] == region
                        # Only the passage's own words can add to the common subsequence.
                        if np.count_nonzero(shared) < PARAPHRASED * size:
                            continue
                        share = self._common(p, hashes[low:high][shared].tolist()) / size
                        if share < PARAPHRASED:
                            continue
                        region, answer = hashes[low:high].tolist(), self.terms[p][-ANSWER_WORDS:].tolist()
                        answered = any(region[i : i + ANSWER_WORDS] == answer for i in range(len(region)))
                        if share >= COPIED or answered:
                            found[first + row, p] = max(found.get((first + row, p), (0,)), (share, float(cosine[w, p]), low - int(begins[row]), high - int(begins[row]), answered))
            ids = batch["doc_id"].to_pylist()
            hits = [(ids[row], int(self.items[p]), *x) for (row, p), x in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(_HIT_NAMES, x, strict=True)) for x in hits], schema=_HIT)


_HIT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("copied", pa.float64()), ("cosine", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("answered", pa.bool_())])
_HIT_NAMES = _HIT.names


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document of ``docs`` and benchmark passage found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``copied`` is
    the share of the passage's words that the document repeats in order between ``first_word`` and
    ``last_word``, ``answered`` whether its closing words stand there together. Equal passages
    count for the lowest item_id. Items that are null, empty or shorter than ``LEAST_WORDS`` words
    are never found, and null or empty documents hold nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    passages = written(spark, _passages(benchmark).selectExpr("item_id", "terms", f"int((row_number() over (order by item_id, terms) - 1) / {BLOCK}) as block"), "benchmark-passages")
    schema = "doc_id long, item_id long, copied double, cosine double, first_word long, last_word long, answered boolean"
    found = spark.createDataFrame([], schema)
    for block in range((passages.agg(F.max("block")).first()[0] if passages.take(1) else -1) + 1):
        found = found.unionByName(docs.mapInArrow(LatentPassages(passages.where(F.col("block") == block), docs).search, schema))
    return found


@keeps_columns
def drop_leaking_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a passage of the ``benchmark`` table."""
    leaks = written(spark, find_leaks(spark, docs, read_table(spark, tables_dir, "benchmark")), "benchmark-leaks")
    return rows_without(docs, leaks.select("doc_id").distinct(), "doc_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""The documents that rank highest for each query text, by the terms that they share.

One pass over the texts writes how often each document holds the queries' terms, a compact index that
every later step reads instead of the texts. Each task then searches its own documents, a block at a
time, for all queries. Short posting lists are summed first, term at a time. Their sums then act as one
more list with a known highest value, and documents are scored one after the other over this list and the long ones:
those that stand only in lists which together can't reach the current last place are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import written
from meterline.session import read_table

#: A posting list is short if it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 16
#: Pairs of a query and a term that one pass over the texts handles.
PASS_TERMS = 1_000_000
#: Bytes of a text that are split into terms at a time.
PART = 1 << 20

#: UTF-8 bytes of a text as terms see them: A-Z in lower case, and a space for each ASCII sign between terms.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Query = tuple[int | None, np.ndarray]


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a bounded part of it at a time."""
    folded, start = text.translate(FOLDED), 0
    while (cut := folded.find(b" ", start + PART)) >= 0:
        yield folded[start:cut].split()
        start = cut
    yield folded[start:].split()


def query_passes(items: DataFrame) -> Iterator[dict[int | None, list[bytes]]]:
    """Each item's distinct terms, in portions that one pass over the texts handles."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.split(F.translate("text", upper, upper.lower()), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    pairs = items.select("item_id", F.explode(F.array_distinct(terms)).alias("term")).where("term != ''").distinct()
    portion, held = {}, 0
    for item_id, term in pairs.orderBy("item_id", "term").toLocalIterator():
        if held >= PASS_TERMS and item_id not in portion:
            yield portion
            portion, held = {}, 0
        portion.setdefault(item_id, []).append(term.encode())
        held += 1
    if portion:
        yield portion


def _postings(numbers: dict[bytes, int]):
    """For each document with terms: how many it has, and how often it holds each term of ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found, size = Counter(), 0
                for part in text_terms(text or b""):
                    size += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                terms.extend(found)
                counts.extend(found.values())
                sizes.append(size)
                ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    return run


def _reaching(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's documents that score ``least`` or more, and their scores, from ascending posting lists."""
    short = [x for x in lists if len(x[0]) <= rows * SHORT_SHARE]
    lists = [x for x in lists if len(x[0]) > rows * SHORT_SHARE]
    if short:
        # Sums below 2**53 are exact as doubles.
        summed = np.bincount(np.concatenate([at for at, _ in short]), np.concatenate([gain for _, gain in short]), rows).astype(np.int64)
        held = np.flatnonzero(summed)
        lists.append((held, summed[held]))
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: x[1].max())
    reach = np.cumsum([gain.max() for _, gain in lists])
    # A document in the first lists alone can't score enough.
    skipped = int(np.searchsorted(reach, least))
    if skipped == len(lists):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    scores = np.bincount(np.concatenate([at for at, _ in lists[skipped:]]), np.concatenate([gain for _, gain in lists[skipped:]]), rows).astype(np.int64)
    docs = np.flatnonzero(scores)
    scores = scores[docs]
    for (at, gain), most in zip(lists[:skipped][::-1], reach[:skipped][::-1], strict=True):
        able = scores + most >= least
        docs, scores = docs[able], scores[able]
        place = np.minimum(np.searchsorted(at, docs), len(at) - 1)
        scores += np.where(at[place] == docs, gain[place], 0)
    enough = scores >= least
    return docs[enough], scores[enough]


def _best(queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, top: int, schema: pa.Schema):
    """Each query's ``top`` documents among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            ids, size = (batch.column(name).to_numpy() for name in ("doc_id", "size"))
            lists = batch.column("terms")
            at, term = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * size * n_docs // n_terms
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[at]))
            order = np.argsort(term, kind="stable")
            at, gain = at[order], gain[order]
            starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for i, (_, terms) in enumerate(queries):
                scores, docs = best[i]
                least = max(1, int(scores[-1])) if len(scores) == top else 1
                found, gained = _reaching([(at[a:b], gain[a:b]) for a, b in zip(starts[terms], starts[terms + 1], strict=True) if a < b], len(ids), least)
                if len(found):
                    scores, docs = np.concatenate([scores, gained]), np.concatenate([docs, ids[found]])
                    first = np.lexsort((docs, -scores))[:top]
                    best[i] = scores[first], docs[first]
        for (item_id, _), (scores, docs) in zip(queries, best, strict=True):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(docs), schema.field(0).type), pa.array(docs), pa.array(scores)], schema=schema)

    return run


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of each item (item_id, rank, doc_id, score), the best first, ties by doc_id.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z equal a-z. A
    document scores for each distinct term of the item: more for rare terms and for repeated ones,
    less if it is long. A null or empty text has no terms, so it is never found and finds nothing.
    Rows that repeat an item_id form one item, also those without one. Repeated documents are ranked
    each; those without a doc_id count in the statistics, but aren't ranked. Further columns are ignored.
    """
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for portion in query_passes(items):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*portion.values())))}
        queries = [(item_id, np.array([numbers[term] for term in terms])) for item_id, terms in portion.items()]
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        index = written(spark, texts.mapInArrow(_postings(numbers), "doc_id long, size long, terms array<int>, counts array<int>").where("size > 0"), "term-index")
        n_docs, n_terms = index.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(1))).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
        local = index.where("doc_id IS NOT NULL").mapInArrow(_best(queries, weights, n_docs, n_terms, top, schema), "item_id long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        found = found.unionByName(local.select("item_id", place.alias("rank"), "doc_id", "score").where(F.col("rank") <= top))
    return found


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item, to review what a model may have learned of it."""
    return search(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

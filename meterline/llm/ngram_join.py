"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets, joined on a trie.

Every set is cut into small groups of n-grams by ranges of their hashes. Two sets that are alike
enough have some groups in common, so the sets are dealt to branches by their rarest groups. Unrelated
texts often share an n-gram by chance, and the more texts there are, the more often; they hardly ever
share a group. Branches with several sets are joined in two steps: first each set with the
most central one that it meets, then sets that the links found leave in different components.
A group of thousands of near copies so takes about one comparison a member, and no link between
different groups is missed. Compared sets are held in a trie, whose shared paths are matched with
the probing set once and whose subtrees are left as soon as the n-grams that remain cannot lift
the overlap over the bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import component_labels
from meterline.llm.shingles import mix, shingle_sets
from meterline.llm.tables import keeps_columns, possible_rows, rows_without, written
from meterline.session import read_table

#: n-grams whose rarity is looked up (8 MB). It only decides how many sets meet on a branch; any
#: common order of the keys gives the same links.
COMMON_NGRAMS = 1 << 19
#: Rarity of all other n-grams; the commonest one has 0.
RAREST = 8
#: Similarity in % from which the n-grams of a range make a key; below, each n-gram is one.
LEAST_CUT = 70
#: Sets held in one trie.
TRIE_SETS = 256
#: Ranges of hashes whose odd or even counts bound the difference of two sets before they meet.
ODD_CELLS = 1024
_CELL_SHIFT = np.uint64(64 - 10)
#: Sets compared with one probing set by one task.
PROBE_SETS = 4096


def _set_id(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(size: int):
    """For each text the id and length of its n-gram set; then the n-grams repeated in this task's sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        kept: list[np.ndarray] = []
        waiting = 0

        def repeated() -> tuple[np.ndarray, np.ndarray]:
            return np.unique(np.concatenate(kept), return_counts=True)

        def row_batch(*columns):
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "row_key", "set_id", "n", "gram"])

        def gram_batch():
            grams, counts = repeated()
            none = [None] * int((counts > 1).sum())
            return row_batch(none, none, none, counts[counts > 1], grams[counts > 1].view(np.int64))

        for batch in batches:
            sets, lengths = [], []
            for _, grams in shingle_sets(batch.column("text"), size):
                this = _set_id(grams) if len(grams) else None
                sets.append(this)
                lengths.append(len(grams))
                if this is not None and this not in seen:
                    seen.add(this)
                    kept.append(grams)
                    waiting += len(grams)
            yield row_batch(batch.column("doc_id"), batch.column("row_key"), sets, lengths, [None] * len(sets))
            if waiting > 4_000_000:
                yield gram_batch()
                kept, waiting = [], 0
        if kept:
            yield gram_batch()

    return run


def _keys(grams: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, one of which at least is also a key of any set alike enough.

    The hashes are cut into more ranges than there are n-grams in which two such sets differ, so they agree
    in some ranges. The n-grams of a range, taken together, make a key. In one global order, rarest
    first, a set needs one key more than ranges may differ. Sets whose sizes have equally many bits are cut
    alike, and a set that may meet larger ones is also cut as those are.
    """
    n, largest = len(grams), 100 * len(grams) // percent
    if percent < LEAST_CUT:
        first = n - -(-percent * n // 100) + 1
        return np.sort(_ordered(grams, rarity))[:first]
    found = []
    for bits in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << bits) - 1
        differ = (100 - percent) * (n + min(largest, top)) // (100 + percent)
        ranges = (100 - percent) * 2 * top // (100 + percent) * 8 // 5 + 16
        at = (grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        keys = np.sort(_ordered(mix(np.add.reduceat(grams, begin) + np.uint64(bits)), np.add.reduceat(rarity, begin)))[: differ + 1]
        found.append(keys)
        if len(keys) <= differ:  # Ranges without n-grams come last.
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), at)[: differ + 1 - len(keys)]
            found.append(mix(empty + np.uint64(bits << 32)))
    return np.concatenate(found)


def _ordered(hashes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The hashes with their rarity in the upper six bits, so that the rarest are the lowest."""
    return hashes >> np.uint64(6) | (np.uint64(63) - np.minimum(rarity, np.uint64(63))) << np.uint64(58)


def _branches(size: int, percent: int, common: np.ndarray):
    """The keys of each different set of a task.

    ``common`` holds the commonest n-grams, sorted by hash, above their rarity.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sets, lengths = [], [], []
            for _, grams in shingle_sets(batch.column("text"), size):
                if not len(grams) or (this := _set_id(grams)) in seen:
                    continue
                seen.add(this)
                rarity = np.full(len(grams), RAREST, np.uint64)
                if common.shape[1]:
                    at = np.minimum(np.searchsorted(common[0], grams), common.shape[1] - 1)
                    rarity = np.where(common[0][at] == grams, common[1][at], rarity)
                found = _keys(grams, rarity, percent)
                keys.append(found.view(np.int64))
                sets.append(np.full(len(found), this, np.int64))
                lengths.append(np.full(len(found), len(grams), np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, sets, lengths)], ["gram", "set_id", "n"])

    return run


def _alike(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Whether each set's similarity with ``probe`` is at least ``percent``, by a walk over a trie.

    The sets, sorted, are the trie's leaves in order; the length of the common start of two
    neighbours is the depth of the node where their paths part. ``met[d]`` is the overlap of the
    current path down to depth d, so a path shared by several sets is matched once.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
    found = [False] * len(sets)
    path, met = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in order:
        grams = sets[i]
        m = min(len(path), len(grams))
        differ = np.flatnonzero(path[:m] != grams[:m])
        depth = int(differ[0]) if len(differ) else m
        least = -(-percent * (len(probe) + len(grams)) // (100 + percent))
        here = int(met[depth])
        passed = int(np.searchsorted(probe, grams[depth - 1], "right")) if depth else 0
        if here + min(len(grams) - depth, len(probe) - passed) < least:
            path, met = path[:depth], met[: depth + 1]
            continue
        rest = grams[depth:]
        at = np.minimum(np.searchsorted(probe, rest), len(probe) - 1)
        met = np.concatenate([met[: depth + 1], here + np.cumsum(probe[at] == rest)])
        path = grams
        found[i] = int(met[-1]) >= least
    return found


def _probed(percent: int):
    """Links between each probing set and the sets that follow it in the task's sorted rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_id, probe, ids, sets = None, None, [], []

        def links() -> pa.RecordBatch:
            hits = _alike(probe, sets, percent) if sets else []
            b = [x for x, hit in zip(ids, hits, strict=True) if hit]
            ids.clear()
            sets.clear()
            return pa.RecordBatch.from_arrays([pa.array([probe_id] * len(b), pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for p, s, grams in zip(batch["probe"].to_pylist(), batch["set_id"].to_pylist(), batch["grams"], strict=True):
                if sets and (p != probe_id or len(sets) == TRIE_SETS):
                    yield links()
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                if p == s:
                    probe_id, probe = p, grams
                else:
                    ids.append(s)
                    sets.append(grams)
        if sets:
            yield links()

    return run


def _sets(size: int):
    """The task's different sets, and which of ``ODD_CELLS`` ranges of hashes hold an odd number of n-grams.

    Where two sets differ in a range's bit, at least one n-gram is in only one of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = {i: x for _, x in shingle_sets(batch.column("text"), size) if (i := _set_id(x)) not in seen}
            seen.update(new)
            grams = list(new.values())
            odd = [np.packbits(np.bincount(x >> _CELL_SHIFT, minlength=ODD_CELLS) & 1).view(np.int64) for x in grams]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(new), pa.int64()), pa.array([x.tobytes() for x in grams], pa.binary()), pa.array(odd, pa.list_(pa.int64()))],
                ["set_id", "grams", "odd"],
            )

    return run


def _verified(spark: SparkSession, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``probe``, ``set_id``) whose sets are alike enough, as links ``a, b``."""
    parts = pairs.groupBy("probe").agg(F.ceil(F.count("*") / PROBE_SETS).cast("int").alias("parts"))
    dealt = pairs.join(parts, "probe").select("probe", "set_id", F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"))
    probes = parts.select("probe", F.col("probe").alias("set_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = dealt.unionByName(probes).join(sets.select("set_id", "grams"), "set_id")
    in_turn = rows.repartition("probe", "part").sortWithinPartitions("probe", "part", F.col("set_id") != F.col("probe"))
    return written(spark, in_turn.select("probe", "set_id", "grams").mapInArrow(_probed(percent), "a long, b long"), "ngram-links")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their sets of distinct word ``size``-grams have a Jaccard similarity
    of at least ``percent`` %. ``component_id`` is the lowest doc_id reachable by links, itself
    included. Null, empty and blank texts have an empty set and are linked with nothing; a text
    with fewer words than ``size`` is linked with equal word sequences. Rows with a null doc_id
    are kept, but lend their component no id. Other columns are ignored.
    """
    # Rows without a doc_id have a key as well; only equal rows share one.
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    described = written(spark, docs.mapInArrow(_described(size), "doc_id long, row_key long, set_id long, n long, gram long"), "ngram-sets")
    common = described.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(COMMON_NGRAMS).select("gram").toArrow()
    grams = common["gram"].to_numpy().view(np.uint64)
    rarity = (RAREST * np.log2(np.arange(1, len(grams) + 1)) / np.log2(2 * COMMON_NGRAMS)).astype(np.uint64)
    by_hash = np.argsort(grams)
    branches = docs.select("text").mapInArrow(_branches(size, percent, np.stack([grams[by_hash], rarity[by_hash]])), "gram long, set_id long, n int")
    branches = branches.where("gram is not null").repartition("gram")  # Always so; stated, one shuffle serves both readers.

    near = lambda a, b: (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)
    # Near copies share many branches. Of those where the same sets meet, one is enough.
    halves = [F.sum(F.col("set_id").bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftright("set_id", 32))]
    members = F.xxhash64(F.min("set_id"), F.max("set_id"), F.count("*"), *halves)
    several = branches.groupBy("gram").agg(members.alias("members"), (F.min("set_id") != F.max("set_id")).alias("several"), F.max("n").alias("n")).where("several and n > 0")
    shared = several.groupBy("members").agg(F.min("gram").alias("gram")).select("gram")
    met = written(spark, branches.join(shared, "gram").distinct(), "ngram-met")
    # The original of a group of copies shares more of its branches than any copy does.
    ranked = met.join(met.groupBy("set_id").agg(F.count("*").alias("met")), "set_id")
    centre = ranked.groupBy("gram").agg(F.max(F.struct("met", F.col("set_id").alias("probe"), F.col("n").alias("probe_n"))).alias("centre")).select("gram", "centre.*")
    first = met.join(centre, "gram").where("set_id <> probe").where(near("n", "probe_n")).groupBy("set_id").agg(F.max(F.struct("met", "probe")).alias("best"))
    first = written(spark, first.select("set_id", "best.probe"), "ngram-pairs")

    rows = described.where("gram is null").select("doc_id", "row_key", "set_id", "n")
    holders = written(spark, rows.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key")).join(met.select("set_id").distinct(), "set_id"), "ngram-holders")

    def sets_of(ids: DataFrame) -> DataFrame:
        """The n-gram sets with these ids and a few more, from the text of one document each."""
        texts = possible_rows(docs, holders.join(ids, "set_id", "left_semi").select("row_key"), "row_key")[0]
        return texts.select("text").mapInArrow(_sets(size), "set_id long, grams binary, odd array<long>")

    def verified(pairs: DataFrame) -> DataFrame:
        ids = pairs.select("set_id").unionByName(pairs.select(F.col("probe").alias("set_id")))
        return _verified(spark, pairs, sets_of(ids), percent)

    links = verified(first)

    labels = component_labels(spark, links)
    placed = met.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select("gram", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    split = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("gram")
    split = written(spark, placed.join(split, "gram"), "ngram-split")
    open_ = written(spark, split.join(sets_of(split.select("set_id")).select("set_id", "odd").dropDuplicates(["set_id"]), "set_id"), "ngram-open")
    other = open_.select("gram", F.col("set_id").alias("probe"), F.col("n").alias("probe_n"), F.col("root").alias("probe_root"), F.col("odd").alias("probe_odd"))
    differing = sum((F.bit_count(F.get("odd", F.lit(i)).bitwiseXOR(F.get("probe_odd", F.lit(i)))) for i in range(ODD_CELLS // 64)), F.lit(0))
    meet = (F.col("gram") == F.col("of")) & (F.col("probe") < F.col("set_id")) & (F.col("root") != F.col("probe_root")) & near("n", "probe_n")
    small_difference = differing * (100 + percent) <= (F.col("n") + F.col("probe_n")) * (100 - percent)
    second = (
        open_.join(other.withColumnRenamed("gram", "of"), meet & small_difference)
        .select("probe", "set_id")
        .distinct()
        .join(first.select(F.least("probe", "set_id").alias("probe"), F.greatest("probe", "set_id").alias("set_id")), ["probe", "set_id"], "left_anti")
    )
    links = links.unionByName(verified(written(spark, second, "ngram-pairs")))

    roots = rows.join(component_labels(spark, links).withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "n", F.coalesce("root", "set_id").alias("root"))
    lowest = roots.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return roots.join(lowest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the lowest doc_id of each group of near duplicates only."""
    found = near_duplicates(spark, docs)
    return rows_without(docs, found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))

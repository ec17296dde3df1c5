"""Near-duplicate vectors, found by a pigeonhole join over subspaces.

Unit vectors are rotated at random and split into blocks of a few dimensions. The squared distance
of a pair is the sum over its blocks, so a pair within the allowed distance is within the block's
proportional share in one block at least. Each block is joined on a grid of its first coordinates,
and a pair is verified exactly in the first block where it is that near, so it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import component_labels
from meterline.llm.tables import written
from meterline.session import read_table

#: Blocks of a vector; one with fewer dimensions has a block for each.
BLOCKS = 8
#: Coordinates of a block that its grid uses.
GRID = 3
#: Vectors of one grid cell that a task holds from either side of a comparison.
CHUNK = 1024


def _unit(vectors: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which vectors can be compared, and those at length 1 in double precision."""
    arrays = [None if v is None else np.asarray(v, dtype=float) for v in vectors]
    usable = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(np.any(v)) for v in arrays], bool)
    scaled = [arrays[i] / np.abs(arrays[i]).max() for i in np.flatnonzero(usable)]
    return usable, [v / np.linalg.norm(v) for v in scaled]


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def _blocks(turned: np.ndarray) -> list[np.ndarray]:
    """The blocks of rotated vectors, along the last axis."""
    return np.array_split(turned, min(BLOCKS, turned.shape[-1]), axis=-1)


def _cells(budget: float):
    """Each vector once for every block and grid cell that a near vector's midpoint could lie in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, units = _unit(batch["embedding"])
            rows = batch[usable]
            out = []
            for i, (vec_id, label) in enumerate(zip(rows["vec_id"], rows["label"], strict=True)):
                unit = units[i]
                turned = unit @ _turn(len(unit))
                parts = _blocks(turned)
                reach = np.sqrt(budget / len(parts))
                for block, part in enumerate(parts):
                    low, high = (np.floor((part[:GRID] + d) / (2 * reach)).astype(int) for d in (-reach * 0.501, reach * 0.501))
                    for cell in product(*(range(a, b + 1) for a, b in zip(low, high, strict=True))):
                        out.append((label, len(unit), block, ",".join(map(str, cell)), vec_id, unit.tobytes()))
            yield pd.DataFrame(out, columns=["label", "size", "block", "cell", "vec_id", "unit"])

    return run


_turns: dict[int, np.ndarray] = {}


def _turn(size: int) -> np.ndarray:
    if size not in _turns:
        _turns[size] = _rotation(size)
    return _turns[size]


def _linked(least: float, budget: float):
    """For the vectors of two chunks of a cell: each one's links and the lowest vector they connect it to."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        size, block = int(group["size"].iloc[0]), int(group["block"].iloc[0])
        cell = np.array([int(x) for x in group["cell"].iloc[0].split(",")])
        group = group.sort_values("vec_id")
        sides = [group[group["side"] == s] for s in (0, 1)]
        same = not len(sides[1])
        a, b = sides[0], sides[0] if same else sides[1]
        x, y = (np.frombuffer(b"".join(s["unit"]), float).reshape(-1, size) for s in (a, b))
        near = x @ y.T >= least - 1e-9
        share = budget / min(BLOCKS, size)
        reach = np.sqrt(share)
        i, j = np.nonzero(np.triu(near, 1) if same else near)
        keep = np.zeros(len(i), bool)
        for part in range(0, len(i), 65536):
            s = slice(part, part + 65536)
            u, v = x[i[s]] @ _turn(size), y[j[s]] @ _turn(size)
            square = np.stack([((p - q) ** 2).sum(1) for p, q in zip(_blocks(u), _blocks(v), strict=True)], axis=1)
            first = (square <= share * (1 + 1e-6)).argmax(1) == block
            p, q = (_blocks(z)[block][:, :GRID] for z in (u, v))
            here = (np.floor((p + q) / 2 / (2 * reach)).astype(int) == cell[: p.shape[1]]).all(1)
            keep[s] = first & here & ((x[i[s]] * y[j[s]]).sum(1) >= least)
        i, j = i[keep], j[keep]
        ids, others = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        ends, links = np.unique(np.concatenate([ids[i], others[j]]), return_counts=True)
        root = {n: n for n in ends.tolist()}

        def top(n: int) -> int:
            while root[n] != n:
                root[n] = root[root[n]]
                n = root[n]
            return n

        for p, q in zip(ids[i].tolist(), others[j].tolist(), strict=True):
            p, q = top(p), top(q)
            root[max(p, q)] = min(p, q)
        return pd.DataFrame({"vec_id": ends, "n": links, "root": [top(n) for n in ends.tolist()]})

    return run


def near_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors of the same label and length
    are linked when their cosine, in double precision, is at least ``least``. ``n_links`` counts the
    others linked directly, ``component_id`` is the lowest vec_id reachable and ``kept`` tells
    whether that is the vector itself. Rows with a null label, and vectors that are null, empty,
    zero or not finite throughout, are linked with nothing. ``vec_id`` has no repeats; other
    columns are ignored.
    """
    budget = 2 - 2 * least
    rows = vectors.select("vec_id", "embedding", "label")
    key = ["label", "size", "block", "cell"]
    placed = written(spark, rows.where("label is not null and vec_id is not null").mapInPandas(_cells(budget), "label long, size int, block int, cell string, vec_id long, unit binary"), "vector-cells")
    crowd = placed.groupBy(*key).agg(F.count("*").alias("crowd")).where("crowd > 1").withColumn("chunks", F.ceil(F.col("crowd") / CHUNK).cast("int"))
    # A crowded cell is cut into chunks, and each pair of chunks is a group of its own.
    own = F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(F.least(own, c).alias("low"), F.greatest(own, c).alias("high"), (own > c).cast("int").alias("side")))
    groups = placed.join(crowd, key).select(*key, "vec_id", "unit", F.inline(meets))
    found = written(spark, groups.groupBy(*key, "low", "high").applyInPandas(_checked(_linked(least, budget)), "vec_id long, n long, root long"), "vector-links")
    labels = component_labels(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    out = rows.select("vec_id").join(links, "vec_id", "left").join(labels, "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _checked(links):
    """Leave out groups of two chunks of which one is empty; a chunk meets itself elsewhere."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        itself = group["low"].iloc[0] == group["high"].iloc[0]
        if len(group) < 2 or (not itself and group["side"].nunique() < 2):
            return pd.DataFrame({"vec_id": [], "n": [], "root": []}, dtype="int64")
        return links(group)

    return run


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links within each label of the ``embeddings`` table."""
    return near_vectors(spark, read_table(spark, tables_dir, "embeddings"))

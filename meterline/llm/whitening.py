"""Whitening of embeddings: their main components, uncorrelated and each with variance 1.

Tasks sum the covariance of their vectors; only sums leave them. The eigenvectors of the whole matrix,
which is as small as a vector is short, are found in single precision and then corrected in double
precision by matrix products alone (Ogita and Aishima's refinement). Each correction about doubles the
number of right digits. Eigenvalues too close to tell apart at first are solved again by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import written
from meterline.session import read_table

#: Entries become whole numbers of this many steps a unit, moved up by a fixed amount, so sums are exact.
STEPS, RAISED = 1024, 100_000
#: Corrections at most. Three lead from single to double precision.
CORRECTIONS = 8
#: Components with less than this share of the variance are rounding errors.
NOTHING = 1e-12


def corrected_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    size = np.linalg.norm(a, 2)
    for _ in range(CORRECTIONS):
        skew, turned = one - x.T @ x, x.T @ a @ x
        # Rounding errors that aren't symmetric would grow where eigenvalues are near each other.
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        unsure = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(skew, 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        x += x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > unsure) + 1):
            if len(cluster) > 1:
                # Less their mean, the cluster's eigenvalues differ by much of what is left.
                part = x[:, cluster]
                inner = part.T @ (a @ part - values[cluster].mean() * part)
                x[:, cluster] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if np.abs(change).max(initial=0) < 1e-15:
            break
    for _ in range(2):
        # Vectors of eigenvalues that are hard to tell apart may still lean towards each other a little.
        x += x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    x = x[:, order] * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])[order]
    return values[order] * scale, x


def _steps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors as whole numbers."""
    return np.floor(STEPS * batch.column("embedding").flatten().to_numpy().reshape(-1, size)).astype(np.int64) + RAISED


def _products(mean: np.ndarray):
    """The task's share of the covariance: one row for each pair of dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _steps(batch, len(mean)) - mean
            total += centred.T @ centred
        a, b = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])], ["a", "b", "product"])

    return run


def _projected(n: int, sums: list[int], axes: np.ndarray):
    """Each vector's distance from the mean, exact, and its whitened components."""
    mean = np.array([total / n for total in sums])
    low = np.array([total % 2**64 for total in sums], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch, len(mean))
            centred = steps - mean
            # Overflow on the way cancels out if the result fits 64 bits.
            off = n * steps - low
            fits = float(n) ** 2 * (centred**2).sum(axis=1) < 9.2e18
            whitened = pa.FixedSizeListArray.from_arrays(pa.array((centred @ axes).ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((off * off).sum(axis=1), mask=~fits), whitened], ["vec_id", "deviation", "whitened"])

    return run


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**42)), F.lit(False)) & (F.size(vector) > 0)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's first ``components`` whitened components, one array a row.

    Further columns: n, the vectors that the components come from; deviation, the vector's squared
    distance from their mean, times n squared, in whole steps (null if beyond 64 bits); explained, each
    component's share of the variance; identity_error, how far the result's covariance is from the identity
    at most. Vectors that are null or empty, that hold null, non-finite or huge entries (2**42 or more), or
    that are shorter than the longest one are left out. Repeated rows count each, and vec_id may be null.
    Without variance, as in a single vector, there are no components, and so no rows.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(_usable(F.col("embedding")))
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    fitted = usable.where(F.size("embedding") == size)
    steps = (F.floor(F.col("entry") * STEPS) + RAISED).cast("decimal(20,0)")
    rows = fitted.select(F.posexplode("embedding").alias("at", "entry")).groupBy("at").agg(F.count("entry"), F.sum(steps)).collect()
    n, sums = (rows[0][1], [int(total) for _, _, total in sorted(rows)]) if rows else (1, [])
    values, axes = np.empty(0), np.empty((size, 0))
    if size:
        covariance = np.zeros((size, size))
        products = fitted.select("embedding").mapInArrow(_products(np.array([total / n for total in sums])), "a int, b int, product double")
        for a, b, product in products.groupBy("a", "b").agg(F.sum("product")).toLocalIterator():
            covariance[a, b] = covariance[b, a] = product / n
        values, axes = corrected_eigenvectors(covariance)
        kept = np.flatnonzero(values > NOTHING * np.trace(covariance))[:components]
        explained = values[kept] / np.trace(covariance)
        values, axes = values[kept], axes[:, kept]
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if not len(values):
        return spark.createDataFrame([], f"{schema}, n long, explained array<double>, identity_error double")
    whitened = written(spark, fitted.mapInArrow(_projected(n, sums, axes / np.sqrt(values)), schema), "whitened")
    part = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    found = whitened.agg(*(F.covar_pop(part(i), part(j)) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    return whitened.select("*", F.lit(n).cast("long").alias("n"), F.lit(explained.tolist()).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    rows = whiten(spark, read_table(spark, tables_dir, "embeddings"))
    each = rows.select("*", F.posexplode("whitened").alias("at", "component_value"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("component_value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error")

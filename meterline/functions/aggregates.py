"""Aggregate expressions with order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal scale used for exact sums of money-like doubles (values carry at most a few decimals).
SUM_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str, scale: int = SUM_SCALE) -> Column:
    """Sum of non-null values that does not depend on row order.

    Values are summed as DECIMAL(38, scale) and the total is rounded once to a double, so retries
    and different partitionings give bit-identical results. What a value has beyond those decimals,
    and values too large for them, are added as doubles. If any value is NaN or infinite the plain
    double sum is returned, which carries that NaN or infinity.
    """
    v = _col(c)
    nonfinite = F.count_if(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    exact = F.when(F.abs(v) < 1e20, v.try_cast(f"decimal(38,{scale})"))
    exact = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(v - F.coalesce(exact.cast("double"), F.lit(0.0)))
    return F.when(nonfinite > 0, F.sum(v)).otherwise(exact)


def exact_avg(c: Column | str, scale: int = SUM_SCALE) -> Column:
    """Mean of non-null values computed from ``exact_sum`` (NULL when there are none)."""
    v = _col(c)
    return F.try_divide(exact_sum(v, scale), F.count(v))


def finite(c: Column | str) -> Column:
    """True for values that are neither NULL, NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))

"""Approximate measures with bounded error: distinct users, value quantiles, heavy users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import finite
from meterline.functions.parsing import metric_key

# HyperLogLog++ relative standard deviation: 1 % keeps 3-sigma error near 3 %, and small
# counts are estimated by linear counting, which is within one of the truth below ~50.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_users(facts_with_category: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct non-null users per (landing day, product category)."""
    return facts_with_category.groupBy("dt", "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
    )


def value_quantiles(facts: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per metric: number of finite values and their approximate quantiles (values of the data)."""
    rows = facts.withColumn("metric", metric_key(F.col("metric_name"))).where(
        F.col("metric").isNotNull() & finite("metric_value")
    )
    q = F.percentile_approx("metric_value", list(quantiles), accuracy)
    agg = rows.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("metric", "n", *[F.get(F.col("q"), i).alias(n) for i, n in enumerate(names)])


def heavy_users(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Per landing day, users behind at least ``share`` of the day's rows, with their counts.

    Counts are exact: a partial aggregate per (day, user) runs before the shuffle, so even a
    user holding a large part of all rows is counted map-side first. The day totals come from
    the same per-user counts, summed over a small per-day window.
    """
    per_user = rows.where(F.col("user_id").isNotNull()).groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    per_day = per_user.groupBy("dt").agg(F.sum("est_count").alias("n"))
    j = per_user.join(per_day, "dt")
    return j.where(F.col("est_count") >= F.lit(share) * F.col("n")).select(
        "dt", "user_id", F.col("est_count").cast("bigint")
    )


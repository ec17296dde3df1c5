"""Reports over the curated fact table (revenue, usage, visits, categories, users).

All inputs are DataFrames with the curated columns; grouping happens with partial
(map-side) aggregation, and sums of values are exact (see ``exact_sum``) so reruns give
identical numbers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.contract import KNOWN_METRICS
from meterline.functions.aggregates import exact_avg, exact_sum
from meterline.functions.parsing import metric_key, utc_date


def metric_rows(facts: DataFrame, metric: str) -> DataFrame:
    """Rows whose metric name, trimmed and lower-cased, equals ``metric``."""
    return facts.where(metric_key(F.col("metric_name")) == F.lit(metric))


def revenue_by_group(facts: DataFrame, metric: str = "revenue",
                     by: tuple[str, ...] = ("product", "region", "facility")) -> DataFrame:
    """Events, distinct users and summed value of one metric per group (dimensions as stored)."""
    return metric_rows(facts, metric).groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        exact_sum("metric_value").alias("revenue"),
    )


def revenue_rollup(facts: DataFrame, metric: str = "revenue") -> DataFrame:
    """Revenue per (product, region, facility) with subtotals per (product, region), per product
    and a grand total; ``level`` is 0 to 3 from finest to coarsest."""
    rows = metric_rows(facts, metric)
    rolled = rows.rollup("product", "region", "facility").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        exact_sum("metric_value").alias("revenue"),
    )
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "product", "region", "facility",
                         "events", "users", "revenue")


def media_usage(facts: DataFrame) -> DataFrame:
    """Events, distinct users and summed value by UTC event day, product and metric name."""
    return facts.groupBy(utc_date(F.col("event_time")).alias("day"), "product", "metric_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        exact_sum("metric_value").alias("value_sum"),
    )


def video_visits(facts: DataFrame, metric: str = "video_visit") -> DataFrame:
    """Visits, distinct visitors and mean visit minutes by UTC event day and facility."""
    return metric_rows(facts, metric).groupBy(
        utc_date(F.col("event_time")).alias("day"), "facility"
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("user_id").alias("visitors"),
        exact_avg("metric_value").alias("mean_minutes"),
    )


def daily_active_users(facts_with_category: DataFrame) -> DataFrame:
    """Distinct users and events per UTC event day and product category."""
    return (
        facts_with_category.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"), "category")
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def top_users(facts: DataFrame, metric: str = "watch_minutes", k: int = 10) -> DataFrame:
    """The ``k`` users with the largest metric total per region (ties by user id).

    ``row_number() <= k`` over the per-user totals lets Spark keep only k rows per region in
    each partition before the shuffle by region.
    """
    per_user = (
        metric_rows(facts, metric)
        .where(F.col("user_id").isNotNull() & F.col("region").isNotNull()
               & F.col("metric_value").isNotNull())
        .groupBy("region", "user_id")
        .agg(exact_sum("metric_value").alias("minutes"))
    )
    w = Window.partitionBy("region").orderBy(F.col("minutes").desc(), F.col("user_id").asc())
    return per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "region", F.col("rank").cast("int"), "user_id", "minutes"
    )


def usage_by_local_day(facts_with_zone: DataFrame, metric: str = "watch_minutes") -> DataFrame:
    """Events and summed minutes per facility and calendar day in the facility's time zone.

    Expects ``facility_code`` and ``facility_time_zone`` joined onto the facts.
    """
    rows = metric_rows(facts_with_zone, metric).where(
        F.col("event_time").isNotNull() & F.col("facility_code").isNotNull()
    )
    local = utc_date(F.from_utc_timestamp(F.col("event_time"), F.col("facility_time_zone")))
    return rows.groupBy("facility_code", local.alias("local_date")).agg(
        F.count(F.lit(1)).alias("events"), exact_sum("metric_value").alias("minutes")
    )


def revenue_per_user(facts_with_category: DataFrame, metric: str = "revenue") -> DataFrame:
    """Revenue, paying users and revenue per paying user for each product category."""
    rows = metric_rows(facts_with_category, metric).where(F.col("metric_value").isNotNull())
    agg = rows.groupBy("category").agg(
        exact_sum("metric_value").alias("revenue"),
        F.countDistinct("user_id").alias("paying_users"),
    )
    arpu = F.when(F.col("paying_users") > 0, F.col("revenue") / F.col("paying_users"))
    return agg.select("category", "revenue", "paying_users", arpu.alias("arpu"))


def user_daily_pivot(facts: DataFrame, metrics: list[str] = KNOWN_METRICS) -> DataFrame:
    """One row per (user, UTC event day) with each metric's daily total in its own column.

    A conditional sum per metric does the pivot in the same aggregation, without first
    collecting the distinct metric names.
    """
    rows = facts.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).withColumn(
        "__metric", metric_key(F.col("metric_name"))
    )
    return rows.groupBy("user_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        *[exact_sum(F.when(F.col("__metric") == m, F.col("metric_value"))).alias(m) for m in metrics],
    )


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def category_compare(facts_with_category: DataFrame, metric: str = "revenue") -> DataFrame:
    """Weekly totals per category with share of the week, dense rank and change from the week
    seven days earlier (NULL when that week had no row for the category)."""
    rows = metric_rows(facts_with_category, metric).where(
        F.col("event_time").isNotNull() & F.col("metric_value").isNotNull()
    )
    weekly = rows.groupBy(week_start(utc_date(F.col("event_time"))).alias("week"), "category").agg(
        exact_sum("metric_value").alias("total")
    )
    by_week = Window.partitionBy("week")
    week_total = F.sum("total").over(by_week)
    prev = F.sum("total").over(
        Window.partitionBy("category").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly.select(
        "week",
        "category",
        "total",
        F.when(week_total != 0, F.col("total") / week_total).alias("share"),
        F.dense_rank().over(by_week.orderBy(F.col("total").desc())).cast("int").alias("rank"),
        (F.col("total") - prev).alias("change"),
    )


def daily_totals(facts: DataFrame, metric: str, by: str, start: str, end: str) -> DataFrame:
    """Zero-filled daily metric totals per group over [start, end] by UTC event day.

    Rows need a non-null group, event time and value; events outside the span are ignored.
    Each group seen is expanded over the span's days (a generator per group, not a join).
    Columns: ``<by>``, ``day``, ``x`` (days since ``start``), ``total``.
    """
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    rows = metric_rows(facts, metric).where(
        F.col(by).isNotNull() & F.col("event_time").isNotNull() & F.col("metric_value").isNotNull()
    ).withColumn("day", utc_date(F.col("event_time")))
    rows = rows.where(F.col("day").between(F.lit(s), F.lit(e)))
    totals = rows.groupBy(by, "day").agg(exact_sum("metric_value").alias("total"))
    spine = totals.select(by).distinct().select(
        by, F.explode(F.sequence(F.lit(s), F.lit(e))).alias("day")
    )
    filled = spine.join(totals, [by, "day"], "left")
    return filled.select(
        by, "day", F.datediff("day", F.lit(s)).alias("x"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
    )

"""The reporting mart: daily usage by product, region, facility and metric, straight from the raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.aggregates import exact_sum, finite
from meterline.functions.parsing import loose_text, metric_key, utc_date
from meterline.operators.curate import split_quarantine
from meterline.operators.dimensions import product_lookup, with_facility
from meterline.operators.joins import bounded_broadcast
from meterline.operators.raw_audit import latest_per_key
from meterline.operators.sinks import overwrite_partitions, sized_within_partitions
from meterline.session import new_work_dir, read_table, use_utc

MART_KEYS = ["day", "product_code", "region", "facility_code", "metric"]


def usage_totals(events: DataFrame, products: DataFrame, facilities: DataFrame) -> DataFrame:
    """Events, distinct users and summed value by event day, product, region, facility and metric.

    ``products`` maps each product text to its catalog code. A known facility decides the region;
    otherwise the event's own region counts, white space and case aside. NULL is a value of each key.
    """
    codes = bounded_broadcast(products.select(F.col("product").alias("__text"), F.col("product_code")))
    coded = events.join(codes, F.col("product").eqNullSafe(F.col("__text")), "left")
    placed = with_facility(coded, facilities, ["region"])
    keys: dict[str, Column] = {
        "day": utc_date(F.col("event_time")),
        "product_code": F.col("product_code"),
        "region": F.coalesce("facility_region", loose_text(F.col("region"))),
        "facility_code": F.col("facility_code"),
        "metric": metric_key(F.col("metric_name")),
    }
    rows = placed.select(*(c.alias(name) for name, c in keys.items()), "user_id", "metric_value")
    return rows.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        exact_sum(F.when(finite("metric_value"), F.col("metric_value"))).alias("value_sum"),
    )


def build_usage_mart(spark: SparkSession, raw: DataFrame, catalog: DataFrame, facilities: DataFrame, root: str) -> DataFrame:
    """Write the mart of a raw zone, by event day, and the zone's unusable lines; return the mart.

    Each line is parsed once. Unusable lines go to ``<root>/quarantine`` with their reason before any
    version of an event is chosen, so an unusable resend never replaces a usable row. Of an event's
    usable lines the one landed last counts.
    """
    good, bad, tagged = split_quarantine(raw, F.col("dt").cast("string"), keep=["line_id"])
    try:
        bad.write.mode("overwrite").parquet(f"{root}/quarantine")
        # Product texts come from all usable rows, which are at hand, not from the chosen versions.
        products = product_lookup(good, catalog).select("product", "product_code").checkpoint()
        totals = usage_totals(latest_per_key(good, "event_id", ["line_id"]), products, facilities)
        overwrite_partitions(sized_within_partitions(totals, ["day"]), f"{root}/usage", ["day"])
    finally:
        tagged.unpersist()
    return spark.read.schema(totals.schema).parquet(f"{root}/usage").select(*totals.columns)


def usage_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting mart of all landed days."""
    use_utc(spark)
    raw, catalog, facilities = (read_table(spark, tables_dir, name) for name in ("raw_lines", "product_catalog", "facilities"))
    return build_usage_mart(spark, raw, catalog, facilities, new_work_dir(spark, "mart"))

"""The daily ingest job: extract pages, land raw lines, curate, check and load, per account-day.

Every (account, requested day) is one run. All runs of a batch are processed together as
Spark jobs (not one job per run): each step writes its zone partitioned by account and day,
and a run that fails a step is filtered out of every later step. Zones are written with
dynamic partition overwrite, so rerunning a day replaces that day's raw lines, curated files
and (in replace mode) warehouse rows, and a failed write keeps the previous version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.contract import CURATED_COLUMNS, CURATED_SCHEMA
from meterline.operators import curate as C
from meterline.operators.sinks import overwrite_partitions, replace_partitions
from meterline.session import new_work_dir, read_table, use_utc
from meterline.sources import pages as P
from meterline.sources.paged_api import land_extracts, replay_requests

RUN_KEYS = ["account_id", "dt"]
WAREHOUSE_COLUMNS = ["account_id", "dt"] + CURATED_COLUMNS
WAREHOUSE_SCHEMA = StructType([*CURATED_SCHEMA.fields]).add("account_id", "long").add("dt", "date")
RUNS_SCHEMA = "succeeded boolean, message string, rows bigint, account_id bigint, dt date"


@dataclass(frozen=True)
class IngestZones:
    """Folders of one ingest deployment (all under a shared root)."""

    raw: str
    curated: str
    warehouse: str
    runs: str

    @staticmethod
    def under(root: str) -> "IngestZones":
        return IngestZones(f"{root}/raw/media_usage", f"{root}/curated/media_usage",
                           f"{root}/warehouse/media_usage_fact", f"{root}/runs")


def land_raw_jsonl(spark: SparkSession, records: DataFrame, kept: DataFrame, raw_root: str) -> None:
    """Land each kept account-day's records as JSON Lines under ``account_id=/dt=`` folders.

    Days with records replace their folder; a complete extract with no records empties its
    folder (so stale lines from an earlier landing cannot pass later checks). Days without a
    complete extract are not in ``kept`` and land nothing.
    """
    lines = _lines(records).withColumnRenamed("line", "value")
    replace_partitions(lines, raw_root, _runs_of(kept), _runs_of(kept.where("items > 0")), fmt="text")


def _runs_of(kept: DataFrame) -> DataFrame:
    """The account and requested day of each row."""
    return kept.select("account_id", F.to_date("request_date").alias("dt"))


def _lines(records: DataFrame) -> DataFrame:
    """The records as the raw zone holds them: ``account_id``, ``dt``, ``line``."""
    return records.select("account_id", F.to_date("request_date").alias("dt"),
                          F.coalesce(F.col("record"), F.lit("null")).alias("line"))


def read_raw_zone(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed lines with their run keys: ``account_id``, ``dt``, ``line``."""
    df = spark.read.option("basePath", raw_root).text(raw_root)
    if "dt" not in df.columns:  # nothing has landed so far
        return spark.createDataFrame([], "account_id bigint, dt date, line string")
    return df.select(F.col("account_id").cast("bigint"), F.col("dt").cast("date"),
                     F.col("value").alias("line"))


def run_ingest(spark: SparkSession, pages: DataFrame, zones: IngestZones,
               load_mode: str = "append") -> DataFrame:
    """Run the daily job for every (account, day) in ``pages``; return the run status table.

    Steps per run: pick the complete extract attempt (fail if none), land its raw lines,
    curate them (invalid values become NULL, ``run_date`` is the requested day), gate on
    a non-empty curated output, write curated Parquet, and load the run into the warehouse
    table (``append``, or ``replace`` to swap out that run's earlier rows).
    """
    if load_mode not in ("append", "replace"):
        raise ValueError("load_mode must be 'append' or 'replace'")
    outcomes = P.attempt_outcomes(pages).cache()
    kept = P.kept_attempts(outcomes).cache()
    records = P.flatten_pages(P.extract_day_pages(pages, outcomes))
    land_raw_jsonl(spark, records, kept, zones.raw)

    # Only the records of attempts kept in this run go on; a failed extract has none, whatever an
    # earlier run landed for its day.
    curated = C.curate(_lines(records), F.date_format("dt", "yyyy-MM-dd"), keep=RUN_KEYS)
    good = curated.select(*WAREHOUSE_COLUMNS).cache()
    extracted, filled = _runs_of(kept), _runs_of(kept.where("items > 0"))
    replace_partitions(good, zones.curated, extracted, filled)
    if load_mode == "append":
        good.write.mode("append").partitionBy(*RUN_KEYS).parquet(zones.warehouse)
    else:
        replace_partitions(good, zones.warehouse, extracted, filled)
    good.unpersist()

    found = kept.select("account_id", F.to_date("request_date").alias("dt"),
                        F.col("items").alias("rows"), F.lit(True).alias("extracted"))
    status = _runs_of(outcomes).distinct().join(found, RUN_KEYS, "left")
    ok = F.coalesce(F.col("extracted"), F.lit(False)) & (F.coalesce(F.col("rows"), F.lit(0)) > 0)
    message = (
        F.when(~F.coalesce(F.col("extracted"), F.lit(False)), F.lit("no complete extract attempt"))
        .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("curated output has no rows"))
        .otherwise(F.lit("loaded"))
    )
    runs = status.select("account_id", "dt", ok.alias("succeeded"), message.alias("message"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    overwrite_partitions(runs, zones.runs, RUN_KEYS)
    for cached in (outcomes, kept):
        cached.unpersist()
    return spark.read.schema(RUNS_SCHEMA).parquet(zones.runs)


def read_warehouse(spark: SparkSession, zones: IngestZones) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(zones.warehouse).select(*WAREHOUSE_COLUMNS)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_pages")


def extract_day_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each account-day's highest complete extract attempt."""
    return P.extract_day_pages(_pages(spark, tables_dir))


def flatten_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per item of each kept page."""
    return P.flatten_pages(P.extract_day_pages(_pages(spark, tables_dir)))


def qc_page_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of each account-day's extract attempts, kept pages and records."""
    return P.day_status(_pages(spark, tables_dir))


def land_raw_jsonl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every kept account-day as JSON Lines and read the raw zone back."""
    pages = _pages(spark, tables_dir)
    outcomes = P.attempt_outcomes(pages)
    kept = P.kept_attempts(outcomes)
    records = P.flatten_pages(P.extract_day_pages(pages, outcomes))
    zones = IngestZones.under(new_work_dir(spark, "ingest"))
    land_raw_jsonl(spark, records, kept, zones.raw)
    return read_raw_zone(spark, zones.raw)


def daily_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for every account and requested day; return the loaded rows."""
    zones = IngestZones.under(new_work_dir(spark, "ingest"))
    run_ingest(spark, _pages(spark, tables_dir), zones, "append")
    return read_warehouse(spark, zones)


def ingest_rerun_job(spark: SparkSession, tables_dir: str, rerun_from: str = "2026-01-05") -> DataFrame:
    """Run every account-day, then rerun the days from ``rerun_from`` on; no row is duplicated."""
    pages = _pages(spark, tables_dir)
    zones = IngestZones.under(new_work_dir(spark, "ingest"))
    run_ingest(spark, pages, zones, "append")
    run_ingest(spark, pages.where(F.col("request_date") >= F.lit(rerun_from)), zones, "replace")
    return read_warehouse(spark, zones)


def paged_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request every account's day anew, answered by recorded replies; the successful attempts' pages.

    An attempt that fails is repeated from page 1, twice at most. Account-days whose three attempts all
    failed are written to the table ``failed_runs`` beside the responses.
    """
    use_utc(spark)
    replies = read_table(spark, tables_dir, "api_replies")
    pages, _ = land_extracts(spark, replay_requests(replies), replies, new_work_dir(spark, "replay"))
    return pages

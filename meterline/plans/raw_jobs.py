"""Jobs over the landed raw lines: curation, day scans and writes, raw-zone checks and audits.

Each job takes the Spark session and the folder holding the input tables, reads the
``raw_lines`` table (one landed JSON record per row with its landing day ``dt``), and returns
a DataFrame. Jobs that write (curated zones, check tables) write under a fresh folder of the
session's shared work root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.contract import CONTRACT_FIELDS, CURATED_COLUMNS
from meterline.functions.records import json_text, parse_record, with_fields
from meterline.operators import curate as C
from meterline.operators import quality as Q
from meterline.operators import raw_audit as A
from meterline.operators.sinks import overwrite_partitions, replace_partitions, sized_within_partitions, write_day
from meterline.session import new_work_dir, read_table, use_utc
from meterline.sources.json_lines import scan_json_lines
from meterline.sources.raw_zone import day_filter, day_partition_scan, range_filter

SPAN_START = "2026-01-01"
SPAN_END = "2026-01-30"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_lines")


# ---------------------------------------------------------------- projections and casts


def project_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight contract fields of every raw record as JSON text, keyed by line_id."""
    return C.project_contract(_raw(spark, tables_dir), keep=["line_id"])


def cast_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, dimensions and metric name of every raw record as text."""
    return C.cast_strings(_raw(spark, tables_dir), keep=["line_id"])


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every raw record as an instant (NULL when invalid)."""
    return C.parse_event_time(_raw(spark, tables_dir), keep=["line_id"])


def cast_metric_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric value of every raw record as a double (NULL when invalid)."""
    return C.cast_metric_value(_raw(spark, tables_dir), keep=["line_id"])


def stamp_run_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row stamped with its batch (landing) date as text."""
    raw = _raw(spark, tables_dir)
    return C.stamp_run_date(raw.select("line_id", "dt"), F.col("dt")).select("line_id", "run_date")


# ---------------------------------------------------------------- curation with writes


def curate_day(spark: SparkSession, raw: DataFrame, curated_root: str, day: str,
               on_error: str = "null", files: int = 8, case_sensitive: bool = False) -> DataFrame:
    """Curate one landed day, gate it, and replace that day in the curated zone.

    The day's rows are read with a pushed-down ``dt`` filter. Before writing, the day must
    have rows and at least one line holding each contract column (ignoring case unless
    ``case_sensitive``). The day is written as ``files`` Parquet files under ``dt=<day>``.
    Returns the written day read back.
    """
    day_rows = day_filter(raw, day)
    # Parse the day once: the guard and the write both read the persisted parsed rows.
    parsed = C.with_record(day_rows).persist(StorageLevel.MEMORY_AND_DISK)
    if case_sensitive:
        rec = parse_record("line")
        conds = {name: F.map_contains_key(rec, name) for name in CONTRACT_FIELDS}
    else:
        conds = {name: F.col(C._REC)[name].isNotNull() for name in CONTRACT_FIELDS}
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(n) for n, c in conds.items()]
    try:
        measures = parsed.agg(F.count(F.lit(1)).alias("rows"), *flags).first()
        if measures["rows"] == 0:
            raise RuntimeError(f"Landed day {day} has no rows")
        Q.guard_required_columns({n: measures[n] for n in CONTRACT_FIELDS}, f"landed day {day}")
        curated = parsed.select(*C.curated_columns(day, on_error))
        write_day(curated, curated_root, day, files=files)
    finally:
        parsed.unpersist()
    return day_partition_scan(spark, curated_root, day).select(*CURATED_COLUMNS)


def curate_day_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-15",
                   on_error: str = "null") -> DataFrame:
    """Curate landed day 2026-01-15 into the curated zone and return it."""
    root = new_work_dir(spark, "curated")
    return curate_day(spark, _raw(spark, tables_dir), root, day, on_error)


def backfill(raw: DataFrame, curated_root: str, start: str, end: str, on_error: str = "null") -> None:
    """Curate landed days ``start``..``end`` in one job and replace exactly those days.

    Each row's ``run_date`` is its own landing day. A day of the range without landed lines ends
    up empty; days outside the range keep their files, so reruns add nothing.
    """
    landed = range_filter(raw, start, end)
    rows = C.curate_by_landing_day(landed, on_error=on_error)
    days = raw.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("dt"))
    replace_partitions(sized_within_partitions(rows, ["dt"]), curated_root, days, filled=landed)


def backfill_gated(raw: DataFrame, curated_root: str, start: str, end: str,
                   on_error: str = "null") -> DataFrame:
    """Backfill only the days that pass their quality gate; raise naming the failed days.

    The gate (min_rows, then required_columns, as in ``daily_results``) is computed in one
    aggregation; passing days are curated and written, failed days write nothing. Returns the
    gate table when every day passed, otherwise raises ``QualityGateError`` with the first
    failed day's message after the passing days are written.
    """
    gated = Q.gate(daily_results(raw, start, end, with_extra=False), ["dt"]).cache()
    passing = gated.where(F.col("passed")).select("dt")
    rows = range_filter(raw, start, end).join(F.broadcast(passing), "dt", "left_semi")
    curated = C.curate_by_landing_day(rows, on_error=on_error)
    overwrite_partitions(sized_within_partitions(curated, ["dt"]), curated_root, ["dt"])
    failed = gated.where(~F.col("passed")).orderBy("dt").select("dt", "message").limit(1).collect()
    if failed:
        raise Q.QualityGateError(f"{failed[0]['dt']}: {failed[0]['message']}")
    return gated


def read_days(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    return spark.read.parquet(root).where(
        F.col("dt").between(F.lit(_dt.date.fromisoformat(start)), F.lit(_dt.date.fromisoformat(end)))
    )


def backfill_range_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                       end: str = SPAN_END) -> DataFrame:
    """Curate the landed days of the span in one job and return them from the curated zone."""
    root = new_work_dir(spark, "curated")
    backfill(_raw(spark, tables_dir), root, start, end)
    return read_days(spark, root, start, end).select(*CURATED_COLUMNS, "dt")


def rebalance_files_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-24",
                        files: int = 8) -> DataFrame:
    """Curate the spike day into eight similar-sized files and return the rows read back."""
    root = new_work_dir(spark, "curated")
    return curate_day(spark, _raw(spark, tables_dir), root, day, files=files)


def day_partition_scan_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-24") -> DataFrame:
    """Land the raw lines as a zone partitioned by landing day, then read one day of it."""
    raw = _raw(spark, tables_dir)
    zone = new_work_dir(spark, "raw-zone")
    overwrite_partitions(sized_within_partitions(raw, ["dt"]), zone, ["dt"])
    return day_partition_scan(spark, zone, day).select("line_id", "dt", "source_file", "line_no", "line")


def jsonl_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as a record with the types of its own day, as a source without a schema gives them."""
    return scan_json_lines(_raw(spark, tables_dir))


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split all raw lines into curated rows and a quarantine; return the quarantine table."""
    raw = _raw(spark, tables_dir)
    good, bad, tagged = C.split_quarantine(raw, F.col("dt").cast("string"), keep=["line_id"])
    work = new_work_dir(spark, "quarantine")
    overwrite_partitions(sized_within_partitions(good, ["dt"]), f"{work}/curated", ["dt"])
    bad.write.mode("overwrite").parquet(f"{work}/quarantine")
    tagged.unpersist()
    return spark.read.parquet(f"{work}/quarantine").select("line_id", "dt", "reason", "line")


def dedup_raw_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One curated row per event id: the version from the latest landed line."""
    curated = C.curate_by_landing_day(_raw(spark, tables_dir), keep=["line_id"])
    latest = A.latest_per_key(curated, "event_id", ["line_id"])
    return latest.select("event_id", "line_id", *[c for c in CURATED_COLUMNS if c != "event_id"], "dt")


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events landed on another day than their UTC event day, by landing day and lag."""
    curated = C.curate_by_landing_day(_raw(spark, tables_dir))
    return A.late_arrivals(curated)


# ---------------------------------------------------------------- raw-zone checks


def guard_non_empty_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                        end: str = SPAN_END) -> DataFrame:
    """Per day of the span: landed rows and whether the day may be curated (rows > 0)."""
    raw = _raw(spark, tables_dir)
    counts = raw.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    days = Q.fill_days(counts, Q.day_spine(spark, start, end), ["rows"])
    return days.select("dt", "rows", (F.col("rows") > 0).alias("passed"))


def guard_required_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed day: contract columns that no line of the day carries (ignoring case)."""
    m = Q.raw_day_measures(_raw(spark, tables_dir))
    missing = Q.missing_names({n: F.col(f"has_{n}") for n in CONTRACT_FIELDS})
    return m.select("dt", missing.alias("missing"), (F.size(missing) == 0).alias("passed"))


def _total_rows(per_day: DataFrame) -> DataFrame:
    """Attach the landed rows of all days (one row per day, so the window is small)."""
    return per_day.withColumn("total", F.sum("rows").over(Window.partitionBy()))


def _with_total(days: DataFrame) -> DataFrame:
    """Spread the all-days total onto zero-filled days too."""
    return days.withColumn("total", F.coalesce(F.max("total").over(Window.partitionBy()), F.lit(0)))


def min_rows_results(raw: DataFrame, start: str, end: str) -> DataFrame:
    """``min_rows`` per day of the span; minimum is half the mean landed rows per span day."""
    span_days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    counts = raw.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    days = _with_total(Q.fill_days(_total_rows(counts), Q.day_spine(raw.sparkSession, start, end),
                                   ["rows"]))
    minimum = F.floor(F.lit(0.5) * F.col("total") / F.lit(span_days))
    return days.select("dt", *Q.min_rows_result(F.col("rows"), minimum))


def qc_min_rows_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                    end: str = SPAN_END) -> DataFrame:
    """Each day of the span holds at least half the mean number of landed rows per day."""
    return min_rows_results(_raw(spark, tables_dir), start, end)


def qc_required_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed day carries every contract column (case-insensitively)."""
    m = Q.raw_day_measures(_raw(spark, tables_dir))
    return m.select("dt", *Q.required_columns_result({n: F.col(f"has_{n}") for n in CONTRACT_FIELDS}))


def daily_results(raw: DataFrame, start: str, end: str, volume_days: int = 7,
                  volume_tolerance: float = 0.5, max_null_time_share: float = 0.02,
                  with_extra: bool = True) -> DataFrame:
    """All daily raw-zone checks from one aggregation of the input.

    Rows: (dt, ordinal, name, passed, detail) for every day of the span, in check order
    min_rows, required_columns, then (``with_extra``) volume and null_event_time. Without the
    extra checks, a day with no landed lines has only its min_rows result.
    """
    spark = raw.sparkSession
    span_days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    measures = _total_rows(Q.raw_day_measures(raw))
    days = _with_total(Q.fill_days(measures, Q.day_spine(spark, start, end),
                                   ["rows", "null_event_time"]))
    minimum = F.floor(F.lit(0.5) * F.col("total") / F.lit(span_days))
    flags = {n: F.col(f"has_{n}") for n in CONTRACT_FIELDS}
    baseline = Q.volume_baseline(days, volume_days)
    days = days.withColumn("baseline", baseline)
    checks = [F.struct(F.lit(1).alias("ordinal"), *Q.min_rows_result(F.col("rows"), minimum)),
              F.struct(F.lit(2).alias("ordinal"), *Q.required_columns_result(flags))]
    if with_extra:
        share = F.col("null_event_time") / F.col("rows")
        checks.append(F.struct(
            F.lit(3).alias("ordinal"), F.lit("volume").alias("name"),
            Q.volume_passed(F.col("rows"), F.col("baseline"), volume_tolerance).alias("passed"),
            F.format_string("rows=%d, baseline=%s", F.col("rows"),
                            F.coalesce(F.format_number("baseline", 1), F.lit("none"))).alias("detail")))
        checks.append(F.struct(
            F.lit(4).alias("ordinal"), F.lit("null_event_time").alias("name"),
            ((F.col("rows") > 0) & (share <= F.lit(max_null_time_share))).alias("passed"),
            F.format_string("null_event_time=%d, rows=%d", F.col("null_event_time"),
                            F.col("rows")).alias("detail")))
    results = days.select("dt", F.col("has_event_id").isNotNull().alias("__landed"),
                          F.explode(F.array(*checks)).alias("r")).select("dt", "__landed", "r.*")
    if not with_extra:
        # The required-columns check has no result for a day without landed lines.
        results = results.where(F.col("__landed") | (F.col("name") != "required_columns"))
    return results.drop("__landed")


def qc_gate_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                end: str = SPAN_END) -> DataFrame:
    """Per day: min_rows then required_columns combined into pass/fail and one message."""
    results = daily_results(_raw(spark, tables_dir), start, end, with_extra=False)
    return Q.gate(results, ["dt"])


def run_status(gated: DataFrame, rows: DataFrame) -> DataFrame:
    """Success or failure and the notification text of each day's run."""
    j = gated.join(rows, "dt", "left")
    ok = F.coalesce(F.col("rows"), F.lit(0)) > 0
    succeeded = ok & F.col("passed")
    run_date = F.date_format("dt", "yyyy-MM-dd")
    reason = F.when(~ok, F.lit("no landed lines")).otherwise(F.col("message"))
    message = F.when(succeeded, F.concat(F.lit("✅ Media usage ETL succeeded for "), run_date)).otherwise(
        F.concat(F.lit("❌ Media usage ETL failed for "), run_date, F.lit(": "), reason)
    )
    return j.select(run_date.alias("run_date"), succeeded.alias("succeeded"), message.alias("message"))


def notify_runs(status: DataFrame, send=None) -> bool:
    """Send one notification per run (its ``message``) when a sender is configured.

    ``send`` is called with each message on the executors, so it must be picklable (for
    example a function posting to a chat webhook). Without a sender nothing is sent.
    Returns whether notifications were sent.
    """
    if send is None:
        return False

    def deliver(rows) -> None:
        for row in rows:
            send(row["message"])

    status.select("message").foreachPartition(deliver)
    return True


def run_status_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                   end: str = SPAN_END) -> DataFrame:
    """Status and notification text per day of the span from its quality gate."""
    raw = _raw(spark, tables_dir)
    results = daily_results(raw, start, end, with_extra=False)
    rows = results.where(F.col("name") == "min_rows").select(
        "dt", F.regexp_extract("detail", r"row_count=(\d+)", 1).cast("bigint").alias("rows"))
    return run_status(Q.gate(results, ["dt"]), rows)


def qc_volume_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                  end: str = SPAN_END, days: int = 7, tolerance: float = 0.5) -> DataFrame:
    """Each day's landed rows against the mean of the previous seven days of the span."""
    raw = _raw(spark, tables_dir)
    counts = raw.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    filled = Q.fill_days(counts, Q.day_spine(spark, start, end), ["rows"])
    with_base = filled.withColumn("baseline", Q.volume_baseline(filled, days))
    return with_base.select(
        "dt", "rows", "baseline",
        Q.volume_passed(F.col("rows"), F.col("baseline"), tolerance).alias("passed"))


def daily_qc_suite_job(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                       end: str = SPAN_END) -> DataFrame:
    """All daily checks of the raw zone in one pass; writes the check table and the gate."""
    results = daily_results(_raw(spark, tables_dir), start, end)
    work = new_work_dir(spark, "qc")
    results.write.mode("overwrite").parquet(f"{work}/checks")
    checks = spark.read.parquet(f"{work}/checks")
    Q.gate(checks, ["dt"]).write.mode("overwrite").parquet(f"{work}/gate")
    return checks.select("dt", "name", "passed", "detail")


def qc_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed day: repeated lines, conflicting resends and ids also landed on other days."""
    raw = _raw(spark, tables_dir)
    fields = with_fields(raw.select("dt", "line"), ["event_id"], "line", "__f")
    curated = fields.select("dt", json_text(F.col("__f")["event_id"]).alias("event_id"),
                            A.line_digest().alias("digest"))
    return A.duplicate_measures(curated)


def qc_schema_drift_job(spark: SparkSession, tables_dir: str, baseline_day: str = SPAN_START) -> DataFrame:
    """Fields added, removed or changed in JSON kind per landed day against the first day."""
    return A.schema_drift(_raw(spark, tables_dir), baseline_day)




def heavy_users_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per landing day, users behind at least one percent of the day's lines, with counts."""
    from meterline.operators.approx import heavy_users

    curated = C.curate_by_landing_day(_raw(spark, tables_dir))
    return heavy_users(curated.select("dt", "user_id"), share)

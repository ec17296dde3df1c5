"""Jobs over the warehouse fact table: reports, forecasts, checks, loads and layouts.

Each job takes the Spark session and the folder holding the input tables and returns a
DataFrame. Where a job's result can be stated in SQL, the SQL (DuckDB dialect, over views
named after the tables) sits beside it as a ``*_SQL`` constant; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.contract import CONTRACT_FIELDS, CURATED_COLUMNS
from meterline.functions.aggregates import exact_sum, finite
from meterline.functions.parsing import loose_text, metric_key, utc_date
from meterline.operators import approx as AP
from meterline.operators import fact_checks as FC
from meterline.operators import forecast as FO
from meterline.operators import reports as RP
from meterline.operators.dimensions import product_lookup, with_category, with_facility
from meterline.operators.joins import bounded_broadcast
from meterline.operators.raw_audit import latest_per_key
from meterline.operators.sinks import clustered_layout, overwrite_partitions, replace_partitions, sized_within_partitions
from meterline.session import new_work_dir, read_table, shared_root, use_utc

SPAN_START = "2026-01-01"
SPAN_END = "2026-01-30"
ZONE_COLUMNS = CURATED_COLUMNS + ["dt"]


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "fact_usage")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


# Exact sum of metric values in SQL, matching ``exact_sum``.
_SUM = "CAST(SUM(CAST(metric_value AS DECIMAL(38,6))) AS DOUBLE)"
_UTC_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
_CATEGORY_JOIN = (
    "LEFT JOIN product_catalog c ON lower(trim(nfc_normalize(f.product))) = c.product_code"
)

# ---------------------------------------------------------------- revenue and usage reports

REVENUE_BY_GROUP_SQL = f"""
SELECT product, region, facility, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       {_SUM} AS revenue
FROM fact_usage WHERE lower(trim(metric_name)) = 'revenue'
GROUP BY product, region, facility
"""


def report_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue events, distinct users and revenue by product, region and facility as stored."""
    return RP.revenue_by_group(_facts(spark, tables_dir))


REVENUE_ROLLUP_SQL = f"""
SELECT CAST(CASE GROUPING(product, region, facility) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       product, region, facility, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       {_SUM} AS revenue
FROM fact_usage WHERE lower(trim(metric_name)) = 'revenue'
GROUP BY ROLLUP (product, region, facility)
"""


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue with subtotals per (product, region), per product and a grand total."""
    return RP.revenue_rollup(_facts(spark, tables_dir))


MEDIA_USAGE_SQL = f"""
SELECT {_UTC_DAY} AS day, product, metric_name, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users, {_SUM} AS value_sum
FROM fact_usage GROUP BY ALL
"""


def report_media_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and summed value by UTC event day, product and metric."""
    return RP.media_usage(_facts(spark, tables_dir))


VIDEO_VISITS_SQL = f"""
SELECT {_UTC_DAY} AS day, facility, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS visitors,
       {_SUM} / COUNT(metric_value) AS mean_minutes
FROM fact_usage WHERE lower(trim(metric_name)) = 'video_visit' GROUP BY ALL
"""


def report_video_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video visits, distinct visitors and mean visit minutes by UTC event day and facility."""
    return RP.video_visits(_facts(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(f.event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       COALESCE(c.category, 'unknown') AS category,
       COUNT(DISTINCT f.user_id) AS users, COUNT(*) AS events
FROM fact_usage f {_CATEGORY_JOIN}
WHERE f.event_time IS NOT NULL GROUP BY ALL
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users and events per UTC event day and product category."""
    facts = _facts(spark, tables_dir)
    return RP.daily_active_users(with_category(facts, _catalog(spark, tables_dir)))


TOP_USERS_SQL = f"""
WITH t AS (
  SELECT region, user_id, {_SUM} AS minutes FROM fact_usage
  WHERE lower(trim(metric_name)) = 'watch_minutes' AND user_id IS NOT NULL
    AND region IS NOT NULL AND metric_value IS NOT NULL
  GROUP BY region, user_id),
r AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY minutes DESC, user_id)
         AS INTEGER) AS rank, user_id, minutes FROM t)
SELECT * FROM r WHERE rank <= 10
"""


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most watch minutes in each region over the span."""
    return RP.top_users(_facts(spark, tables_dir))


USAGE_BY_LOCAL_DAY_SQL = f"""
SELECT fc.facility_code, CAST(f.event_time AT TIME ZONE fc.time_zone AS DATE) AS local_date,
       COUNT(*) AS events, CAST(SUM(CAST(f.metric_value AS DECIMAL(38,6))) AS DOUBLE) AS minutes
FROM fact_usage f JOIN facilities fc ON f.facility = fc.facility_code
WHERE lower(trim(f.metric_name)) = 'watch_minutes' AND f.event_time IS NOT NULL
GROUP BY ALL
"""


def usage_by_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch minutes and events per facility and calendar day in the facility's time zone."""
    facts = _facts(spark, tables_dir)
    facilities = read_table(spark, tables_dir, "facilities")
    return RP.usage_by_local_day(with_facility(facts, facilities, ["time_zone"]))


REVENUE_PER_USER_SQL = f"""
SELECT COALESCE(c.category, 'unknown') AS category,
       CAST(SUM(CAST(f.metric_value AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT f.user_id) AS paying_users,
       CASE WHEN COUNT(DISTINCT f.user_id) > 0
            THEN CAST(SUM(CAST(f.metric_value AS DECIMAL(38,6))) AS DOUBLE)
                 / COUNT(DISTINCT f.user_id) END AS arpu
FROM fact_usage f {_CATEGORY_JOIN}
WHERE lower(trim(f.metric_name)) = 'revenue' AND f.metric_value IS NOT NULL
GROUP BY ALL
"""


def revenue_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, paying users and revenue per paying user for each product category."""
    facts = _facts(spark, tables_dir)
    return RP.revenue_per_user(with_category(facts, _catalog(spark, tables_dir)))


USER_DAILY_PIVOT_SQL = f"""
SELECT user_id, {_UTC_DAY} AS day, COUNT(*) AS events,
""" + ",\n".join(
    f"       CAST(SUM(CAST(metric_value AS DECIMAL(38,6))) FILTER "
    f"(WHERE lower(trim(metric_name)) = '{m}') AS DOUBLE) AS {m}"
    for m in ["watch_minutes", "plays", "video_visit", "revenue", "downloads", "ad_impressions"]
) + """
FROM fact_usage WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""


def user_daily_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and UTC event day with each metric's daily total in its own column."""
    return RP.user_daily_pivot(_facts(spark, tables_dir))


PRODUCT_MAPPING_SQL = """
SELECT f.product, lower(trim(nfc_normalize(f.product))) AS normalized, c.product_code,
       COALESCE(c.category, 'unknown') AS category, COUNT(*) AS rows
FROM fact_usage f LEFT JOIN product_catalog c
  ON lower(trim(nfc_normalize(f.product))) = c.product_code
GROUP BY ALL
"""


def product_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct product text of the facts mapped to a catalog product and category."""
    return product_lookup(_facts(spark, tables_dir), _catalog(spark, tables_dir))


CATEGORY_COMPARE_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', CAST(f.event_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
         COALESCE(c.category, 'unknown') AS category,
         CAST(SUM(CAST(f.metric_value AS DECIMAL(38,6))) AS DOUBLE) AS total
  FROM fact_usage f {_CATEGORY_JOIN}
  WHERE lower(trim(f.metric_name)) = 'revenue' AND f.event_time IS NOT NULL
    AND f.metric_value IS NOT NULL
  GROUP BY ALL)
SELECT a.week, a.category, a.total,
       CASE WHEN SUM(a.total) OVER (PARTITION BY a.week) <> 0
            THEN a.total / SUM(a.total) OVER (PARTITION BY a.week) END AS share,
       CAST(dense_rank() OVER (PARTITION BY a.week ORDER BY a.total DESC) AS INTEGER) AS rank,
       a.total - p.total AS change
FROM w a LEFT JOIN w p ON p.category = a.category AND p.week = a.week - INTERVAL 7 DAY
"""


def report_category_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue per category with share, rank and change from the previous week."""
    facts = _facts(spark, tables_dir)
    return RP.category_compare(with_category(facts, _catalog(spark, tables_dir)))


LATE_FACT_ROWS_SQL = f"""
SELECT dt, CAST(dt - {_UTC_DAY} AS INTEGER) AS lag_days, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users
FROM fact_usage WHERE event_time IS NOT NULL AND dt <> {_UTC_DAY}
GROUP BY ALL
"""


def late_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows whose load day differs from their UTC event day, by load day and lag.

    The warehouse counterpart of the raw zone's late-arrival count: it shows how much of each
    loaded day belongs to other event days (late events, or events a day ahead).
    """
    from meterline.operators.raw_audit import late_arrivals

    return late_arrivals(_facts(spark, tables_dir).select("dt", "event_time", "user_id"))


# ---------------------------------------------------------------- forecasts

_DAILY_REVENUE_SQL = f"""
WITH d AS (
  SELECT region, {_UTC_DAY} AS day, {_SUM} AS total FROM fact_usage
  WHERE lower(trim(metric_name)) = 'revenue' AND region IS NOT NULL
    AND event_time IS NOT NULL AND metric_value IS NOT NULL
    AND {_UTC_DAY} BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}'
  GROUP BY ALL),
s AS (
  SELECT r.region, CAST(g.day AS DATE) AS day FROM (SELECT DISTINCT region FROM d) r,
         range(DATE '{SPAN_START}', DATE '{SPAN_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) g(day)),
z AS (
  SELECT s.region, s.day, CAST(s.day - DATE '{SPAN_START}' AS DOUBLE) AS x,
         COALESCE(d.total, 0) AS total
  FROM s LEFT JOIN d USING (region, day))
"""

FORECAST_SQL = _DAILY_REVENUE_SQL + f"""
, f AS (SELECT region, regr_slope(total, x) AS slope, regr_intercept(total, x) AS intercept
        FROM z GROUP BY region)
SELECT f.region, CAST(h.d AS DATE) AS forecast_date,
       f.intercept + f.slope * CAST(CAST(h.d AS DATE) - DATE '{SPAN_START}' AS DOUBLE) AS forecast,
       f.slope, f.intercept
FROM f, range(DATE '{SPAN_END}' + INTERVAL 1 DAY, DATE '{SPAN_END}' + INTERVAL 8 DAY,
              INTERVAL 1 DAY) h(d)
"""


def _daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_totals(_facts(spark, tables_dir), "revenue", "region", SPAN_START, SPAN_END)


def report_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day revenue forecast per region from a least-squares trend over the span."""
    return FO.linear_trend(_daily_revenue(spark, tables_dir), "region", SPAN_START, SPAN_END, 7)


def forecast_weekday_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day revenue forecast per region from a trend plus weekday-effects model."""
    return FO.weekday_trend(_daily_revenue(spark, tables_dir), "region", SPAN_START, SPAN_END, 7)


def forecast_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day revenue forecast per region by Holt linear exponential smoothing."""
    return FO.holt_linear(_daily_revenue(spark, tables_dir), "region", SPAN_END, 0.5, 0.3, 7)


# ---------------------------------------------------------------- approximate measures


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three revenue forecasts tested on the span's last week and ranked per region.

    The best-ranked method is the one to publish for a region.
    """
    facts = _facts(spark, tables_dir).where(finite("metric_value"))
    daily = RP.daily_totals(facts, "revenue", "region", SPAN_START, SPAN_END).cache()
    return FO.backtest(daily, "region", SPAN_START, SPAN_END)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct users per landing day and product category."""
    facts = _facts(spark, tables_dir)
    return AP.distinct_users(with_category(facts, _catalog(spark, tables_dir)))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each metric's finite values."""
    return AP.value_quantiles(_facts(spark, tables_dir))


# ---------------------------------------------------------------- checks on the fact table

FRESHNESS_SQL = """
SELECT facility, max(event_time) AS latest_event_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-31 06:00:00+00') - epoch_us(max(event_time)))
                  / 1000000.0) AS BIGINT) AS lag_seconds,
       COALESCE(floor((epoch_us(TIMESTAMPTZ '2026-01-31 06:00:00+00') - epoch_us(max(event_time)))
                  / 1000000.0) <= 129600, false) AS passed
FROM fact_usage GROUP BY facility
"""


def qc_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-31T06:00:00Z",
                 max_lag_hours: int = 36) -> DataFrame:
    """Per facility: the latest event time and whether it is within 36 hours of the as-of time."""
    return FC.freshness(_facts(spark, tables_dir), as_of, max_lag_hours * 3600)


NULL_THRESHOLD_SQL = "\nUNION ALL\n".join(
    f"SELECT dt, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"(COUNT(*) - COUNT({c})) / COUNT(*) AS null_fraction, "
    f"(COUNT(*) - COUNT({c})) / COUNT(*) <= 0.01 AS passed FROM fact_usage GROUP BY dt"
    for c in CONTRACT_FIELDS
)


def qc_null_threshold(spark: SparkSession, tables_dir: str, limit: float = 0.01) -> DataFrame:
    """Per day and column: share of NULLs against a limit of one percent."""
    return FC.null_threshold(_facts(spark, tables_dir), limit)


COMPLETENESS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS dt
              FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
e AS (SELECT days.dt, f.facility_code FROM days JOIN facilities f
      ON f.opened_on <= days.dt AND (f.closed_on IS NULL OR f.closed_on > days.dt))
SELECT dt, facility_code FROM e
WHERE NOT EXISTS (SELECT 1 FROM fact_usage u WHERE u.dt = e.dt AND u.facility = e.facility_code)
"""


def qc_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and open-facility cells of the span with no fact rows at all."""
    facts = _facts(spark, tables_dir)
    return FC.completeness(facts, read_table(spark, tables_dir, "facilities"), SPAN_START, SPAN_END)


DISTRIBUTION_SQL = f"""
WITH v AS (
  SELECT dt, CAST(least(floor(metric_value / 10), 20) AS INTEGER) AS bin FROM fact_usage
  WHERE lower(trim(metric_name)) = 'watch_minutes' AND metric_value IS NOT NULL
    AND isfinite(metric_value) AND metric_value >= 0),
b AS (SELECT bin, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM v
      WHERE dt BETWEEN DATE '2026-01-01' AND DATE '2026-01-07' GROUP BY bin),
d AS (SELECT dt, bin, COUNT(*) AS n FROM v GROUP BY dt, bin),
t AS (SELECT dt, SUM(n) AS values FROM d GROUP BY dt),
bins AS (SELECT t.dt, g.bin FROM t, range(0, 21) g(bin))
SELECT t.dt, CAST(t.values AS BIGINT) AS values,
       0.5 * SUM(abs(COALESCE(d.n, 0) / t.values - COALESCE(b.share, 0))) AS tvd,
       0.5 * SUM(abs(COALESCE(d.n, 0) / t.values - COALESCE(b.share, 0))) <= 0.1 AS passed
FROM bins JOIN t USING (dt) LEFT JOIN d ON d.dt = bins.dt AND d.bin = bins.bin
LEFT JOIN b ON b.bin = bins.bin
GROUP BY t.dt, t.values
"""


def qc_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily watch-minute histograms against the first week's, by total variation distance."""
    return FC.distribution_tvd(_facts(spark, tables_dir), "watch_minutes", "2026-01-01",
                               "2026-01-07", 0.1)


ANOMALY_SQL = f"""
WITH t AS (
  SELECT dt, lower(trim(metric_name)) AS metric, {_SUM} AS total FROM fact_usage
  WHERE metric_name IS NOT NULL GROUP BY ALL),
s AS (SELECT m.metric, CAST(g.d AS DATE) AS dt FROM (SELECT DISTINCT metric FROM t) m,
      range(DATE '{SPAN_START}', DATE '{SPAN_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)),
z AS (SELECT s.dt, s.metric, COALESCE(t.total, 0) AS total FROM s LEFT JOIN t USING (dt, metric)),
w AS (
  SELECT dt, metric, total,
         COUNT(total) OVER p AS n, avg(total) OVER p AS m, stddev_samp(total) OVER p AS sd
  FROM z WINDOW p AS (PARTITION BY metric ORDER BY dt
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT dt, metric, total, CASE WHEN n >= 2 THEN m END AS mean, CASE WHEN n >= 2 THEN sd END AS sd,
       COALESCE(n >= 2 AND abs(total - m) > 3 * sd, false) AS anomaly
FROM w
"""


def qc_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metric totals over three standard deviations from the trailing seven-day mean."""
    return FC.anomaly(_facts(spark, tables_dir), SPAN_START, SPAN_END, 7, 3.0)


ANOMALY_DRILLDOWN_SQL = f"""
WITH flagged AS (
  SELECT dt, metric, total - mean AS metric_change, CAST(least(7, dt - DATE '{SPAN_START}') AS INTEGER) AS days
  FROM ({ANOMALY_SQL}) WHERE anomaly
), facts AS (
  SELECT f.dt AS day, lower(trim(metric_name)) AS metric, metric_value, c.product_code, lower(trim(region)) AS region, facility
  FROM fact_usage f {_CATEGORY_JOIN}
), parts AS (
  SELECT day, metric, metric_value, 'product' AS dimension, product_code AS value FROM facts
  UNION ALL SELECT day, metric, metric_value, 'region', region FROM facts
  UNION ALL SELECT day, metric, metric_value, 'facility', facility FROM facts
), sums AS (
  SELECT dt, metric, metric_change, dimension, value,
         COALESCE(SUM(metric_value) FILTER (WHERE day = dt), 0) AS total,
         COALESCE(SUM(metric_value) FILTER (WHERE day < dt), 0) / days AS mean
  FROM flagged JOIN parts USING (metric) WHERE day BETWEEN dt - days AND dt
  GROUP BY dt, metric, metric_change, days, dimension, value
)
SELECT dt, metric, dimension, value, total, mean, total - mean AS change, (total - mean) / metric_change AS share FROM sums
"""


def anomaly_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products, regions and facilities are behind each anomaly of the daily totals.

    The facts are read once, into totals by day, metric and all three dimensions.
    """
    shared_root(spark)
    facts, catalog = _facts(spark, tables_dir), _catalog(spark, tables_dir)
    codes = bounded_broadcast(product_lookup(facts, catalog).select(F.col("product").alias("text"), "product_code"))
    coded = facts.join(codes, F.col("product").eqNullSafe(F.col("text")), "left")
    keys = [metric_key(F.col("metric_name")).alias("metric_name"), F.col("product_code").alias("product"), loose_text(F.col("region")).alias("region"), F.col("facility")]
    cells = coded.groupBy("dt", *keys).agg(exact_sum("metric_value").alias("metric_value")).checkpoint()
    return FC.anomaly_drivers(cells, SPAN_START, SPAN_END, ["product", "region", "facility"])


_LATEST_TOTALS_SQL = """
WITH lt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, metric_name
                                 ORDER BY reported_at DESC, manifest_id DESC) AS rn
    FROM source_totals) WHERE rn = 1)
"""

RECONCILE_SQL = _LATEST_TOTALS_SQL + """
, s AS (SELECT report_date, metric_name, SUM(record_count) AS c,
               CAST(SUM(value_total) AS DECIMAL(20,2)) AS v FROM lt GROUP BY ALL),
t AS (SELECT strftime(dt, '%Y-%m-%d') AS report_date, lower(trim(metric_name)) AS metric_name,
             COUNT(*) AS c, CAST(SUM(CAST(metric_value AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS v
      FROM fact_usage GROUP BY ALL)
SELECT COALESCE(s.report_date, t.report_date) AS report_date,
       CASE WHEN s.report_date IS NOT NULL THEN s.metric_name ELSE t.metric_name END AS metric_name,
       CAST(COALESCE(s.c, 0) AS BIGINT) AS source_count, CAST(COALESCE(t.c, 0) AS BIGINT) AS target_count,
       s.v AS source_total, t.v AS target_total,
       COALESCE(COALESCE(s.c, 0) = COALESCE(t.c, 0) AND s.v IS NOT NULL AND t.v IS NOT NULL
                AND s.v = t.v, false) AS matched
FROM s FULL OUTER JOIN t
  ON s.report_date = t.report_date AND s.metric_name IS NOT DISTINCT FROM t.metric_name
"""


def qc_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and metric: the fact table's counts and totals against the source's control totals."""
    return FC.reconcile(_facts(spark, tables_dir), read_table(spark, tables_dir, "source_totals"))


BATCH_RECONCILE_SQL = _LATEST_TOTALS_SQL + """
, s AS (SELECT batch_id, SUM(record_count) AS source_count FROM lt GROUP BY batch_id),
l AS (SELECT batch_id, COUNT(DISTINCT load_id) AS loads, COUNT(*) AS rows
      FROM fact_usage GROUP BY batch_id)
SELECT COALESCE(s.batch_id, l.batch_id) AS batch_id, CAST(s.source_count AS BIGINT) AS source_count,
       CAST(COALESCE(l.loads, 0) AS INTEGER) AS loads, CAST(COALESCE(l.rows, 0) AS BIGINT) AS rows,
       CASE WHEN COALESCE(l.loads, 0) = 0 THEN 'not_loaded'
            WHEN s.source_count IS NULL THEN 'unreported'
            WHEN l.loads > 1 THEN 'loaded_twice'
            WHEN l.rows < s.source_count THEN 'partial'
            WHEN l.rows > s.source_count THEN 'excess'
            ELSE 'ok' END AS status
FROM s FULL OUTER JOIN l ON s.batch_id = l.batch_id
"""


def batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery batch classified from its loads and the source's latest control totals."""
    return FC.batch_reconcile(_facts(spark, tables_dir),
                              read_table(spark, tables_dir, "source_totals"))


VALUE_RANGE_SQL = """
SELECT dt, lower(trim(metric_name)) AS metric, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE isnan(metric_value) OR isinf(metric_value)
                        OR (metric_value < 0 AND lower(trim(metric_name)) <> 'revenue')) AS bad_values,
       COUNT(*) FILTER (WHERE isnan(metric_value) OR isinf(metric_value)
                        OR (metric_value < 0 AND lower(trim(metric_name)) <> 'revenue')) = 0 AS passed
FROM fact_usage WHERE metric_name IS NOT NULL AND metric_value IS NOT NULL GROUP BY ALL
"""


def qc_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and metric: values impossible for the metric (non-finite, or negative non-revenue)."""
    return FC.value_range(_facts(spark, tables_dir))


REFERENCE_INTEGRITY_SQL = """
SELECT f.dt, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE f.product IS NOT NULL AND c.product_code IS NULL) AS unknown_product,
       COUNT(*) FILTER (WHERE f.facility IS NOT NULL AND fc.facility_code IS NULL) AS unknown_facility,
       COUNT(*) FILTER (WHERE fc.facility_code IS NOT NULL AND f.region IS NOT NULL
                        AND lower(trim(f.region)) <> fc.region) AS region_mismatch
FROM fact_usage f
LEFT JOIN product_catalog c ON lower(trim(nfc_normalize(f.product))) = c.product_code
LEFT JOIN facilities fc ON f.facility = fc.facility_code
GROUP BY f.dt
"""


def qc_reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: rows with unknown product or facility, or a region contradicting the facility."""
    facts = _facts(spark, tables_dir)
    return FC.reference_integrity(facts, _catalog(spark, tables_dir),
                                  read_table(spark, tables_dir, "facilities"))


# ---------------------------------------------------------------- loads and layouts

ZONE_ROWS_SQL = "SELECT " + ", ".join(ZONE_COLUMNS) + " FROM fact_usage"


def clustered_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the fact table by day, in files narrow in facility and time and sorted by both."""
    facts = _facts(spark, tables_dir).select(*ZONE_COLUMNS)
    root = new_work_dir(spark, "clustered")
    clustered_layout(facts, root, ["facility", "event_time"])
    return spark.read.parquet(root).select(*ZONE_COLUMNS)


DAY_OVERWRITE_SQL = ZONE_ROWS_SQL + " WHERE dt <> DATE '2026-01-15' OR metric_name = 'revenue'"


def parquet_day_overwrite(spark: SparkSession, tables_dir: str, day: str = "2026-01-15",
                          metric: str = "revenue") -> DataFrame:
    """Write the fact rows as a day-partitioned zone, then replace one day with a subset."""
    facts = _facts(spark, tables_dir).select(*ZONE_COLUMNS)
    root = new_work_dir(spark, "zone")
    load_days(facts, root)
    replacement = facts.where(
        (F.col("dt") == F.lit(_dt.date.fromisoformat(day))) & (F.col("metric_name") == metric)
    )
    load_days(replacement, root, [_dt.date.fromisoformat(day)])
    return spark.read.parquet(root).select(*ZONE_COLUMNS)


IDEMPOTENT_LOAD_SQL = ZONE_ROWS_SQL + " WHERE dt <> DATE '2026-01-12' OR metric_name = 'plays'"


def load_days(df: DataFrame, table_root: str, days: list[_dt.date] | None = None) -> None:
    """Load ``df`` into a day-partitioned table, replacing the days that it holds.

    ``days`` lists the days that the load covers: one of them without rows in ``df`` ends up
    empty. A day's old files go only once its new files are complete.
    """
    sized = sized_within_partitions(df, ["dt"])
    if days is None:
        overwrite_partitions(sized, table_root, ["dt"])
    else:
        targets = df.sparkSession.createDataFrame([(d,) for d in days], "dt date")
        replace_partitions(sized, table_root, targets, filled=df)


def idempotent_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day, then reload one day with a subset and another in full; read the table."""
    facts = _facts(spark, tables_dir).select(*ZONE_COLUMNS)
    table = new_work_dir(spark, "warehouse")
    load_days(facts, table)
    d12, d20 = _dt.date(2026, 1, 12), _dt.date(2026, 1, 20)
    load_days(facts.where((F.col("dt") == F.lit(d12)) & (F.col("metric_name") == "plays")), table, [d12])
    load_days(facts.where(F.col("dt") == F.lit(d20)), table, [d20])
    return spark.read.parquet(table).select(*ZONE_COLUMNS)


def upsert(table: DataFrame, changes: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Merge ``changes`` into ``table`` keyed by ``key``: the latest version of each key wins.

    Rows with a NULL key never match and are all kept.
    """
    both = table.unionByName(changes)
    keyed = latest_per_key(both, key, order_cols)
    return keyed.unionByName(both.where(F.col(key).isNull()))


def merge_into_day_table(spark: SparkSession, table_root: str, changes: DataFrame, key: str,
                         order_cols: list[str], partition_col: str = "dt") -> None:
    """Upsert ``changes`` into a day-partitioned Parquet table, keyed by ``key``.

    A change replaces the stored version of its key when it is later in ``order_cols``, and
    is inserted otherwise; rows with a NULL key are always inserted. Only the day partitions
    that hold a new row or a replaced row are rewritten (their number is bounded by the
    calendar, so the list of days is broadcast); the merged rows are checkpointed before the
    overwrite, so the write never reads the files it replaces.
    """
    table = spark.read.parquet(table_root)
    keys = changes.where(F.col(key).isNotNull()).select(key).distinct()
    matched_days = table.join(keys, key, "left_semi").select(partition_col)
    days = changes.select(partition_col).union(matched_days).distinct().checkpoint()
    named = bounded_broadcast(days.select(F.col(partition_col).alias("__day")))
    affected = table.join(named, F.col(partition_col).eqNullSafe(F.col("__day")), "left_semi")
    merged = upsert(affected, changes.select(*table.columns), key, order_cols).checkpoint()
    # A day whose only rows moved to another day is replaced too, by nothing.
    replace_partitions(sized_within_partitions(merged, [partition_col]), table_root, days, filled=merged)


def fact_upsert_by_event(spark: SparkSession, tables_dir: str,
                         second_load_from: str = "2026-01-20T00:00:00Z") -> DataFrame:
    """Load the fact rows in two deliveries, merging the second into the table by event id.

    The table starts from the rows loaded before ``second_load_from`` (latest version per
    event); the later rows are then upserted in place. The result holds, per event id, the
    version with the greatest (loaded_at, load_id), and every row with a NULL event id.
    """
    facts = _facts(spark, tables_dir).select(*ZONE_COLUMNS, "load_id", "loaded_at")
    cut = _dt.datetime.fromisoformat(second_load_from.replace("Z", "+00:00"))
    first = facts.where(F.col("loaded_at") < F.lit(cut))
    later = facts.where(~(F.col("loaded_at") < F.lit(cut)))
    order = ["loaded_at", "load_id"]
    table = new_work_dir(spark, "warehouse")
    load_days(upsert(first.limit(0), first, "event_id", order), table)
    merge_into_day_table(spark, table, later, "event_id", order)
    return spark.read.parquet(table).select(*ZONE_COLUMNS, "load_id")


def refresh_report_days(stored_root: str, facts: DataFrame, new_rows: DataFrame) -> None:
    """Recompute the stored usage report for the event days that ``new_rows`` touch.

    The report is stored partitioned by event day (NULL day included); only touched days'
    partitions are rewritten, from all fact rows of those days.
    """
    touched = bounded_broadcast(
        new_rows.select(utc_date(F.col("event_time")).alias("__day")).distinct().cache())
    day = utc_date(F.col("event_time"))
    affected = facts.join(touched, day.eqNullSafe(F.col("__day")), "left_semi")
    overwrite_partitions(RP.media_usage(affected), stored_root, ["day"])


def report_refresh_incremental(spark: SparkSession, tables_dir: str,
                               cutoff: str = "2026-01-20T00:00:00Z") -> DataFrame:
    """Store the usage report as of a load cutoff, then refresh only the days new loads touch."""
    facts = _facts(spark, tables_dir)
    cut = _dt.datetime.fromisoformat(cutoff.replace("Z", "+00:00"))
    old = facts.where(F.col("loaded_at") < F.lit(cut))
    new = facts.where(~(F.col("loaded_at") < F.lit(cut)))
    stored = new_work_dir(spark, "report")
    overwrite_partitions(RP.media_usage(old), stored, ["day"])
    refresh_report_days(stored, facts, new)
    return spark.read.parquet(stored).select("day", "product", "metric_name", "events", "users",
                                             "value_sum")

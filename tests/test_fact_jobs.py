"""Fact-table jobs against their SQL run in DuckDB, and models against numpy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.plans import fact_jobs as J
from tests.helpers import duck, rows_of, sql_rows

PAIRS = [
    ("report_revenue", "REVENUE_BY_GROUP_SQL"),
    ("revenue_rollup", "REVENUE_ROLLUP_SQL"),
    ("report_media_usage", "MEDIA_USAGE_SQL"),
    ("report_video_visits", "VIDEO_VISITS_SQL"),
    ("daily_active_users", "DAILY_ACTIVE_USERS_SQL"),
    ("top_users", "TOP_USERS_SQL"),
    ("usage_by_local_day", "USAGE_BY_LOCAL_DAY_SQL"),
    ("revenue_per_user", "REVENUE_PER_USER_SQL"),
    ("user_daily_pivot", "USER_DAILY_PIVOT_SQL"),
    ("product_mapping", "PRODUCT_MAPPING_SQL"),
    ("report_category_compare", "CATEGORY_COMPARE_SQL"),
    ("report_forecast", "FORECAST_SQL"),
    ("late_fact_rows", "LATE_FACT_ROWS_SQL"),
    ("report_refresh_incremental", "MEDIA_USAGE_SQL"),
    ("qc_freshness", "FRESHNESS_SQL"),
    ("qc_null_threshold", "NULL_THRESHOLD_SQL"),
    ("qc_completeness", "COMPLETENESS_SQL"),
    ("qc_distribution", "DISTRIBUTION_SQL"),
    ("qc_anomaly", "ANOMALY_SQL"),
    ("anomaly_drilldown", "ANOMALY_DRILLDOWN_SQL"),
    ("qc_reconcile", "RECONCILE_SQL"),
    ("batch_reconcile", "BATCH_RECONCILE_SQL"),
    ("qc_value_range", "VALUE_RANGE_SQL"),
    ("qc_reference_integrity", "REFERENCE_INTEGRITY_SQL"),
    ("clustered_layout_job", "ZONE_ROWS_SQL"),
    ("parquet_day_overwrite", "DAY_OVERWRITE_SQL"),
    ("idempotent_load", "IDEMPOTENT_LOAD_SQL"),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    df = getattr(J, job)(spark, tables)
    cols, expected = sql_rows(duck(tables), getattr(J, sql))
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected


def _daily_revenue(con):
    rows = con.execute(J._DAILY_REVENUE_SQL + " SELECT region, x, total FROM z").fetchall()
    series = {}
    for region, x, total in rows:
        series.setdefault(region, [0.0] * 30)[int(x)] = float(total)
    return series


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekday_model_matches_least_squares(spark, request, which):
    tables = request.getfixturevalue(which)
    series = _daily_revenue(duck(tables))
    got = {(r.region, r.forecast_date): (r.forecast, r.trend)
           for r in J.forecast_weekday_model(spark, tables).collect()}
    start = dt.date(2026, 1, 1)
    for region, y in series.items():
        def design(x):
            d = start + dt.timedelta(days=x)
            dummies = [1.0 if d.weekday() == w else 0.0 for w in range(1, 7)]  # Monday is the base
            return [1.0, float(x)] + dummies
        X = np.array([design(x) for x in range(30)])
        coef, *_ = np.linalg.lstsq(X, np.array(y), rcond=None)
        for h in range(1, 8):
            x = 29 + h
            forecast, trend = got[(region, start + dt.timedelta(days=x))]
            assert math.isclose(forecast, float(np.dot(design(x), coef)), rel_tol=1e-7, abs_tol=1e-6)
            assert math.isclose(trend, float(coef[1]), rel_tol=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holt_smoothing_matches_recursion(spark, request, which):
    tables = request.getfixturevalue(which)
    series = _daily_revenue(duck(tables))
    got = {(r.region, r.forecast_date): r.forecast for r in J.forecast_smoothing(spark, tables).collect()}
    for region, y in series.items():
        level, trend = y[0], y[1] - y[0]
        for t in range(1, 30):
            new_level = 0.5 * y[t] + 0.5 * (level + trend)
            trend = 0.3 * (new_level - level) + 0.7 * trend
            level = new_level
        for h in range(1, 8):
            exp = level + h * trend
            assert math.isclose(got[(region, dt.date(2026, 1, 30) + dt.timedelta(days=h))], exp,
                                rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_users_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(((d, c), (e, u)) for d, c, e, u in duck(tables).execute(
        "SELECT f.dt, COALESCE(c.category, 'unknown'), COUNT(*), COUNT(DISTINCT f.user_id) "
        "FROM fact_usage f LEFT JOIN product_catalog c "
        "ON lower(trim(nfc_normalize(f.product))) = c.product_code GROUP BY ALL").fetchall())
    got = {(r.dt, r.category): (r.events, r.users_approx)
           for r in J.approx_distinct_users(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (events, approx) in got.items():
        e_events, users = exact[k]
        assert events == e_events
        limit = 1 if users < 50 else 0.08 * users
        assert abs(approx - users) <= limit, (k, approx, users)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    values = {}
    for m, v in duck(tables).execute(
            "SELECT lower(trim(metric_name)), metric_value FROM fact_usage "
            "WHERE metric_name IS NOT NULL AND isfinite(metric_value)").fetchall():
        values.setdefault(m, []).append(v)
    for r in J.approx_value_quantiles(spark, tables).collect():
        vs = sorted(values[r.metric])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_keeps_latest_version(spark, request, which):
    tables = request.getfixturevalue(which)
    out = J.fact_upsert_by_event(spark, tables)
    con = duck(tables)
    expected = con.execute(
        "SELECT COUNT(DISTINCT event_id) + COUNT(*) FILTER (WHERE event_id IS NULL) FROM fact_usage"
    ).fetchone()[0]
    assert out.count() == expected
    latest = dict(con.execute(
        "SELECT event_id, max_by(load_id, (loaded_at, load_id)) FROM fact_usage "
        "WHERE event_id IS NOT NULL GROUP BY event_id").fetchall())
    got = {r.event_id: r.load_id for r in out.where("event_id IS NOT NULL").collect()}
    assert got == latest


def test_clustered_layout_sorts_each_file(spark, sf001, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from meterline.operators.sinks import clustered_layout

    facts = spark.read.parquet(f"{sf001}/fact_usage.parquet").select(*J.ZONE_COLUMNS)
    root = str(tmp_path / "clustered")
    clustered_layout(facts, root, ["facility", "event_time"])
    files = glob.glob(f"{root}/dt=*/*.parquet")
    assert files
    for f in files:
        t = pq.read_table(f, columns=["facility", "event_time"]).to_pylist()
        keys = [(r["facility"] is None, r["facility"] or "", r["event_time"] is None,
                 r["event_time"] or dt.datetime.min) for r in t]
        assert keys == sorted(keys), f


def test_day_scan_prunes_partitions(spark, sf001):
    from meterline.plans import raw_jobs

    df = raw_jobs.day_partition_scan_job(spark, sf001, "2026-01-24")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-01-24" in plan
    assert {r.dt for r in df.select("dt").distinct().collect()} == {dt.date(2026, 1, 24)}


def test_failed_day_overwrite_keeps_old_day(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    facts = spark.read.parquet(f"{sf001}/fact_usage.parquet").select(*J.ZONE_COLUMNS)
    root = str(tmp_path / "zone")
    J.load_days(facts, root)
    before = rows_of(spark.read.parquet(root).select(*J.ZONE_COLUMNS))
    day = facts.where(F.col("dt") == F.lit(dt.date(2026, 1, 15)))
    # The replacement fails while its rows are computed, after some rows were produced.
    broken = day.withColumn(
        "metric_value",
        F.when(F.col("event_id") == F.lit(day.agg(F.max("event_id")).first()[0]),
               F.raise_error(F.lit("made-up failure"))).otherwise(F.col("metric_value")))
    with pytest.raises(Exception, match="made-up failure"):
        J.load_days(broken, root)
    assert rows_of(spark.read.parquet(root).select(*J.ZONE_COLUMNS)) == before


def test_days_left_without_rows_are_emptied(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = lambda *x: spark.createDataFrame([(e, v, d and dt.date(2026, 1, d)) for e, v, d in x], "event_id string, v int, dt date")
    held = lambda: sorted(((r.event_id, r.v, r.dt and r.dt.day) for r in spark.read.parquet(root).collect()), key=str)
    J.load_days(rows(("a", 1, 1), ("b", 1, 2), (None, 1, None)), root)
    J.merge_into_day_table(spark, root, rows(("a", 2, 3), (None, 2, None)), "event_id", ["v"])
    assert held() == sorted([("a", 2, 3), ("b", 1, 2), (None, 1, None), (None, 2, None)], key=str)
    J.load_days(rows(("c", 1, 3)).limit(0), root, [dt.date(2026, 1, 2), dt.date(2026, 1, 9)])
    assert held() == sorted([("a", 2, 3), (None, 1, None), (None, 2, None)], key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_sees_only_earlier_days(spark, request, which):
    tables = request.getfixturevalue(which)
    span = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    totals = {}
    for region, day, value in duck(tables).execute(
            "SELECT region, CAST(event_time AT TIME ZONE 'UTC' AS DATE), metric_value FROM fact_usage WHERE lower(trim(metric_name)) = 'revenue' "
            "AND region IS NOT NULL AND isfinite(metric_value) AND event_time IS NOT NULL").fetchall():
        if day in span:
            totals.setdefault(region, dict.fromkeys(span, 0.0))[day] += value
    got = {(r.region, r.method): (r.mae, r.bias, r["rank"]) for r in J.forecast_backtest(spark, tables).collect()}
    assert set(got) == {(region, method) for region in totals for method in ("trend", "weekday", "smoothing")}
    week = np.arange(23, 30)
    for region, by_day in totals.items():
        y = np.array(list(by_day.values()))
        seen, unseen = y[:23], y[23:]
        line = np.polyfit(np.arange(23), seen, 1)
        design = np.array([[x, *(float(span[x].weekday() == w) for w in range(7))] for x in range(30)])
        weekday = design[23:] @ np.linalg.lstsq(design[:23], seen, rcond=None)[0]
        level, trend = seen[0], seen[1] - seen[0]
        for value in seen[1:]:
            before, level = level, 0.5 * value + 0.5 * (level + trend)
            trend = 0.3 * (level - before) + 0.7 * trend
        forecasts = {"trend": np.polyval(line, week), "weekday": weekday, "smoothing": level + np.arange(1, 8) * trend}
        errors = {m: (np.abs(f - unseen).mean(), (f - unseen).mean()) for m, f in forecasts.items()}
        ranks = sorted(errors, key=lambda m: (round(errors[m][0], 2), m))
        for method, (mae, bias) in errors.items():
            assert got[region, method] == (pytest.approx(mae, abs=1e-6), pytest.approx(bias, abs=1e-6), ranks.index(method) + 1)

"""Forecasts of zero-filled daily series, one series per group.

Inputs come from ``reports.daily_totals``: one row per (group, day) with ``x`` = days since the
span start and ``total``. Each series has one value per span day, so per-group state is bounded
by the span length, never by the data volume; all fitting is done with Spark aggregates,
windows and higher-order functions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _future(groups: DataFrame, by: str, start: str, end: str, horizon: int) -> DataFrame:
    """(group, forecast_date, x) for the ``horizon`` days after ``end``."""
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    first, last = e + _dt.timedelta(days=1), e + _dt.timedelta(days=horizon)
    return groups.select(by, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")) \
        .withColumn("x", F.datediff("forecast_date", F.lit(s)))


def linear_trend(daily: DataFrame, by: str, start: str, end: str, horizon: int = 7) -> DataFrame:
    """Least-squares line of total on x per group, extended ``horizon`` days past ``end``."""
    fit = daily.groupBy(by).agg(
        F.regr_slope("total", "x").alias("slope"), F.regr_intercept("total", "x").alias("intercept")
    )
    fut = _future(fit, by, start, end, horizon).join(fit, by)
    return fut.select(
        by, "forecast_date", (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"),
        "slope", "intercept",
    )


def weekday_trend(daily: DataFrame, by: str, start: str, end: str, horizon: int = 7) -> DataFrame:
    """OLS fit of total = a + b*x + c_weekday (Monday as the base) per group, and its forecast.

    With one intercept per weekday, the slope is the pooled within-weekday regression slope
    and each weekday's intercept is its mean total minus slope times its mean x.
    """
    wd = daily.withColumn("w", F.dayofweek("day"))
    cell = Window.partitionBy(by, "w")
    centred = wd.select(
        by, "w", "x", "total",
        (F.col("x") - F.avg("x").over(cell)).alias("dx"),
        (F.col("total") - F.avg("total").over(cell)).alias("dy"),
        F.avg("x").over(cell).alias("mx"),
        F.avg("total").over(cell).alias("my"),
    )
    slope = centred.groupBy(by).agg(
        (F.sum(F.col("dx") * F.col("dy")) / F.sum(F.col("dx") * F.col("dx"))).alias("trend")
    )
    per_weekday = (
        centred.groupBy(by, "w").agg(F.first("mx").alias("mx"), F.first("my").alias("my"))
        .join(slope, by)
        .select(by, "w", "trend", (F.col("my") - F.col("trend") * F.col("mx")).alias("alpha"))
    )
    fut = _future(slope.select(by), by, start, end, horizon).withColumn(
        "w", F.dayofweek("forecast_date")
    )
    return fut.join(per_weekday, [by, "w"]).select(
        by, "forecast_date", (F.col("alpha") + F.col("trend") * F.col("x")).alias("forecast"), "trend"
    )


def holt_linear(daily: DataFrame, by: str, end: str, alpha: float = 0.5, beta: float = 0.3,
                horizon: int = 7) -> DataFrame:
    """Holt's linear exponential smoothing per group, forecast ``horizon`` days past ``end``.

    level_0 = y_0 and trend_0 = y_1 - y_0; each later day updates level and trend. The
    recursion runs as an ``aggregate`` over the group's day-ordered series.
    """
    series = daily.groupBy(by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("x", "total"))), lambda r: r["total"])
        .alias("y")
    )

    def step(acc, y):
        level = F.lit(alpha) * y + F.lit(1 - alpha) * (acc["level"] + acc["trend"])
        trend = F.lit(beta) * (level - acc["level"]) + F.lit(1 - beta) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    y = F.col("y")
    init = F.struct(F.get(y, 0).alias("level"), (F.get(y, 1) - F.get(y, 0)).alias("trend"))
    state = series.select(by, F.aggregate(F.slice(y, 2, F.size(y) - 1), init, step).alias("s"))
    e = _dt.date.fromisoformat(end)
    fut = state.select(
        by, "s", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    return fut.select(
        by,
        F.date_add(F.lit(e), F.col("h")).alias("forecast_date"),
        (F.col("s.level") + F.col("h") * F.col("s.trend")).alias("forecast"),
    )


def forecasts(daily: DataFrame, by: str, start: str, end: str, horizon: int = 7) -> DataFrame:
    """All three forecasts of the series that ends at ``end``: group, method, forecast_date, forecast."""
    methods = {
        "trend": linear_trend(daily, by, start, end, horizon),
        "weekday": weekday_trend(daily, by, start, end, horizon),
        "smoothing": holt_linear(daily, by, end, horizon=horizon),
    }
    named = [df.select(by, F.lit(name).alias("method"), "forecast_date", "forecast") for name, df in methods.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


def backtest(daily: DataFrame, by: str, start: str, end: str, held_out: int = 7) -> DataFrame:
    """Each method's errors on the last ``held_out`` days, forecast from the days before them alone.

    ``mae`` is the mean absolute error, ``bias`` the mean error (positive if the forecast was too high),
    and ``rank`` orders a group's methods by ``mae`` rounded to cents, ties by name.
    """
    last_seen = _dt.date.fromisoformat(end) - _dt.timedelta(days=held_out)
    seen = daily.where(F.col("day") <= F.lit(last_seen))
    unseen = daily.where(F.col("day") > F.lit(last_seen)).select(by, F.col("day").alias("forecast_date"), "total")
    off = F.col("forecast") - F.col("total")
    errors = forecasts(seen, by, start, last_seen.isoformat(), held_out).join(unseen, [by, "forecast_date"]) \
        .groupBy(by, "method").agg(F.avg(F.abs(off)).alias("mae"), F.avg(off).alias("bias"))
    best_first = Window.partitionBy(by).orderBy(F.round("mae", 2), "method")
    return errors.select(by, "method", "mae", "bias", F.row_number().over(best_first).alias("rank"))

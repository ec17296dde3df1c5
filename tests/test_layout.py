"""The clustered layout: rows stay as they are, and filters on facility or on time alone skip files."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.operators.sinks import clustered_layout, emptied_partitions

START = dt.datetime(2026, 1, 5)


def _spans(root):
    """The first and last facility and event time of each row group."""
    out = []
    for path in glob.glob(f"{root}/dt=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for i in range(meta.num_row_groups):
            columns = (meta.row_group(i).column(j) for j in range(meta.num_columns))
            stats = {c.path_in_schema: c.statistics for c in columns}
            out.append({name: (stats[name].min, stats[name].max) for name in ("facility", "at")})
    return out


def test_filters_on_facility_or_time_skip_row_groups(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.date_add(F.lit(START.date()), (F.col("id") % 2).cast("int")).alias("dt"), F.format_string("site-%03d", F.hash("id") % 100 + 100).alias("facility"),
        (F.unix_micros(F.lit(START)) / 1_000_000 + F.pmod(F.hash("id", F.lit(1)), F.lit(86_400))).alias("at"), "id",
    ).withColumn("event_time", F.timestamp_seconds("at"))
    clustered_layout(rows, str(tmp_path / "new"), ["facility", "event_time"], ranges=32)
    plain = rows.repartitionByRange(32, "dt", "facility", "event_time").sortWithinPartitions("dt", "facility", "event_time")
    plain.write.partitionBy("dt").parquet(str(tmp_path / "plain"))
    new, old = _spans(tmp_path / "new"), _spans(tmp_path / "plain")
    noon = START.replace(tzinfo=dt.timezone.utc).timestamp() + 12.5 * 3600
    at_noon = lambda groups: sum(g["at"][0] <= noon <= g["at"][1] for g in groups)
    at_site = lambda groups: sum(g["facility"][0] <= "site-120" <= g["facility"][1] for g in groups)
    assert at_noon(new) <= len(new) * 0.4 < at_noon(old) and at_site(new) <= len(new) * 0.6
    assert spark.read.parquet(str(tmp_path / "new")).select(*rows.columns).exceptAll(rows).count() == 0


def test_rows_are_sorted_within_files_and_nulls_last(spark, tmp_path):
    rows = [(START.date(), site, at) for site in ("b", None, "a") for at in (None, START + dt.timedelta(hours=30), START)] * 3
    df = spark.createDataFrame(rows, "dt date, facility string, event_time timestamp")
    clustered_layout(df, str(tmp_path / "zone"), ["facility", "event_time"], ranges=2)
    files = glob.glob(f"{tmp_path}/zone/dt=*/*.parquet")
    seen = [[(r["facility"] is None, r["facility"] or "", r["event_time"] is None, r["event_time"] or 0) for r in pq.read_table(path, partitioning=None).to_pylist()] for path in files]
    assert sum(map(len, seen)) == len(rows) and all(part == sorted(part, key=lambda r: (*r[:3], str(r[3]))) for part in seen)


def test_emptied_partitions_compares_days_not_rows(spark):
    days = spark.sql("SELECT explode(array(1, 2, 3)) AS day")
    rows = spark.range(5000).selectExpr("CAST(1 + id % 2 AS INT) AS day", "id")
    emptied = emptied_partitions(days, rows)
    assert [r.day for r in emptied.collect()] == [3]
    # The join's second side, which may be sent to every task, has one row per day.
    joined = emptied._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti", 1)[1]
    assert "Aggregate [day" in joined

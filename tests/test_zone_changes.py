"""Jobs that change zones in place: erasing users and repairing the warehouse table."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.plans import erasure
from meterline.plans.erasure import erase_users, remove_rows
from meterline.plans.repair import repair_loads

D1, D2, D3 = (dt.date(2026, 1, day) for day in (1, 2, 3))


def _files(root):
    """Each day folder's data files with the time they were written."""
    return {day: {(f.name, f.stat().st_mtime_ns) for f in os.scandir(f"{root}/{day}") if f.name.endswith(".parquet")}
            for day in os.listdir(root) if day.startswith("dt=")}


def _zone(df, root):
    df.write.partitionBy("dt").parquet(str(root))
    return str(root)


#: Made-up lines of user 77 and of others.
THEIRS = ['{"user_id":77}', '{"User_ID":" 77 "}', '{"user_id":77.0,"a":1}', '{"user_id":1,"USER_ID":"77"}', '{"user_id":77,"p":{"a":1,"a":2}}', '{"user_id":77} x', "a 77b"]
OTHERS = ['{"user_id":770}', '{"user_id":"x77"}', '{"user_id":7,"ref":77}', '{"user_id":null}', '{"user_id":5,"p":{"a":77,"a":2}}', '{"user_id":177} x', "770 177", "", None]


def test_erased_users_leave_every_zone(spark, tmp_path):
    lines = [(D1, x) for x in THEIRS + OTHERS] + [(D2, x) for x in OTHERS + OTHERS[:1]] + [(D3, x) for x in THEIRS]
    rows = [(D1, x) for x in ["77", " 77\t", "770", None, ""]] + [(D2, "5")]
    zones = {"raw": _zone(spark.createDataFrame(lines, "dt date, line string"), tmp_path / "raw"),
             "warehouse": _zone(spark.createDataFrame(rows, "dt date, user_id string"), tmp_path / "warehouse")}
    before = {name: _files(root) for name, root in zones.items()}
    account = {(r.zone, r.dt): (r.removed, r.kept) for r in erase_users(spark, zones, ["77", "88"]).collect()}
    t, o = len(THEIRS), len(OTHERS)
    assert account == {("raw", D1): (t, o), ("raw", D2): (0, o + 1), ("raw", D3): (t, 0), ("warehouse", D1): (2, 3), ("warehouse", D2): (0, 1)}
    left = spark.read.parquet(zones["raw"]).collect()
    assert collections.Counter((r.dt, r.line) for r in left) == collections.Counter(x for x in lines if x[1] not in THEIRS)
    for name, root in zones.items():
        after = _files(root)
        assert after["dt=2026-01-02"] == before[name]["dt=2026-01-02"] and not after["dt=2026-01-01"] & before[name]["dt=2026-01-01"]
    again = erase_users(spark, zones, ["77", "88"]).collect()
    assert {r.removed for r in again} == {0} and sum(r.kept for r in again) == 2 * o + 1 + 4


def test_a_failed_rewrite_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    root = _zone(spark.createDataFrame([(D1, "77"), (D1, "1"), (D2, "77")], "dt date, user_id string"), tmp_path / "zone")
    before = _files(root)
    monkeypatch.setattr(erasure, "sized_within_partitions", lambda df, _: df.withColumn("user_id", F.raise_error(F.lit("disk full")).cast("string")))
    with pytest.raises(Exception, match="disk full"):
        remove_rows(spark, root, F.col("user_id") == "77")
    assert _files(root) == before
    monkeypatch.undo()
    assert remove_rows(spark, root, F.col("user_id") == "77").where("removed = 1").count() == 2


def test_an_erasure_needs_ids(spark):
    for ids in ([], [""], [" 7"]):
        with pytest.raises(ValueError, match="user id"):
            erase_users(spark, {}, ids)


def test_repair_keeps_the_largest_load_of_each_batch(spark, tmp_path):
    rows = [(D1, 1, 10, "a")] * 2 + [(D1, 1, 11, "a"), (D2, 1, 11, None)] + [(D1, 2, 20, "b"), (D1, 2, 21, "b")]
    rows += [(D2, 3, 30, "a")] * 3 + [(D3, 3, 31, "c"), (D2, 4, 40, "e")]
    table = _zone(spark.createDataFrame(rows, "dt date, batch_id long, load_id long, event_id string"), tmp_path / "table")
    totals = [(1, 1, "plays", 2), (2, 2, "plays", 5), (3, 3, "plays", 1), (4, 9, "plays", 1)]
    totals = spark.createDataFrame(totals, "manifest_id long, batch_id long, metric_name string, record_count long") \
        .withColumn("reported_at", F.lit("2026-01-05").cast("timestamp"))
    repaired = repair_loads(spark, table, totals, str(tmp_path / "reload"))
    kept = {(1, 11), (2, 21), (3, 30), (4, 40)}
    assert collections.Counter(map(tuple, repaired.select("dt", "batch_id", "load_id", "event_id").collect())) == collections.Counter(x for x in rows if x[1:3] in kept)
    reload = {r.batch_id: r.status for r in spark.read.parquet(str(tmp_path / "reload")).collect()}
    assert reload == {2: "partial", 3: "excess", 9: "not_loaded"}
    before = _files(table)
    repair_loads(spark, table, totals, str(tmp_path / "again"))
    assert _files(table) == before


def test_repair_rewrites_only_days_that_lose_rows(spark, tmp_path):
    rows = [(D1, 1, 10, "a"), (D1, 1, 11, "a"), (D2, 2, 20, "a")]
    table = _zone(spark.createDataFrame(rows, "dt date, batch_id long, load_id long, event_id string"), tmp_path / "table")
    totals = spark.createDataFrame([], "manifest_id long, batch_id long, metric_name string, record_count long, reported_at timestamp")
    before = _files(table)
    assert repair_loads(spark, table, totals, str(tmp_path / "reload")).count() == 2
    assert _files(table)["dt=2026-01-02"] == before["dt=2026-01-02"] and _files(table)["dt=2026-01-01"] != before["dt=2026-01-01"]

"""The reporting mart against a plain computation over the raw lines."""

import collections
import json
import math
import unicodedata

import pytest

from meterline.plans.mart import build_usage_mart, usage_mart
from tests.helpers import curate_line, field, parse_line


def _usable(line):
    obj, row = parse_line(line), curate_line(line, None)
    bad_value = field(obj, "metric_value")[1] is not None and row["metric_value"] is None
    return row if obj and row["event_id"] is not None and row["event_time"] and not bad_value and row["metric_name"] else None


def _plain_mart(spark, tables, lines):
    codes = {r.product_code for r in spark.read.parquet(f"{tables}/product_catalog.parquet").collect()}
    regions = {r.facility_code: r.region for r in spark.read.parquet(f"{tables}/facilities.parquet").collect()}
    latest = {}
    for _, line in sorted(lines):
        if row := _usable(line):
            latest[row["event_id"]] = row
    groups = collections.defaultdict(list)
    for row in latest.values():
        product = unicodedata.normalize("NFC", row["product"] or "").strip().lower()
        site = row["facility"] if row["facility"] in regions else None
        region = regions[site] if site else row["region"] and row["region"].strip().lower()
        groups[row["event_time"].date(), product if product in codes else None, region, site, row["metric_name"].strip().lower()].append(row)
    out = {}
    for key, rows in groups.items():
        values = [r["metric_value"] for r in rows if r["metric_value"] is not None and math.isfinite(r["metric_value"])]
        out[key] = (len(rows), len({r["user_id"] for r in rows} - {None}), pytest.approx(math.fsum(values), abs=1e-6) if values else None)
    return out


def _found(mart):
    return {tuple(r)[:5]: tuple(r)[5:] for r in mart.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_equals_a_plain_computation(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = [(r.line_id, r.line) for r in spark.read.parquet(f"{tables}/raw_lines.parquet").collect()]
    mart = usage_mart(spark, tables)
    assert mart.columns == ["day", "product_code", "region", "facility_code", "metric", "events", "users", "value_sum"]
    assert _found(mart) == _plain_mart(spark, tables, lines)


def test_unusable_resends_replace_nothing(spark, sf001, tmp_path):
    # Made-up versions of one event: the last usable one counts, however often it landed.
    record = {"event_id": 1, "user_id": "u", "event_time": "2026-01-02T00:00:00+02:00", "metric_name": " Plays ", "region": " EU "}
    lines = [json.dumps(record | {"metric_value": v}) for v in (1, 5, "abc")]
    raw = spark.createDataFrame([(i, line) for i, line in enumerate([*lines[:2], lines[1], lines[2], lines[1] + "}"])], "line_id long, line string").selectExpr("*", "date'2026-01-02' dt")
    catalog, facilities = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("product_catalog", "facilities"))
    mart = build_usage_mart(spark, raw, catalog, facilities, str(tmp_path))
    assert [(str(r.day), r.region, r.metric, r.events, r.users, r.value_sum) for r in mart.collect()] == [("2026-01-01", "eu", "plays", 1, 1, 5.0)]
    assert {r.line_id: r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {3: "bad_metric_value", 4: "malformed"}
    assert build_usage_mart(spark, raw.limit(0), catalog, facilities, str(tmp_path / "none")).count() == 0

"""Warehouse loads from a stage of delivered files (``<stage>/.../dt=<day>/part-*.<fmt>``).

These jobs take the stage folder and a warehouse table folder. A "load" is one unit that
either appends all of its rows or nothing: one day folder of one format by default.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.contract import CURATED_COLUMNS
from meterline.operators.load import (
    LoadResult,
    StagedFile,
    column_signatures,
    list_staged_files,
    listed_in_few_tasks,
    match_columns,
    run_loads,
    told_columns,
)

_DAY = re.compile(r"dt=(\d{4}-\d{2}-\d{2})")


def day_of(path: str) -> str | None:
    """Landing day of a staged file from its ``dt=`` folder."""
    m = _DAY.search(path)
    return m.group(1) if m else None


def loads_by_day(files: list[StagedFile]) -> dict[str, list[StagedFile]]:
    """One load per (day folder, format)."""
    out: dict[str, list[StagedFile]] = defaultdict(list)
    for f in files:
        out[f"{day_of(f.relative)}|{f.fmt}"].append(f)
    return dict(out)


def read_loaded(spark: SparkSession, table_root: str) -> DataFrame:
    """The warehouse table: the curated columns plus the staged ``file_path`` of each row."""
    return spark.read.parquet(table_root).select(*CURATED_COLUMNS, "file_path")


def bulk_load(spark: SparkSession, stage_root: str, table_root: str, fmt: str = "parquet",
              pattern: str | None = None) -> LoadResult:
    """Append each day folder's staged files of ``fmt`` to the table, all or nothing per load."""
    files = list_staged_files(spark, stage_root, fmt, pattern)
    return run_loads(spark, loads_by_day(files), table_root)


def load_all_formats(spark: SparkSession, stage_root: str, table_root: str) -> LoadResult:
    """One load per day folder and format (Parquet, JSON, ORC, CSV with header)."""
    files = list_staged_files(spark, stage_root)
    return run_loads(spark, loads_by_day(files), table_root)


def load_matching(spark: SparkSession, stage_root: str, table_root: str,
                  pattern: str | None) -> LoadResult:
    """One load over every staged file whose relative path fully matches ``pattern``."""
    files = list_staged_files(spark, stage_root, None, pattern)
    return run_loads(spark, {"pattern": files}, table_root)


def load_report(result: LoadResult) -> DataFrame:
    """Per day folder: files, records, whether the load went in, rows added and the error."""
    loads = result.loads
    return loads.select(
        F.to_date(F.split("load", r"\|").getItem(0)).alias("dt"), "files", "records", "loaded",
        "rows_loaded", "error",
    )


def _first_keys(spark: SparkSession, path: str) -> str:
    """Keys of a JSON file's first record as a JSON array, for a file whose start alone doesn't tell them."""
    first = spark.read.text(path).limit(1).select(F.to_json(F.json_object_keys("value")).alias("keys")).first()
    return first["keys"] if first and first["keys"] else "[]"


def match_report(spark: SparkSession, stage_root: str) -> DataFrame:
    """Per staged file: target columns matched by name, missing target names, extra columns.

    JSON files take their columns from the keys of their first record (all records of a
    staged file share their keys).
    """
    rows = []
    files = list_staged_files(spark, stage_root)
    typed, records = ([f for f in files if (f.fmt != "json") == t] for t in (True, False))
    with listed_in_few_tasks(spark):
        columns = {path: [name for name, _ in told] for path, told in told_columns(spark, typed).items()} if typed else {}
        signatures = column_signatures(spark, records) if records else {}
    if records:
        columns |= {f.path: json.loads(signatures.get(f.path) or _first_keys(spark, f.path)) for f in records}
    for f in files:
        cols = columns.get(f.path, [])
        m = match_columns(cols, CURATED_COLUMNS)
        rows.append((f.relative, len(m["matched"]), m["missing"], m["extra"], m["error"]))
    return spark.createDataFrame(
        rows, "file_path string, matched int, missing array<string>, extra array<string>, "
              "error string")


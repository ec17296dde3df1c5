"""Bulk loads of staged files into a warehouse table, matching columns by name.

A load takes a set of staged files of one format, maps each file's columns onto the target
columns by name ignoring case (missing columns load as NULL, extra columns are dropped),
casts values strictly, and appends the rows to the table in a single write job. A load with
any value that cannot be cast, or with a file whose column names collide ignoring case,
appends nothing: every load is validated first (one aggregation for all loads of a batch)
and only valid loads are written.

Files of one load may differ in column order, case and presence. Tasks read the files' footers and
headers and tell their columns. Files share a scan unless a target column has another type in them,
so the plan stays small however many files there are and however their columns are arranged. CSV
files are read by position and share a scan if they are equally wide. JSON files need no grouping
because each record is parsed with its own keys.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import orc
from pyarrow import parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.contract import CURATED_SCHEMA
from meterline.functions.parsing import event_time_text, metric_value_from_json, metric_value_text
from meterline.functions.records import json_text, parse_record, record_fields

FORMATS = ("parquet", "json", "orc", "csv")
#: Files up to this size are opened in tasks to tell their columns, and so much of either end is looked at.
OPENED_BYTES, END_BYTES = 256 << 20, 1 << 20
READ_OPTIONS = {"csv": {"header": "true", "escape": '"', "multiLine": "true"}}


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this context, paths handed to Spark's readers are looked up many to a task, not one by one."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass(frozen=True)
class StagedFile:
    path: str       # full path as Spark reports it
    relative: str   # path relative to the stage root, used for patterns and reporting
    fmt: str


def list_staged_files(spark: SparkSession, root: str, fmt: str | None = None,
                      pattern: str | None = None) -> list[StagedFile]:
    """Files under ``root`` (recursively), optionally of one format and matching ``pattern``.

    ``pattern`` is a regular expression that must match the whole path relative to ``root``,
    case-sensitively; an empty or absent pattern selects every file. Listing runs as a Spark
    job over file metadata (file contents are not read).
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path"))
    base = _qualified(spark, root)
    out = []
    regex = re.compile(pattern) if pattern else None
    for row in listing.collect():
        path = row["path"]
        rel = path[len(base):].lstrip("/") if path.startswith(base) else path
        f = file_format_of(rel)
        if f is None or (fmt and f != fmt):
            continue
        if regex is not None and not regex.fullmatch(rel):
            continue
        out.append(StagedFile(path, rel, f))
    return sorted(out, key=lambda s: s.relative)


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def file_format_of(path: str) -> str | None:
    """Staged file format from its name (``part-....c000.<fmt>``, compression suffix allowed)."""
    name = path.rsplit("/", 1)[-1].lower()
    for fmt in FORMATS:
        if name.endswith("." + fmt) or f".{fmt}." in name:
            return fmt
    return None


def match_columns(file_columns: list[str], target: list[str]) -> dict:
    """Match file columns to target columns by name ignoring case.

    Returns ``matched`` (target -> file column), ``missing`` (target order, target spelling),
    ``extra`` (file order, file spelling) and ``error`` (names colliding ignoring case).
    """
    lower = defaultdict(list)
    for c in file_columns:
        lower[c.lower()].append(c)
    collisions = [v for v in lower.values() if len(v) > 1]
    targets = {t.lower() for t in target}
    matched = {t: lower[t.lower()][0] for t in target if t.lower() in lower}
    return {
        "matched": matched,
        "missing": [t for t in target if t.lower() not in lower],
        "extra": [c for c in file_columns if c.lower() not in targets],
        "error": ("columns differ only by case: " + ", ".join("/".join(v) for v in collisions))
        if collisions else None,
    }


def file_schema(spark: SparkSession, f: StagedFile) -> T.StructType:
    """Schema of one staged file, from its footer (Parquet, ORC) or header (CSV, all text)."""
    if f.fmt == "json":
        raise ValueError("JSON files have no file-level schema; records are matched one by one")
    reader = spark.read.format(f.fmt).options(**READ_OPTIONS.get(f.fmt, {}))
    if f.fmt == "csv":
        reader = reader.option("inferSchema", "false")
    return reader.load(f.path).schema


def column_signature(fmt: str, head: bytes, tail: bytes) -> str | None:
    """Text that is equal for files with the same columns and types, from either end of a file.

    It is a JSON array in column order: of names and types for Parquet and ORC, of names for CSV, of the
    first record's keys for JSON. None if the ends don't tell.
    """
    try:
        if fmt == "parquet":
            file = pq.read_metadata(pa.BufferReader(tail))
            fields = file.schema.to_arrow_schema()
            leaves = [f"{c.physical_type} {c.logical_type} {c.converted_type}" for c in map(file.schema.column, range(file.num_columns))]
            stored = leaves if len(leaves) == len(fields) else [" ".join(leaves)] * len(fields)
            own = json.loads((file.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"{}"))
            types = {field["name"]: field["type"] for field in own.get("fields", [])}
            return json.dumps([[f.name, f"{f.type} {leaf} {types.get(f.name, '')}"] for f, leaf in zip(fields, stored, strict=True)])
        if fmt == "orc":
            return json.dumps([[f.name, f"{f.type} {f.metadata or ''}"] for f in orc.ORCFile(pa.BufferReader(tail)).schema])
        if len(head) == END_BYTES and b"\n" not in head:
            return None
        text = head.decode("utf-8-sig", errors="replace")
        if fmt == "csv":
            return json.dumps(next(filter(None, csv.reader(io.StringIO(text))), []))
        keys = json.loads(text.split("\n", 1)[0], object_pairs_hook=lambda pairs: [key for key, _ in pairs])
        return json.dumps(keys if text.lstrip().startswith("{") else [])
    except (ValueError, OSError, NotImplementedError, csv.Error):
        return None


def column_signatures(spark: SparkSession, files: list[StagedFile]) -> dict[str, str | None]:
    """The ``column_signature`` of each file, told in tasks; very large files are not opened and have none."""

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            told = [column_signature(file_format_of(path), head, tail) for path, head, tail in batch.itertuples(index=False)]
            yield pd.DataFrame({"path": batch["path"], "signature": pd.Series(told, dtype=object)})

    contents = spark.read.format("binaryFile").load([f.path for f in files]).where(F.col("length") <= OPENED_BYTES)
    ends = contents.select("path", F.substring("content", 1, END_BYTES).alias("head"), F.substring("content", -END_BYTES, END_BYTES).alias("tail"))
    return {row.path: row.signature for row in ends.mapInPandas(tell, "path string, signature string").collect()}


def file_schemas(spark: SparkSession, files: list[StagedFile], threads: int = 16
                 ) -> list[T.StructType]:
    """Schemas of many staged files: Spark's reader is asked once for all files with equal columns.

    Names are told apart by case meanwhile: a file whose columns differ only by case has a schema
    to report instead of ending the load.
    """
    if not files:
        return []
    signatures = column_signatures(spark, files)
    kinds = [(f.fmt, signatures.get(f.path) or f.path) for f in files]
    examples = dict(zip(kinds, files, strict=True))
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        with ThreadPoolExecutor(max_workers=min(threads, len(examples))) as pool:
            schemas = dict(zip(examples, pool.map(lambda f: file_schema(spark, f), examples.values()), strict=True))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return [schemas[kind] for kind in kinds]


def told_columns(spark: SparkSession, files: list[StagedFile]) -> dict[str, list[tuple[str, str]]]:
    """Per path of a Parquet, ORC or CSV file, its columns in file order: name, and a text for the type.

    Spark's reader is only asked about files whose ends don't tell. As there, CSV columns without a name
    and those with equal names get their position in the name.
    """
    signatures = column_signatures(spark, files)
    told = {}
    for f in files:
        columns = json.loads(signatures.get(f.path) or "null")
        if columns is not None and f.fmt == "csv":
            times = Counter(columns)
            names = (name + str(i) if times[name] > 1 and name else name or f"_c{i}" for i, name in enumerate(columns))
            columns = [(name, "string") for name in names]
        told[f.path] = columns
    untold = [f for f in files if told[f.path] is None]
    for f, schema in zip(untold, file_schemas(spark, untold), strict=True):
        told[f.path] = [(field.name, field.dataType.json()) for field in schema]
    return told


def file_columns(spark: SparkSession, f: StagedFile) -> list[str]:
    """Column names of one staged file, in file order."""
    return file_schema(spark, f).names


def _cast_typed(src: Column, src_type: T.DataType, target: T.StructField) -> tuple[Column, Column]:
    """(value, bad) for a typed source column cast strictly to the target field."""
    tt = target.dataType
    if isinstance(tt, T.StringType):
        return src.cast("string"), F.lit(False)
    if isinstance(tt, T.TimestampType):
        if isinstance(src_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            v = src.cast("timestamp")
        else:
            v = event_time_text(src.cast("string"))
        return v, src.isNotNull() & v.isNull()
    if isinstance(tt, T.DoubleType):
        if isinstance(src_type, T.NumericType):
            v = src.cast("double")
        else:
            v = metric_value_text(src.cast("string"))
        return v, src.isNotNull() & v.isNull()
    v = src.try_cast(tt)
    return v, src.isNotNull() & v.isNull()


def _project_typed(df: DataFrame, matched: dict, target: T.StructType, fmt: str = "parquet",
                   file_path: Column | None = None) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    cols, bads = [], []
    for field in target.fields:
        name = matched.get(field.name)
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        v, bad = _cast_typed(F.col(f"`{name}`"), types[name], field)
        cols.append(v.alias(field.name))
        bads.append(bad)
    bad_any = F.lit(False)
    for b in bads:
        bad_any = bad_any | F.coalesce(b, F.lit(False))
    # Parquet exposes each row's position in its file; other formats leave line_no NULL.
    line_no = ((F.col("_metadata.row_index") + 1).cast("int") if fmt == "parquet"
               else F.lit(None).cast("int"))
    file_path = F.col("_metadata.file_path") if file_path is None else file_path
    return df.select(*cols, file_path.alias("file_path"), line_no.alias("line_no"), bad_any.alias("_bad"))


def _project_json(df: DataFrame, target: T.StructType) -> DataFrame:
    rec = parse_record("value")
    parsed = df.select(rec.alias("__r"), F.col("_metadata.file_path").alias("file_path")) \
        .select("*", record_fields(F.col("__r"), target.names).alias("__f"))
    cols, bads = [], []
    for field in target.fields:
        v = F.col("__f")[field.name]
        present = v.isNotNull() & ~F.is_variant_null(v)
        tt = field.dataType
        if isinstance(tt, T.StringType):
            out = json_text(v)
        elif isinstance(tt, T.TimestampType):
            out = event_time_text(F.try_variant_get(v, "$", "string"))
        elif isinstance(tt, T.DoubleType):
            out = metric_value_from_json(v)
        else:
            out = F.try_variant_get(v, "$", tt.simpleString())
        cols.append(out.alias(field.name))
        if not isinstance(tt, T.StringType):
            bads.append(present & out.isNull())
    keys = F.transform(F.map_keys("__r"), lambda k: F.lower(k))
    collide = F.size(keys) != F.size(F.array_distinct(keys))
    bad_any = F.coalesce(F.col("__r").isNull() | collide, F.lit(True))
    for b in bads:
        bad_any = bad_any | F.coalesce(b, F.lit(False))
    return parsed.select(*cols, "file_path", F.lit(None).cast("int").alias("line_no"),
                         bad_any.alias("_bad"))


def _typed_scans(spark: SparkSession, fmt: str, matches: list[tuple[StagedFile, dict]],
                 told: dict[str, list[tuple[str, str]]], target: T.StructType) -> list[DataFrame]:
    """Rows of Parquet or ORC files: one scan for all files that agree on the types of the columns they have."""
    # Spark finds columns by name ignoring case, unless the session tells names apart by case.
    by_case = spark.conf.get("spark.sql.caseSensitive") == "true"
    kinds: dict[tuple, list[str]] = defaultdict(list)
    examples: dict[str, tuple[StagedFile, str]] = {}
    for f, matched in matches:
        types = dict(told[f.path])
        kinds[tuple((t, name if by_case else t, types[name]) for t, name in matched.items())].append(f.path)
        for name in matched.values():
            examples.setdefault(types[name], (f, name))
    asked = list({f.path: f for f, _ in examples.values()}.values())
    schemas = dict(zip((f.path for f in asked), file_schemas(spark, asked), strict=True))
    spark_types = {told_type: schemas[f.path][name].dataType for told_type, (f, name) in examples.items()}
    scans: list[tuple[dict[str, tuple[str, T.DataType]], list[str]]] = []
    for kind, paths in kinds.items():
        columns = {t: (name, spark_types[told_type]) for t, name, told_type in kind}
        for shared, others in scans:
            if all(shared.get(t, column) == column for t, column in columns.items()):
                shared.update(columns)
                others += paths
                break
        else:
            scans.append((columns, paths))
    return [_project_typed(spark.read.format(fmt).schema(T.StructType([T.StructField(*column) for column in columns.values()])).load(paths),
                           {t: name for t, (name, _) in columns.items()}, target, fmt)
            for columns, paths in scans]


def _csv_scans(spark: SparkSession, matches: list[tuple[StagedFile, dict]], told: dict[str, list[tuple[str, str]]],
               target: T.StructType) -> list[DataFrame]:
    """Rows of CSV files: one scan for all files of equal width, whose values are then named by each file's header."""
    places: dict[int, list[tuple[str, list[int]]]] = defaultdict(list)
    for f, matched in matches:
        names = [name for name, _ in told[f.path]]
        places[len(names)].append((f.path, [names.index(matched[t]) if t in matched else -1 for t in target.names]))
    parts = []
    for width, files in places.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
        values = spark.read.format("csv").options(**READ_OPTIONS["csv"]).schema(schema).load([path for path, _ in files]) \
            .select(F.array(*schema.names).alias("values"), F.col("_metadata.file_path").alias("file_path"))
        placed = values.join(F.broadcast(spark.createDataFrame(files, "file_path string, places array<int>")), "file_path")
        named = placed.select("file_path", *(F.get("values", F.get("places", i)).alias(name) for i, name in enumerate(target.names)))
        parts.append(_project_typed(named, {t: t for t in target.names}, target, "csv", F.col("file_path")))
    return parts


def read_staged(spark: SparkSession, files: list[StagedFile], target: T.StructType = CURATED_SCHEMA
                ) -> tuple[DataFrame | None, dict[str, str]]:
    """Read staged files into the target columns plus ``file_path`` and a ``_bad`` flag.

    Returns the rows (None when no file can be read) and per-file errors found from the
    column names alone (such as names colliding ignoring case).
    """
    errors: dict[str, str] = {}
    parts: list[DataFrame] = []
    records = [f.path for f in files if f.fmt == "json"]
    if records:
        parts.append(_project_json(spark.read.text(records), target))
    typed = [f for f in files if f.fmt != "json"]
    told = told_columns(spark, typed) if typed else {}
    matches: dict[str, list[tuple[StagedFile, dict]]] = defaultdict(list)
    unmatched: dict[str, list[str]] = defaultdict(list)
    for f in typed:
        m = match_columns([name for name, _ in told[f.path]], target.names)
        if m["error"]:
            errors[f.path] = m["error"]
        if m["error"] or not m["matched"]:
            # Its records are counted, though none can be matched.
            unmatched[f.fmt].append(f.path)
        else:
            matches[f.fmt].append((f, m["matched"]))
    for fmt, paths in unmatched.items():
        counted = spark.read.format(fmt).options(**READ_OPTIONS.get(fmt, {})).schema("unmatched string").load(paths)
        parts.append(_project_typed(counted, {}, target, fmt))
    for fmt, matched in matches.items():
        parts += _csv_scans(spark, matched, told, target) if fmt == "csv" else _typed_scans(spark, fmt, matched, told, target)
    if not parts:
        return None, errors
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, errors


def validate_files(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per staged file: records and values that cannot be cast (one aggregation)."""
    per_file = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_bad").alias("bad")
    )
    return mapping.join(per_file, "file_path", "left").select(
        "load", "file_path", "staged_path", "file_format", "file_error",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
    )


def validate_loads(per_file: DataFrame) -> DataFrame:
    """Per load: files, records, bad values and the first failing file."""
    return per_file.groupBy("load").agg(
        F.countDistinct("file_path").cast("int").alias("files"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("bad").cast("bigint").alias("bad"),
        F.min(F.when(F.col("bad") > 0, F.col("staged_path"))).alias("bad_file"),
        F.min(F.when(F.col("file_error").isNotNull(),
                     F.concat_ws(": ", "staged_path", "file_error"))).alias("file_error"),
    )


@dataclass(frozen=True)
class LoadResult:
    loads: DataFrame   # load, files, records, loaded, rows_loaded, error
    files: DataFrame   # load, file_path (relative), file_format, records, bad, file_error


def run_loads(spark: SparkSession, files_by_load: dict[str, list[StagedFile]], table_root: str,
              target: T.StructType = CURATED_SCHEMA, write_mode: str = "append") -> LoadResult:
    """Validate every load, then append the rows of the valid ones to the table in one job.

    The table gets the target columns plus ``file_path`` (the staged file, relative to the
    stage root) and ``line_no`` (row within a Parquet file) so each row can be traced to its
    delivery. ``write_mode="overwrite"`` makes a retried batch replace its own earlier output.
    """
    all_files = [f for fs in files_by_load.values() for f in fs]
    with listed_in_few_tasks(spark):
        rows, errors = read_staged(spark, all_files, target)
    mapping = spark.createDataFrame(
        [(load, f.path, f.relative, f.fmt, errors.get(f.path)) for load, fs in files_by_load.items()
         for f in fs],
        "load string, file_path string, staged_path string, file_format string, file_error string",
    )
    if rows is None:
        rows = spark.createDataFrame([], T.StructType(target.fields + [
            T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
            T.StructField("_bad", T.BooleanType())]))
    rows = rows.cache()
    per_file = validate_files(rows, mapping).cache()
    report = validate_loads(per_file)
    loaded = (F.col("bad") == 0) & F.col("file_error").isNull()
    ok_loads = report.where(loaded).select("load")
    # One row per staged file goes to every task, so the loaded rows stay where they were read.
    good = rows.join(F.broadcast(mapping.select("load", "file_path", "staged_path")), "file_path") \
        .join(ok_loads, "load", "left_semi")
    (good.select(*target.names, F.col("staged_path").alias("file_path"), "line_no")
         .write.mode(write_mode).parquet(table_root))
    error = F.when(~loaded, F.coalesce(
        F.concat(F.lit("value that cannot be cast in "), F.col("bad_file")),
        F.concat(F.lit("unreadable columns in "), F.col("file_error"))))
    out = report.select("load", "files", "records", loaded.alias("loaded"),
                        F.when(loaded, F.col("records")).otherwise(F.lit(0)).cast("bigint")
                        .alias("rows_loaded"), error.alias("error"))
    loads = spark.createDataFrame(out.collect(), out.schema)
    fsel = per_file.select("load", F.col("staged_path").alias("file_path"), "file_format",
                           "records", "bad", "file_error")
    files = spark.createDataFrame(fsel.collect(), fsel.schema)
    rows.unpersist()
    per_file.unpersist()
    return LoadResult(loads, files)

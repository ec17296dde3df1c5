"""Curation of raw JSON records into the typed contract.

Every function here is a DataFrame -> DataFrame transformation over a raw table with one
JSON record per row (column ``line`` by default). The record is parsed once per row, fields
are looked up ignoring case, and the casts follow these rules:

* text fields keep a JSON string exactly as sent; other JSON values become their JSON text;
* ``event_time`` accepts ISO text with ``Z`` or an offset, zone-less text and bare dates as
  UTC, and JSON numbers as epoch seconds;
* ``metric_value`` accepts JSON numbers and numeric text (padding, exponents, NaN, infinity).

``on_error="null"`` turns invalid values into NULL; ``on_error="fail"`` raises on the first one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.contract import CONTRACT_FIELDS, CURATED_COLUMNS, TEXT_FIELDS
from meterline.functions.parsing import (
    event_time_from_json,
    metric_value_from_json,
)
from meterline.functions.records import json_text, with_fields

_REC = "__fields"


def with_record(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed contract fields (one struct column) used by the other functions here."""
    return with_fields(raw, CONTRACT_FIELDS, line_col, _REC)


def _rec() -> Column:
    return F.col(_REC)


def _field(name: str) -> Column:
    return _rec()[name]


def contract_text_columns() -> list[Column]:
    """The eight contract fields as JSON text (strings unchanged), NULL when absent or null."""
    return [json_text(_field(name)).alias(name) for name in CONTRACT_FIELDS]


def project_contract(raw: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                     require_any: bool = True) -> DataFrame:
    """Keep the contract fields of every record, in contract order, as text.

    Raises ``RuntimeError`` when ``require_any`` and no record holds any contract key.
    """
    parsed = with_record(raw, line_col)
    if require_any:
        any_key = None
        for name in CONTRACT_FIELDS:
            cond = _field(name).isNotNull()
            any_key = cond if any_key is None else (any_key | cond)
        if parsed.where(any_key).isEmpty():
            raise RuntimeError("No record holds any contract field: " + ",".join(CONTRACT_FIELDS))
    return parsed.select(*(keep or []), *contract_text_columns())


def string_columns() -> list[Column]:
    return [json_text(_field(name)).alias(name) for name in TEXT_FIELDS]


def cast_strings(raw: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Ids, dimensions and metric name as text, without trimming or case folding."""
    return with_record(raw, line_col).select(*(keep or []), *string_columns())


def parse_event_time(raw: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                     on_error: str = "null") -> DataFrame:
    """The record's event time as a timestamp."""
    return with_record(raw, line_col).select(
        *(keep or []), event_time_from_json(_field("event_time"), on_error).alias("event_time")
    )


def cast_metric_value(raw: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                      on_error: str = "null") -> DataFrame:
    """The record's metric value as a double."""
    return with_record(raw, line_col).select(
        *(keep or []), metric_value_from_json(_field("metric_value"), on_error).alias("metric_value")
    )


def run_date_column(run_date: str | Column | None) -> Column:
    """The batch date stamp as text; empty text or None gives a NULL that is still a string."""
    if isinstance(run_date, Column):
        return run_date.cast("string")
    if run_date is None or str(run_date).strip() == "":
        return F.lit(None).cast("string")
    return F.lit(str(run_date)).cast("string")


def stamp_run_date(df: DataFrame, run_date: str | Column | None) -> DataFrame:
    """Add ``run_date`` as text."""
    return df.withColumn("run_date", run_date_column(run_date))


def curated_columns(run_date: str | Column | None, on_error: str = "null") -> list[Column]:
    """The nine curated columns, computed from the parsed record column."""
    cols: list[Column] = []
    for name in CONTRACT_FIELDS:
        value = _field(name)
        if name == "event_time":
            cols.append(event_time_from_json(value, on_error).alias(name))
        elif name == "metric_value":
            cols.append(metric_value_from_json(value, on_error).alias(name))
        else:
            cols.append(json_text(value).alias(name))
    cols.append(run_date_column(run_date).alias("run_date"))
    return cols


def curate(raw: DataFrame, run_date: str | Column | None, on_error: str = "null",
           keep: list[str] | None = None, after: list[str] | None = None,
           line_col: str = "line") -> DataFrame:
    """Curate raw records into the nine-column contract.

    ``keep`` columns of the raw table come first and ``after`` columns last. Every raw row gives
    exactly one curated row; a line that is not a JSON object gives NULLs except ``run_date``.
    """
    return with_record(raw, line_col).select(
        *(keep or []), *curated_columns(run_date, on_error), *(after or [])
    )


def curate_by_landing_day(raw: DataFrame, on_error: str = "null", keep: list[str] | None = None,
                          line_col: str = "line") -> DataFrame:
    """Curate rows of many landing days; each row's ``run_date`` is its own ``dt``."""
    return curate(raw, F.col("dt").cast("string"), on_error, keep=keep, after=["dt"],
                  line_col=line_col)


# Quarantine reasons, in the order the rules are checked.
QUARANTINE_REASONS = [
    "malformed",
    "missing_event_id",
    "bad_event_time",
    "bad_metric_value",
    "missing_metric_name",
]


def curated_with_reason(raw: DataFrame, run_date: str | Column | None, keep: list[str] | None = None,
                        line_col: str = "line") -> DataFrame:
    """``keep`` columns, the curated columns, the raw line as ``__line``, and the line's ``reason``.

    The reason is the first of ``QUARANTINE_REASONS`` that applies, or NULL for a usable line. It is taken
    from the curated values: reading it from the record would parse times and numbers once more.
    """
    value = _field("metric_value")
    curated = with_record(raw, line_col).select(
        *(keep or []), *curated_columns(run_date), F.col(line_col).alias("__line"), _rec().isNull().alias("__malformed"),
        (value.isNotNull() & ~F.is_variant_null(value)).alias("__has_value"),
    )
    reason = (
        F.when(F.col("__malformed"), F.lit("malformed"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
        .when(F.col("__has_value") & F.col("metric_value").isNull(), F.lit("bad_metric_value"))
        .when(F.col("metric_name").isNull() | (F.col("metric_name") == F.lit("")), F.lit("missing_metric_name"))
    )
    return curated.select(*(keep or []), *CURATED_COLUMNS, "__line", reason.alias("reason"))


def split_quarantine(raw: DataFrame, run_date: str | Column | None, keep: list[str] | None = None,
                     line_col: str = "line") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split raw rows into (curated rows, quarantined rows with one reason each, tagged rows).

    Both outputs come from one parsed and tagged input, so they partition it exactly. The
    tagged rows are persisted (spilling to disk) so writing both outputs parses each line once;
    only quarantined rows keep their raw line. Unpersist the tagged rows once both outputs
    are written.
    """
    dt_cols = [c for c in ["dt"] if c in raw.columns]
    tagged = curated_with_reason(raw, run_date, [*(keep or []), *dt_cols], line_col).withColumn(
        "__line", F.when(F.col("reason").isNotNull(), F.col("__line"))).persist(StorageLevel.MEMORY_AND_DISK)
    good = tagged.where(F.col("reason").isNull()).select(*(keep or []), *CURATED_COLUMNS, *dt_cols)
    bad = tagged.where(F.col("reason").isNotNull()).select(
        *(keep or []), *dt_cols, "reason", F.col("__line").alias(line_col)
    )
    return good, bad, tagged


__all__ = [
    "CURATED_COLUMNS",
    "with_record",
    "project_contract",
    "cast_strings",
    "parse_event_time",
    "cast_metric_value",
    "stamp_run_date",
    "curate",
    "curate_by_landing_day",
    "split_quarantine",
    "QUARANTINE_REASONS",
]

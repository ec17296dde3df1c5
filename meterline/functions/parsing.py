"""Typed parsers for raw JSON values, and date helpers that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ISO-like event time: a date, optionally a time with fraction, optionally a zone after the time.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
)

# Decimal number with optional sign, fraction and exponent, as text.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Non-finite spellings accepted for metric values (compared in lower case).
NAN_WORDS = ["nan", "+nan", "-nan"]
POS_INF_WORDS = ["inf", "+inf", "infinity", "+infinity"]
NEG_INF_WORDS = ["-inf", "-infinity"]

# Largest epoch-second magnitude a Spark timestamp (microseconds in a long) can hold.
_MAX_EPOCH_SECONDS = 9_223_372_036_854

ON_ERROR_MODES = ("null", "fail")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def _strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _number_kind(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL") | (
        t == "INT"
    ) | (t == "SMALLINT") | (t == "TINYINT")


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _fail_or(result: Column, value: Column, what: str, on_error: str) -> Column:
    """Keep ``result``; in fail mode raise for a present value that did not parse."""
    _check_mode(on_error)
    if on_error == "null":
        return result
    bad = _present(value) & result.isNull()
    msg = F.concat(F.lit(f"invalid {what}: "), F.coalesce(F.to_json(value), F.lit("?")))
    return F.when(bad, F.raise_error(msg)).otherwise(result)


def event_time_text(text: Column) -> Column:
    """Parse ISO-like text into a timestamp; zone-less text and bare dates are read as UTC."""
    valid = text.rlike(EVENT_TIME_PATTERN)
    # After validation the form is known from the length and the last characters alone.
    n = F.length(text)
    bare_date = n == 10
    zoned = text.endswith("Z") | (F.substring(text, -3, 1) == ":") & F.substring(text, -6, 1).isin("+", "-")
    instant = F.when(bare_date, F.concat(text, F.lit("T00:00:00Z"))).when(zoned, text) \
        .otherwise(F.concat(text, F.lit("Z")))
    return F.when(valid, F.try_to_timestamp(instant))


def event_time_from_json(value: Column, on_error: str = "null") -> Column:
    """Event time from a JSON value: ISO text as in ``event_time_text``, numbers as epoch seconds."""
    kind = F.schema_of_variant(value)
    seconds = F.try_variant_get(value, "$", "decimal(38,9)")
    from_number = F.when(
        F.abs(seconds) <= F.lit(_MAX_EPOCH_SECONDS),
        F.timestamp_micros((seconds * 1_000_000).cast("bigint")),
    )
    parsed = F.when(_number_kind(value), from_number).when(
        kind == "STRING", event_time_text(F.try_variant_get(value, "$", "string"))
    )
    return _fail_or(parsed, value, "event_time", on_error)


def metric_value_text(text: Column) -> Column:
    """Parse a metric value written as text: padded decimals, exponents, NaN and infinities."""
    s = _strip_ws(text)
    low = F.lower(s)
    return (
        F.when(s.rlike(DECIMAL_TEXT_PATTERN), s.try_cast("double"))
        .when(low.isin(NAN_WORDS), F.lit(float("nan")))
        .when(low.isin(POS_INF_WORDS), F.lit(float("inf")))
        .when(low.isin(NEG_INF_WORDS), F.lit(float("-inf")))
    )


def metric_value_from_json(value: Column, on_error: str = "null") -> Column:
    """Metric value from a JSON value: numbers as they are, text as in ``metric_value_text``."""
    kind = F.schema_of_variant(value)
    parsed = F.when(_number_kind(value), F.try_variant_get(value, "$", "double")).when(
        kind == "STRING", metric_value_text(F.try_variant_get(value, "$", "string"))
    )
    return _fail_or(parsed, value, "metric_value", on_error)


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def loose_text(text: Column) -> Column:
    """Text compared loosely: surrounding white space removed, lower case."""
    return F.lower(_strip_ws(text))


def metric_key(name: Column) -> Column:
    """Metric name compared loosely: surrounding white space removed, lower case."""
    return loose_text(name)

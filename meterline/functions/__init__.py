"""Column expressions shared by the jobs: JSON record access, parsers and normalisers.

All of them are built from Spark SQL built-ins so they stay inside whole-stage codegen;
the only Python helper is Unicode normalisation, applied to distinct values only.
"""

from meterline.functions.records import (
    parse_record,
    json_kind,
    json_text,
)
from meterline.functions.parsing import (
    event_time_from_json,
    metric_value_from_json,
    utc_date,
    metric_key,
)

__all__ = [
    "parse_record",
    "json_kind",
    "json_text",
    "event_time_from_json",
    "metric_value_from_json",
    "utc_date",
    "metric_key",
]

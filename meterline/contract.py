"""The curated record contract: field names, order and Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields every raw usage record is projected onto, in output order.
CONTRACT_FIELDS = [
    "event_id",
    "user_id",
    "event_time",
    "product",
    "region",
    "facility",
    "metric_name",
    "metric_value",
]

# Fields that are carried as text without trimming or case folding.
TEXT_FIELDS = ["event_id", "user_id", "product", "region", "facility", "metric_name"]

# The curated (typed) schema: the contract fields plus the batch date stamp.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("run_date", T.StringType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Metric names that the source is known to send.
KNOWN_METRICS = ["watch_minutes", "plays", "video_visit", "revenue", "downloads", "ad_impressions"]

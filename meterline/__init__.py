"""meterline: daily usage-event ingestion, curation, quality checks and reports on Spark.

The library turns paged API responses and landed JSON Lines into a typed, date-partitioned
Parquet zone, gates each day on data-quality checks, loads warehouse tables by column name,
and computes revenue, usage, forecast and category reports. Every job is expressed with the
DataFrame API so Catalyst can prune columns, push filters into scans and plan shuffles.
"""

__all__ = ["contract"]

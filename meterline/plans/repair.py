"""Repair of the warehouse table after manual reruns: one load of every delivery batch stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.fact_checks import batch_reconcile
from meterline.operators.joins import bounded_broadcast
from meterline.operators.sinks import replace_partitions, sized_within_partitions

#: What a batch can be after the repair that loading it again would mend.
RELOAD = ["not_loaded", "partial", "excess"]


def surplus_loads(table: DataFrame) -> DataFrame:
    """The loads (batch_id, load_id) of each batch beside its largest one; of equal ones the latest stays."""
    loads = table.groupBy("batch_id", "load_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = loads.groupBy("batch_id").agg(F.max(F.struct("rows", "load_id")).alias("best"))
    return loads.join(kept, "batch_id").where(F.col("load_id") != F.col("best.load_id")).select("batch_id", "load_id")


def repair_loads(spark: SparkSession, table_root: str, source_totals: DataFrame, reload_root: str) -> DataFrame:
    """Remove surplus loads from a table partitioned by ``dt`` and list the batches to load again.

    Only days that lose rows are rewritten; each keeps its old files until the new ones are complete, so
    an interrupted repair can be run again, and a finished one changes nothing. The batches that the
    source's totals show as not loaded, or as loaded with too few or too many rows, are written to
    ``reload_root`` with their status. Returns the repaired table.
    """
    table = spark.read.parquet(table_root)
    # Checkpointed, as the loads can't be told from the table once it is being rewritten.
    surplus = bounded_broadcast(surplus_loads(table).checkpoint())
    losing = table.join(surplus, ["batch_id", "load_id"], "left_semi").select("dt").distinct().checkpoint()
    days = [row.dt for row in losing.collect()]
    if days:
        rest = table.where(F.col("dt").isin(days)).join(surplus, ["batch_id", "load_id"], "left_anti").select(*table.columns)
        filled = rest.select("dt").distinct()
        replace_partitions(sized_within_partitions(rest, ["dt"]), table_root, losing, filled=filled)
    repaired = spark.read.schema(table.schema).parquet(table_root)
    batch_reconcile(repaired, source_totals).where(F.col("status").isin(RELOAD)).write.mode("overwrite").parquet(reload_root)
    return repaired

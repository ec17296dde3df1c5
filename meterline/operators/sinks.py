"""Writers for date-partitioned zones: day overwrite, file rebalancing, clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import path_exists


def overwrite_partitions(df: DataFrame, root: str, partition_cols: list[str], fmt: str = "parquet",
                         **options: str) -> None:
    """Replace exactly the partitions present in ``df`` under ``root``; others stay untouched.

    Dynamic partition overwrite only deletes a partition's old files once the job has
    committed the new ones, so a failed write keeps the previous version of every partition.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .options(**options)
       .partitionBy(*partition_cols)
       .format(fmt)
       .save(root))


def emptied_partitions(targets: DataFrame, filled: DataFrame) -> DataFrame:
    """The partitions of ``targets`` that no row of ``filled`` belongs to.

    Each filled partition is named once before the two are compared: there may be very many rows.
    """
    return targets.subtract(filled.select(*targets.columns).distinct())


def replace_partitions(df: DataFrame, root: str, targets: DataFrame, filled: DataFrame | None = None,
                       fmt: str = "parquet") -> None:
    """Make ``df`` the whole content of the partitions listed in ``targets``, which end up empty without rows.

    The columns of ``targets`` are the partition columns. ``filled`` names the partitions that
    have rows in ``df``, where that is cheaper to know than from ``df`` itself. Only partitions
    that hold something now and nothing afterwards take a (tiny) write of their own.
    """
    spark, keys = df.sparkSession, targets.columns
    emptied = emptied_partitions(targets, df if filled is None else filled).collect()
    overwrite_partitions(df, root, keys, fmt)
    rest = df.drop(*keys).schema
    for row in emptied:
        values = ("__HIVE_DEFAULT_PARTITION__" if row[k] is None else row[k] for k in keys)
        path = root + "".join(f"/{k}={v}" for k, v in zip(keys, values, strict=True))
        if path_exists(spark, path):
            spark.createDataFrame([], rest).write.mode("overwrite").format(fmt).save(path)


def sized_within_partitions(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Bring each partition's rows together in writer tasks of the advisory size.

    Adaptive execution splits a busy day over as many tasks as its size asks for and lets small
    days share one.
    """
    return df.hint("rebalance", *partition_cols)


def rebalance(df: DataFrame, files: int = 8) -> DataFrame:
    """Round-robin the rows into ``files`` partitions of similar size; rows are unchanged."""
    return df.repartition(files)


def write_day(df: DataFrame, root: str, day: str, files: int = 8, fmt: str = "parquet") -> str:
    """Replace one day's folder ``<root>/dt=<day>`` with ``df`` spread over ``files`` files.

    Writes go through dynamic partition overwrite on ``root`` so other days are untouched and
    the old day survives a failed write.
    """
    out = rebalance(df, files).withColumn("dt", F.lit(day).cast("date"))
    overwrite_partitions(out, root, ["dt"], fmt)
    return f"{root}/dt={day}"


#: Hours of event time that a file of the clustered layout covers, where a day fills several files.
SLICE_HOURS = 6


def clustered_layout(df: DataFrame, root: str, cluster_by: list[str], partition_col: str = "dt",
                     ranges: int | None = None, slice_hours: int = SLICE_HOURS) -> None:
    """Rewrite ``df`` by ``partition_col`` so that filters on any column of ``cluster_by`` skip files.

    The last of these columns is a time. A day's rows form a grid: slices of time, each cut into ranges
    of the other columns. A file holds one cell, sorted by ``cluster_by``, so its statistics are narrow
    for all of them. Sorted by ``cluster_by`` over the whole day, every file would span all times
    instead. Where one value fills more than a cell, it is cut by time. NULLs come last.

    ``ranges`` is the number of tasks (default: the session's shuffle partitions, which a deployment
    sizes to its data). With fewer tasks than slices a file covers several of them.
    """
    n_parts = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_file = [F.col(c).asc_nulls_last() for c in (partition_col, *cluster_by)]
    time_slice = F.floor(F.unix_seconds(cluster_by[-1]) / (slice_hours * 3600))
    laid_out = df.repartitionByRange(n_parts, in_file[0], time_slice.asc_nulls_last(), *in_file[1:])
    (laid_out.sortWithinPartitions(*in_file).write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(root))

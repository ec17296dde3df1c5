"""Erasure of users on request: their rows leave every zone, and an account says how many left which day.

Only the days that hold rows of these users are read again and rewritten. A day's old files stay until
its new ones are complete, so a failed rewrite loses nothing and can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.records import exact_fields, json_kind, json_text, parse_record
from meterline.operators.sinks import replace_partitions, sized_within_partitions

#: White space around an id, in any script.
_AROUND = r"(?U)^\s+|\s+$"


def names_user(user_id: Column, user_ids: list[str]) -> Column:
    """Whether a text is one of the ids, white space around it aside."""
    return F.regexp_replace(user_id, _AROUND, "").isin(user_ids)


def _is_user(value: Column, user_ids: list[str]) -> Column:
    """Whether a JSON value is one of the ids, as a text or as an equal number."""
    numbers = [F.lit(i).cast("decimal(38,6)") for i in user_ids if i.isascii() and i.isdigit()]
    as_number = F.try_variant_get(value, "$", "decimal(38,6)").isin(numbers) if numbers else F.lit(False)
    return F.when(json_kind(value) == "number", as_number).otherwise(names_user(json_text(value), user_ids))


def line_of_user(line: Column, user_ids: list[str]) -> Column:
    """Whether a raw line belongs to one of the users.

    A JSON object does if a ``user_id`` key, in any case, holds an id. Any other line does if it
    contains an id anywhere, except inside a longer number.
    """
    by_key = F.exists(F.map_entries(parse_record(line)), lambda entry:
                      (F.lower(entry["key"]) == "user_id") & F.coalesce(_is_user(entry["value"], user_ids), F.lit(False)))
    # The map can't hold an object in which a nested key repeats, so its one field is read alone.
    alone = exact_fields(line, ["user_id"])
    listed = "|".join(rf"\Q{i}\E" for i in user_ids)
    within = line.rlike(f"(?<![0-9])(?:{listed})(?![0-9])")
    return F.coalesce(by_key, F.when(alone.isNotNull(), F.coalesce(_is_user(alone["user_id"], user_ids), F.lit(False))), within)


def remove_rows(spark: SparkSession, root: str, theirs: Column) -> DataFrame:
    """Rewrite a zone partitioned by ``dt`` without the rows where ``theirs`` is true.

    Returns, for each day that the zone had before, the rows ``removed`` and ``kept``.
    """
    zone, theirs = spark.read.parquet(root), F.coalesce(theirs, F.lit(False))
    # Checkpointed, so that the account is not taken again from the rewritten zone.
    account = zone.groupBy("dt").agg(F.count_if(theirs).alias("removed"), F.count_if(~theirs).alias("kept")).checkpoint()
    touched = account.where("removed > 0")
    days = [row.dt for row in touched.select("dt").collect()]
    if days:
        # Named as literals, the days prune the scan: other days' files are not opened.
        of_days = F.col("dt").isin([day for day in days if day is not None]) | (F.col("dt").isNull() & F.lit(None in days))
        rest = sized_within_partitions(zone.where(of_days & ~theirs), ["dt"])
        replace_partitions(rest, root, touched.select("dt"), filled=touched.where("kept > 0"))
    return account


def erase_users(spark: SparkSession, zones: dict[str, str], user_ids: list[str]) -> DataFrame:
    """Remove every row of the users from the zones; account for it by zone and day.

    ``zones`` maps names to folders partitioned by ``dt``. Zones of raw or quarantined records have a
    ``line``; in all others ``user_id`` names the user. ``user_ids`` are a request's ids as text.
    """
    if not user_ids or not all(i and i == i.strip() for i in user_ids):
        raise ValueError("An erasure needs at least one user id, and none that is blank or padded")

    def account(name: str, root: str) -> DataFrame:
        raw = "line" in spark.read.parquet(root).columns
        theirs = line_of_user(F.col("line"), user_ids) if raw else names_user(F.col("user_id"), user_ids)
        return remove_rows(spark, root, theirs).select(F.lit(name).alias("zone"), "dt", "removed", "kept")

    return reduce(DataFrame.unionByName, [account(*zone) for zone in zones.items()])

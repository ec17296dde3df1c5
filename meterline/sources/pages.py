"""Paged API responses: choosing each day's complete extract and flattening its records.

A day's extract for one source account is a sequence of pages requested from page 1 upward;
the source says whether another page follows with ``has_more``. An extract run (attempt) may
fail part-way and be retried, so one (account, day) can have several attempts. Pages are
rows ``account_id, request_date, page, attempt, status_code, fetch_id, body``.

Only slim per-page facts (status, continuation flag, item counts) are shuffled to decide which
attempt is complete; page bodies are then selected with a join against one small row per
account-day, so large bodies are never sorted or grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.joins import bounded_broadcast

DAY_KEYS = ["account_id", "request_date"]
ATTEMPT_KEYS = DAY_KEYS + ["attempt"]


def _continues(has_more: Column) -> Column:
    """Whether the source has a next page: absent, null, false, 0 and empty values end the extract."""
    kind = F.schema_of_variant(has_more)
    as_text = F.to_json(has_more)
    return F.coalesce(
        F.when(kind == "BOOLEAN", F.try_variant_get(has_more, "$", "boolean"))
        .when(F.is_variant_null(has_more) | as_text.isin('""', "[]", "{}"), False)
        .when(kind == "STRING", True)
        .otherwise(F.coalesce(F.try_variant_get(has_more, "$", "double") != 0, F.lit(True))),
        F.lit(False),
    ) & has_more.isNotNull()


def page_facts(pages: DataFrame) -> DataFrame:
    """Per page: continuation flag, whether ``items`` is JSON null, item count (no body)."""
    rec = F.from_json(F.col("body"), "map<string,variant>")
    parsed = pages.select(*ATTEMPT_KEYS, "page", "status_code", "fetch_id", rec.alias("__r"))
    items = F.col("__r")["items"]
    items_null = F.coalesce(F.map_contains_key("__r", "items") & F.is_variant_null(items),
                            F.lit(False))
    n_items = F.coalesce(F.size(F.try_variant_get(items, "$", "array<variant>")), F.lit(0))
    return parsed.select(
        *ATTEMPT_KEYS, "page", "status_code", "fetch_id",
        _continues(F.col("__r")["has_more"]).alias("continues"),
        items_null.alias("items_null"),
        F.greatest(n_items, F.lit(0)).alias("n_items"),
    )


def attempt_outcomes(pages: DataFrame) -> DataFrame:
    """Per attempt: stop page, completeness, kept pages and items, and pages after the stop.

    The stop page is the first page that does not continue. An attempt is complete when pages
    1..stop all exist with status 200 and none has ``"items": null``.
    """
    facts = page_facts(pages)
    stops = facts.where(~F.col("continues")).groupBy(*ATTEMPT_KEYS).agg(
        F.min("page").alias("stop")
    )
    within = F.col("page").between(F.lit(1), F.col("stop"))
    outcome = facts.join(stops, ATTEMPT_KEYS, "left").groupBy(*ATTEMPT_KEYS).agg(
        F.first("stop", ignorenulls=True).alias("stop"),
        F.countDistinct(F.when(within, F.col("page"))).alias("present"),
        F.count_if(within & ((F.col("status_code") != 200) | F.col("items_null"))).alias("bad"),
        F.sum(F.when(within, F.col("n_items")).otherwise(0)).alias("items"),
        F.count_if(F.col("page") > F.col("stop")).alias("after_stop"),
    )
    complete = F.col("stop").isNotNull() & (F.col("present") == F.col("stop")) & (F.col("bad") == 0)
    return outcome.select(*ATTEMPT_KEYS, "stop", complete.alias("complete"), "items", "after_stop")


def kept_attempts(outcomes: DataFrame) -> DataFrame:
    """Per (account, day) with a complete attempt: the highest complete attempt and its stop."""
    best = outcomes.where(F.col("complete")).groupBy(*DAY_KEYS).agg(
        F.max(F.struct("attempt", "stop", "items")).alias("b")
    )
    return best.select(*DAY_KEYS, "b.attempt", "b.stop", "b.items")


def extract_day_pages(pages: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Pages 1..stop of each (account, day)'s highest complete attempt, bodies included."""
    kept = kept_attempts(outcomes if outcomes is not None else attempt_outcomes(pages))
    # One row per account-day: broadcast it (after a size check) so page bodies stay in place.
    kept = bounded_broadcast(kept.select(*ATTEMPT_KEYS, "stop"))
    return pages.join(kept, ATTEMPT_KEYS).where(
        F.col("page").between(F.lit(1), F.col("stop"))
    ).select(*DAY_KEYS, "attempt", "page", "fetch_id", "body")


def flatten_pages(kept_pages: DataFrame) -> DataFrame:
    """One record per item of each kept page, numbered from 1 within the page, repeats kept.

    Each record is the item's JSON text; a JSON null item gives a NULL record.
    """
    items = F.try_variant_get(F.from_json(F.col("body"), "map<string,variant>")["items"], "$",
                              "array<variant>")
    exploded = kept_pages.select(*DAY_KEYS, "page", F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        *DAY_KEYS, "page", (F.col("pos") + 1).cast("int").alias("item_no"),
        F.when(~F.is_variant_null("item"), F.to_json("item")).alias("record"),
    )


def day_status(pages: DataFrame, outcomes: DataFrame | None = None,
               records: DataFrame | None = None) -> DataFrame:
    """Audit per (account, day): attempts, failures, kept pages and items, repeats, ignored pages."""
    outcomes = outcomes if outcomes is not None else attempt_outcomes(pages)
    per_day = outcomes.groupBy(*DAY_KEYS).agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.count_if(~F.col("complete")).cast("int").alias("failed_attempts"),
        F.sum(F.when(F.col("complete"), F.col("after_stop")).otherwise(0)).cast("int")
        .alias("ignored_pages"),
    )
    kept = kept_attempts(outcomes)
    recs = records if records is not None else flatten_pages(extract_day_pages(pages, outcomes))
    # Records compared as JSON values: the variant form orders object keys canonically, and
    # only a 32-byte digest of that form is shuffled.
    canon = F.unhex(F.sha2(F.to_json(F.try_parse_json("record")), 256))
    repeats = recs.groupBy(*DAY_KEYS, canon.alias("__c")).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*DAY_KEYS).agg((F.sum("n") - F.count(F.lit(1))).alias("repeated_records"))
    j = per_day.join(kept, DAY_KEYS, "left").join(repeats, DAY_KEYS, "left")
    status = F.when(F.col("attempt").isNull(), "failed").when(F.col("items") == 0, "empty") \
        .otherwise("ok")
    return j.select(
        *DAY_KEYS, "attempts", "failed_attempts", status.alias("status"),
        F.coalesce(F.col("stop"), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("repeated_records"), F.lit(0)).cast("bigint").alias("repeated_records"),
        "ignored_pages",
    )

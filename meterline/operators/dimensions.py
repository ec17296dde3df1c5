"""Lookups against the fixed dimension tables: product catalog and facilities.

Product texts in the facts vary in case, white space and Unicode form. They are normalised
once per distinct text (a small table, whatever the size of the facts), matched to the catalog,
and joined back to the facts on the exact text. The lookup is broadcast when a row count
shows it within the broadcast bound, and joined with a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.text import product_key
from meterline.operators.joins import bounded_broadcast

UNKNOWN_CATEGORY = "unknown"


def product_lookup(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct product text (NULL included) with rows, normalised key, code, category."""
    distinct = facts.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
    keyed = distinct.withColumn("normalized", product_key(F.col("product")))
    codes = catalog.select(F.col("product_code"), F.col("category").alias("__category"))
    matched = keyed.join(bounded_broadcast(codes), keyed["normalized"] == codes["product_code"], "left")
    return matched.select(
        "product",
        "normalized",
        "product_code",
        F.coalesce(F.col("__category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
        "rows",
    )


def with_category(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog ``category`` of each fact's product ('unknown' when unmatched or NULL).

    The lookup (one row per distinct product text) is computed once and cached; when it is
    within the broadcast bound it is shipped to every task, so the facts are not shuffled by
    product (a hot product would otherwise land in one task). Beyond the bound it falls back
    to a shuffle join, where adaptive execution splits skewed partitions.
    """
    lookup = product_lookup(facts, catalog).select(
        F.col("product").alias("__p"), F.col("category")
    ).cache()
    joined = facts.join(bounded_broadcast(lookup), facts["product"].eqNullSafe(F.col("__p")),
                        "left").drop("__p")
    return joined.withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))


def with_facility(facts: DataFrame, facilities: DataFrame, cols: list[str]) -> DataFrame:
    """Add facility attributes to facts whose facility equals a facility code exactly.

    The facility table is a fixed dimension of a few hundred sites; it is broadcast after a
    size check.
    """
    fac = facilities.select(F.col("facility_code"), *[F.col(c).alias(f"facility_{c}") for c in cols])
    return facts.join(bounded_broadcast(fac), facts["facility"] == fac["facility_code"], "left")

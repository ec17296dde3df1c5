"""Access to fields of raw JSON records.

A raw record is one JSON object per line. It is parsed once into a ``map<string, variant>``,
which keeps every top-level key (in order, duplicates included) together with its JSON kind.
Lines that are not exactly one JSON object parse to NULL, also those with text or a second
object behind the first. Field lookup prefers the key spelled exactly and otherwise ignores
case, so ``Facility`` and ``facility`` name the same field; of a repeated key the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,variant>"
_STRICT = {"allowSingleQuotes": "false"}


def parse_object(line: Column, as_type: str) -> Column:
    """Parse text that is exactly one JSON object; ``as_type`` is a map type or a struct's fields.

    Spark's parser ignores whatever follows a JSON value. So the line becomes the first element of
    an array that ends in an element of our own, which holds the line's hash. Only a line that is
    one object leaves an array of just these two.
    """
    element = as_type if as_type.startswith("map<") else f"struct<{as_type}, `` variant>"
    seal = F.xxhash64(line)
    sealed = F.concat(F.lit("["), line, F.lit(',{"":'), seal, F.lit("}]"))
    parsed = F.from_json(sealed, f"array<{element}>", _STRICT)
    # Bound to a lambda variable, the parsed array is computed once.
    return F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == 2) & (F.try_variant_get(F.get(a, 1)[""], "$", "bigint") == seal), F.get(a, 0)))[0]


def parse_record(line: Column | str) -> Column:
    """Parse JSON text into a map of top-level key to JSON value; NULL unless a JSON object."""
    return parse_object(F.col(line) if isinstance(line, str) else line, RECORD_TYPE)


def record_fields(record: Column, names: list[str]) -> Column:
    """A struct of the variant values of ``names``, each of the last key matching ignoring case.

    One pass over the record's entries finds every name at once. A field is NULL when the key
    is absent, and a variant null when the key holds JSON null; the whole struct is NULL for
    a line that is not a JSON object.
    """
    init = F.struct(*[F.lit(None).cast("variant").alias(n) for n in names])

    def merge(acc: Column, entry: Column) -> Column:
        key = F.lower(entry["key"])
        return F.struct(*[
            F.coalesce(F.when(key == F.lit(n.lower()), entry["value"]), acc[n]).alias(n)
            for n in names
        ])

    return F.aggregate(F.map_entries(record), init, merge)


def with_fields(df: DataFrame, names: list[str], line_col: str = "line",
                alias: str = "__fields") -> DataFrame:
    """Add a struct column ``alias`` with the record's ``names`` fields; NULL unless a JSON object.

    A field takes its exact name's value, and only without that name one that differs in case.

    The struct is produced by a one-element generator. Catalyst keeps filters on columns
    derived from it above the generator, so a later filter on a curated field reuses the
    parsed record instead of parsing the JSON line a second time.
    """
    exact = f"{alias}_exact"
    with_exact = df.select("*", exact_fields(F.col(line_col), names).alias(exact))
    merged = F.transform(F.array(record_fields(parse_record(line_col), names)), lambda found: F.when(
        F.col(exact).isNotNull() | found.isNotNull(),
        F.struct(*[F.coalesce(F.col(exact)[n], found[n]).alias(n) for n in names])))[0]
    fields = F.when(complete(F.col(exact), names), F.struct(*[F.col(exact)[n].alias(n) for n in names])) \
        .otherwise(merged)
    return with_exact.select(*[F.col(f"`{c}`") for c in df.columns],
                             F.explode(F.array(fields)).alias(alias))


def exact_fields(line: Column, names: list[str]) -> Column:
    """The fields spelled exactly as ``names``, parsed into a fixed struct of variants.

    Most lines carry every field under its exact name; this parse skips all other keys
    without building them. Lines where some name is absent need the case-insensitive search
    of ``record_fields``. A line that is not a JSON object gives NULL.
    """
    return parse_object(line, ", ".join(f"`{n}` variant" for n in names))


def complete(fields: Column, names: list[str]) -> Column:
    """True when every named field of the struct is present."""
    cond = fields.isNotNull()
    for n in names:
        cond = cond & fields[n].isNotNull()
    return cond


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: number, string, boolean, object, array or null (NULL if absent)."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def json_text(value: Column) -> Column:
    """Text of a JSON value: a string's content unchanged, anything else as compact JSON.

    JSON null and absent values give NULL. (Reading a variant as a string does exactly this:
    strings unquoted, numbers and booleans as written, objects and arrays as JSON.)
    """
    return F.try_variant_get(value, "$", "string")

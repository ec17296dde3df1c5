"""Personal data in texts: well-formed identifiers by pattern, and others by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They seed a
bootstrap: the words that stand before them become lexical patterns, a pattern is trusted by the
share of its occurrences that hold known identifiers, and what else stands behind trusted patterns
becomes known in turn. Patterns and identifiers are tables joined and summed in each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import written
from meterline.operators.joins import bounded_broadcast
from meterline.session import read_table

KINDS = ("email", "ip", "card", "phone")
_MAIL = "A-Za-z0-9._%+-"
#: The form of each kind. A match begins where its run of characters does, or where the last match
#: ended, and never gives characters back, so that time stays in proportion to the text.
FORMS = {
    "email": rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with a digit, which may be identifiers of an unknown form.
_OTHER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
#: Rounds of the bootstrap; least different known identifiers behind a pattern, and their least share.
ROUNDS, SUPPORT, TRUST = 3, 5, 0.8
#: One text in so many is searched first, to leave out patterns that are too common to be trusted.
PART = 16


def _found(text: Column, form: str) -> Column:
    """All matches as ``first, last, value``, in code points with the end exclusive."""
    values, gaps = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.slice(F.split(text, form, -1), 1, F.size(F.regexp_extract_all(text, F.lit(form), F.lit(0))))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<first:int,last:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["end"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        return F.struct(last.alias("end"), F.array_append(state["spans"], F.struct(first.alias("first"), last.alias("last"), pair["value"].alias("value"))).alias("spans"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, add)["spans"]


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i) - F.when(value(i) > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _words_before(text: Column, first: Column) -> Column:
    """The two words before a place, a space between them, if they begin within 60 characters before it; else null."""
    near = F.concat(F.when(first <= 60, " ").otherwise(""), F.substring(text, F.greatest(first - 60, F.lit(1)), F.least(first, F.lit(61))))
    pair = F.regexp_extract(near, r"[\x20\x09-\x0D]([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$", 1)
    return F.nullif(F.lower(F.regexp_replace(pair, r"[\x20\x09-\x0D]+", " ")), F.lit(""))


def _pattern_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``before, all``: how often each of ``patterns`` (``before``) stands before any word in the texts."""
    words = docs.select(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words")).where(F.size("words") > 2)
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 2), F.slice("words", 2, F.size("words") - 2), lambda a, b: F.concat(a, F.lit(" "), b))
    few = bounded_broadcast(patterns)
    placed = words.select(F.explode(pairs).alias("before"))
    if few is not patterns:
        placed = placed.join(few, "before", "left_semi")
    return placed.groupBy("before").agg(F.count("*").alias("all")).join(patterns, "before", "left_semi")


def _patterns_to_count(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """``before`` of the patterns that may be trusted, by ``edges`` (``before``, ``value``, ``n``).

    They stand before enough different words with digits, and a part of the texts does not yet show
    that they stand before too many other words. Common word pairs so need no count over all texts.
    """
    patterns = edges.groupBy("before").agg(F.count("*").alias("different"), F.sum("n").alias("most")).where(F.col("different") >= SUPPORT)
    patterns = written(docs.sparkSession, patterns.select("before", "most"), "identifier-candidates")
    part = docs.where(F.pmod(F.xxhash64("text"), F.lit(PART)) == 0)
    seen = _pattern_counts(part, patterns.select("before"))
    return patterns.join(seen, "before", "left").where(F.col("most") >= TRUST * F.coalesce("all", F.lit(0))).select("before")


def identifier_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, base, others`` for each row: spans of known form, and other words with digits."""
    text = F.coalesce("text", F.lit(""))

    def of_kind(order: int, kind: str) -> Column:
        possible = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike(r"[0-9][\x20.-]?[0-9]")
        found = F.filter(_found(text, FORMS[kind]), lambda x: _valid(kind, x["value"]))
        return F.when(possible, F.transform(found, lambda x: F.struct(x["first"].alias("first"), F.lit(order).alias("kind"), x["last"].alias("last"), x["value"].alias("value"))))

    spans = [of_kind(order, kind) for order, kind in enumerate(KINDS)]
    empty = F.array().cast("array<struct<first:int,kind:int,last:int,value:string>>")
    base = F.array_sort(F.concat(*(F.coalesce(x, empty) for x in spans)))
    others = F.when(text.rlike("[0-9]"), _found(text, _OTHER))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), base.alias("base"), others.alias("others"))
    free = F.filter("others", lambda x: ~F.exists("base", lambda y: (x["first"] < y["last"]) & (y["first"] < x["last"])))
    before = lambda spans: F.transform(spans, lambda x: x.withField("before", _words_before(F.col("text"), x["first"])))
    return rows.select("row", "doc_id", before(F.col("base")).alias("base"), before(free).alias("others"))


def bootstrap(spark: SparkSession, docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row, first, last, value, kind`` of the other words that trusted patterns show to be identifiers.

    ``found`` comes from ``identifier_spans`` of ``docs``. A pattern is trusted for the kind whose known
    identifiers are at least ``TRUST`` of all that stands behind it, with ``SUPPORT`` different ones.
    """
    base = found.select("row", F.inline("base")).select("row", "first", "last", "value", "before", "kind")
    others = found.select("row", F.inline("others")).select("row", "first", "last", "value", "before")
    edges = base.select("before", "value", "kind").unionByName(others.select("before", "value", F.lit(None).cast("int").alias("kind")))
    edges = written(spark, edges.where("before is not null").groupBy("before", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("n")), "identifier-edges")
    patterns = written(spark, _patterns_to_count(docs, edges), "identifier-patterns")
    counts = written(spark, _pattern_counts(docs, patterns), "identifier-pattern-counts")
    known = edges.where("kind is not null").select("value", "kind").distinct()
    for _ in range(ROUNDS):
        held = edges.drop("kind").join(known, "value", "left")
        kinds = held.groupBy("before", "kind").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
        totals = kinds.where("kind is not null").groupBy("before").agg(F.max(F.struct("n", "different", "kind")).alias("best")).join(counts, "before")
        trusted = totals.where((F.col("best.different") >= SUPPORT) & (F.col("best.n") >= TRUST * F.col("all"))).select("before", F.col("best.kind").alias("kind"), (F.col("best.n") / F.col("all")).alias("trust"))
        shown = edges.select("before", "value").join(trusted, "before").groupBy("value", "kind").agg(F.max("trust").alias("trust"))
        new = shown.groupBy("value").agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind")).join(known, "value", "left_anti")
        known = written(spark, known.unionByName(new), "identifiers")
    behind = others.join(trusted.select("before"), "before", "left_semi")
    return behind.join(known, "value").select("row", "first", "last", "value", "kind")


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, base, added`` for every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``first, kind, last`` in code points, ends exclusive, by start and kind;
    ``kind`` is a place in ``KINDS``. ``base`` has the well-formed identifiers, leftmost and without
    overlap within a kind, ``added`` those found by the words before them, which never overlap a
    base one. Null and empty texts have none. Repeated rows get equal results; other columns are
    ignored.
    """
    found = written(spark, identifier_spans(docs), "identifier-spans")
    slim = lambda spans: F.transform(spans, lambda x: F.struct(x["first"].alias("first"), x["kind"].alias("kind"), x["last"].alias("last")))
    added = bootstrap(spark, docs, found).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "kind", "last"))).alias("added"))
    none = F.array().cast("array<struct<first:int,kind:int,last:int>>")
    return found.join(added, "row", "left").select("doc_id", slim(F.col("base")).alias("base"), F.coalesce("added", none).alias("added"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in each document of the ``documents`` table."""
    found = find_personal_data(spark, read_table(spark, tables_dir, "documents"))
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x["kind"]), x["first"], x["last"])), ",")
    count = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans"))

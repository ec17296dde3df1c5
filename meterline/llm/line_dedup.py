"""Removal of lines that repeat an earlier line of the corpus, exactly or within two edits.

Distinct lines are split into one segment more than the edits allowed, so two lines that near share
at least one segment unchanged. Each line's segments are indexed by its length, and longer or equal
lines look up the substrings that a shared segment could be. Only lines that meet in this index are
compared, by a bit-parallel edit distance along the band of the diagonal. Lines whose numbers differ
state different facts, so they never meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import keeps_columns, possible_rows, written
from meterline.session import read_table

EDITS = 2
#: Code points from which a line counts; shorter ones, such as headings, recur for good reason.
LEAST_LENGTH = 20
#: Code points from which lines are compared for small edits: in shorter ones, two edits change the meaning.
LEAST_NEAR = 20
#: How often the first line of each index entry is compared with the others before all that remain are.
LEADING_ROUNDS = 2


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _segments(n: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each segment of a line of length ``n``."""
    part = F.floor(n / (EDITS + 1)).cast("int")
    return [(part * i + 1, part if i < EDITS else n - part * EDITS) for i in range(EDITS + 1)]


def _keys(line: Column, n: Column, numbers: Column) -> Column:
    """The index entries of a line: its own segments, and those that a shorter line within the edits could share.

    A segment can only have moved as far as the edits before it allow, and what follows it must
    make up the difference in length with the edits that remain.
    """
    keys = []
    for shorter in range(EDITS + 1):
        for i, (start, size) in enumerate(_segments(n - shorter)):
            for moved in range(-i, i + 1):
                if abs(moved - shorter) <= EDITS - i:
                    keys.append(F.xxhash64(n - shorter, F.lit(i), numbers, F.substring(line, start + moved, size)))
    return F.array_distinct(F.array(*keys))


def within_edits(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether the edit distance of two texts is at most ``edits``.

    ``a`` has ``edits`` code points at least and ``b`` as many as ``a`` or up to ``edits`` more. The
    rises and falls between neighbouring cells of the distance matrix are single bits. For each
    code point of ``b``, one step of integer arithmetic moves a band of them down the diagonal.
    """
    band = 2 * edits + 1
    every, top = (1 << band) - 1, 1 << (band - 1)
    equal = lambda rows, char, i: reduce(lambda x, y: x + y, (F.when(F.get(rows, i + (r - edits)) == char, 1 << r).otherwise(0) for r in range(band)))
    down = lambda bits: F.shiftright(bits, 1)
    no = lambda bits: F.lit(every) - bits.bitwiseAND(F.lit(every))

    def step(s: Column, here: Column) -> Column:
        same, i = here["same"], here["i"]
        level = ((same.bitwiseAND(s["rise"]) + s["rise"]).bitwiseXOR(s["rise"])).bitwiseOR(same).bitwiseOR(s["fall"]).bitwiseAND(F.lit(every))

        def moved(flat: Column) -> Column:
            right_up, right_down = s["fall"].bitwiseOR(no(flat.bitwiseOR(s["rise"]))), flat.bitwiseAND(s["rise"])
            # Along the diagonal while rows remain, then along the last row.
            last = F.call_function("shiftright", F.lit(top), i - here["n"] + edits + 1)
            change = F.when(i < here["n"] - edits, (flat < top).cast("int")).otherwise((right_up.bitwiseAND(last) > 0).cast("int") - (right_down.bitwiseAND(last) > 0).cast("int"))
            return F.struct(
                right_down.bitwiseOR(no(down(flat).bitwiseOR(right_up))).alias("rise"), down(flat).bitwiseAND(right_up).alias("fall"), (s["distance"] + change).alias("distance")
            )

        return _with(level, moved)

    def unless_far(text: Column, s: Column, at: Column) -> Column:
        """A distance that the last row, with ``edits`` steps at most each way, can't bring back stays."""
        here = lambda: _with(F.struct(equal(text["rows"], at["char"], at["i"]).alias("same"), at["i"].alias("i"), text["n"].alias("n")), lambda here: step(s, here))
        return F.when(s["distance"] > 4 * edits, s).otherwise(here())

    columns = F.transform(F.slice(F.split(b, ""), 1, F.length(b)), lambda char, i: F.struct(char.alias("char"), i.alias("i")))
    start = F.struct(F.lit(every ^ ((1 << edits) - 1)).alias("rise"), F.lit(0).alias("fall"), F.lit(edits).alias("distance"))
    text = F.struct(F.split(a, "").alias("rows"), F.length(a).alias("n"))
    return _with(text, lambda text: F.aggregate(columns, start, lambda s, at: unless_far(text, s, at)))["distance"] <= edits


def _lines(docs: DataFrame, least_length: int) -> DataFrame:
    """Each line that counts, with its document, its place and a hash of its text."""
    place = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    return place.where(F.length("line") >= least_length).withColumn("line_hash", F.xxhash64("line"))


def _letters(line: Column) -> Column:
    """Whether the line holds an odd number of each of 64 classes of characters, then of 128 classes of neighbouring ones, in bits."""
    odd = lambda places, first: F.aggregate(places, F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(F.when(F.floor(at / 64) == first, F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)).otherwise(0)))
    single = lambda codes: F.transform(codes, lambda code: code % 64)
    double = lambda codes: F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: (a * 37 + F.coalesce(b, F.lit(0))) % 128)
    classes = lambda codes: F.struct(single(codes).alias("single"), double(codes).alias("double"))
    bits = lambda x: F.array(odd(x["single"], 0), odd(x["double"], 0), odd(x["double"], 1))
    return _with(_with(F.transform(F.split(line, ""), F.ascii), classes), bits)


def _may_be_near(a: Column, b: Column) -> Column:
    """Whether two lines' letters allow them to be within the edits.

    Each edit changes two classes of characters at most, and four of neighbouring ones.
    """
    differ = lambda i: F.bit_count(a[i].bitwiseXOR(b[i]))
    return (differ(0) <= 2 * EDITS) & (differ(1) + differ(2) <= 4 * EDITS)


def _near(spark: SparkSession, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) of lines that are within the edits."""
    text = lambda name: texts.select(F.col("line_hash").alias(name), F.col("line").alias(f"line_{name}"))
    a, b = F.col("line_a"), F.col("line_b")
    ordered = F.when(F.length(a) <= F.length(b), F.struct(a.alias("short"), b.alias("long"))).otherwise(F.struct(b.alias("short"), a.alias("long")))
    # Comparing takes much longer than moving: a count that is stated is not coalesced.
    spread = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", ordered.alias("lines")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    return spread.where(within_edits(F.col("lines.short"), F.col("lines.long"))).select("a", "b")


def _led(spark: SparkSession, met: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that are near a line sure to stay, and the index without these and those.

    A line that comes first in all its entries stays, as no earlier line can be near it. It alone is
    compared with the others there, so a large group of near lines takes one comparison for each.
    """
    first = met.groupBy("key").agg(F.min("rank").alias("first"), F.count("*").alias("size")).where("size > 1")
    led = written(spark, met.join(first.select("key", F.col("first.line_hash").alias("a"), F.col("first.letters").alias("letters")), "key"), "line-led")
    stay = led.groupBy("line_hash").agg(F.every(F.col("a") == F.col("line_hash")).alias("leads")).where("leads").select("line_hash")
    pairs = led.where("a <> line_hash").where(_may_be_near(F.col("letters"), F.col("rank.letters"))).select("a", F.col("line_hash").alias("b")).distinct()
    sure = pairs.join(stay.withColumnRenamed("line_hash", "a"), "a", "left_semi")
    gone = written(spark, _near(spark, sure, texts).select(F.col("b").alias("line_hash")).distinct(), "line-near")
    return gone, written(spark, led.drop("a", "letters").join(stay.unionByName(gone), "line_hash", "left_anti"), "line-met")


def _outlived(spark: SparkSession, near: DataFrame) -> DataFrame:
    """Lines that go, given all pairs of near lines (``a`` before ``b``): those near an earlier line that stays.

    Each round settles the lines without an earlier one left, so a chain of lines, each near the
    next alone, takes a round for every second line.
    """
    gone = near.select(F.col("b").alias("line_hash")).limit(0)
    while not near.isEmpty():
        stay = near.select("a").distinct().join(near.select(F.col("b").alias("a")), "a", "left_anti")
        new = written(spark, near.join(stay, "a", "left_semi").select("b").distinct(), "line-outlived")
        gone = gone.unionByName(new.withColumnRenamed("b", "line_hash"))
        near = written(spark, near.join(new, "b", "left_anti").join(new.withColumnRenamed("b", "a"), "a", "left_anti").select("a", "b"), "line-open")
    return gone


def near_repeats(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``line_hash`` of the lines that are near an earlier line that stays.

    ``lines`` has each line once: ``line_hash``, ``line`` and ``rank``, a struct that orders the lines and
    holds their hash.
    """
    sized = lines.where(F.length("line") >= LEAST_NEAR).select("line_hash", "line", F.length("line").alias("n"), F.xxhash64(F.trim(F.regexp_replace("line", "[^0-9]+", " "))).alias("numbers"))
    index = sized.select("line_hash", F.explode(_keys(F.col("line"), F.col("n"), F.col("numbers"))).alias("key")).repartition("key")
    shared = index.groupBy("key").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).where("low <> high").select("key")
    entries = written(spark, index.join(shared, "key"), "line-entries")
    possible = possible_rows(lines, entries.select("line_hash").distinct(), "line_hash")[0]
    texts = written(spark, possible.select("line_hash", "line", F.struct("rank.*", _letters(F.col("line")).alias("letters")).alias("rank")), "line-texts")
    met = entries.join(texts.select("line_hash", "rank"), "line_hash")
    gone = []
    for _ in range(LEADING_ROUNDS):
        new, met = _led(spark, met, texts)
        gone.append(new)
    other = met.select("key", F.col("line_hash").alias("b"), F.col("rank").alias("later"))
    pairs = met.join(other, "key").where("rank < later").where(_may_be_near(F.col("rank.letters"), F.col("later.letters"))).select(F.col("line_hash").alias("a"), "b").distinct()
    gone.append(_outlived(spark, written(spark, _near(spark, pairs, texts), "line-pairs")))
    return reduce(DataFrame.unionByName, gone)


def repeated_lines(spark: SparkSession, docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc, places``: for each document with lines to remove, where they are, counted from 0."""
    first = F.min(F.struct("doc_id", "doc", "place", "line_hash", "line")).alias("first")
    firsts = _lines(docs, least_length).groupBy("line_hash").agg(first, F.count("*").alias("times"))
    rank = F.struct("first.doc_id", "first.doc", "first.place", "line_hash").alias("rank")
    lines = written(spark, firsts.select("line_hash", "first.line", rank, "times"), "line-firsts")
    gone = near_repeats(spark, lines.drop("times")).select("line_hash", F.lit(True).alias("gone"))
    known = lines.select("line_hash", "rank", "times").join(gone, "line_hash", "left").where("gone or times > 1").select("line_hash", "rank", "gone")
    known = written(spark, known, "line-repeats")
    placed = possible_rows(_lines(docs, least_length).select("doc", "doc_id", "place", "line_hash"), known, "line_hash")[0]
    here = F.struct("doc_id", "doc", "place", "line_hash")
    extra = placed.join(known, "line_hash").where(F.coalesce("gone", F.lit(False)) | (here != F.col("rank")))
    return extra.groupBy("doc").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number as ``lines_removed``.

    Lines end at a line feed. A line goes if the same line stands earlier, by doc_id and place. All
    its places go if a line that stays has its first place earlier, is within ``EDITS`` edits of it
    and holds the same numbers; both have ``LEAST_NEAR`` code points at least. Lines of fewer than
    ``least_length`` code points always stay. A document whose lines all go keeps an empty text;
    null texts stay null. Rows that agree in doc_id and text count as one document. All columns
    are kept.
    """
    extra = written(spark, repeated_lines(spark, docs, least_length), "line-removals")
    columns, doc = docs.columns, F.xxhash64("doc_id", "text")
    keyed = docs.select("*", doc.alias("doc_key"))
    possible, others = possible_rows(keyed, extra.select(F.col("doc").alias("doc_key")), "doc_key")
    joined = possible.join(extra.withColumnRenamed("doc", "doc_key").withColumnRenamed("places", "removed_places"), "doc_key", "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_places"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("removed_places").isNull(), F.col("text")).otherwise(_with(F.split("text", "\n", -1), kept))
    count = F.coalesce(F.array_size("removed_places"), F.lit(0))
    changed = joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), count.alias("lines_removed"))
    return others.select(*columns, F.lit(0).alias("lines_removed")).unionByName(changed)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that remain; documents emptied by the removal go."""
    cleaned = remove_repeated_lines(spark, docs)
    return cleaned.where("lines_removed = 0 or text is null or trim(text) <> ''").select(*docs.columns)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with each line once: ``doc_id, text, lines_removed``."""
    return remove_repeated_lines(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))

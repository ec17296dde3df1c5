"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's documents are all to be taken ``target / source size`` times on average. The whole part
of that number is given to each document; the fraction is settled by pivotal rounding: two
documents exchange probability, weighed by their sizes, until one of them is surely in or out, and
the other goes on to the next pairing. The words expected from the source so never change, and its
mix misses the target by less than its largest document. Documents are paired in small groups,
whose single remainders are grouped again, in a reduction tree over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import keeps_columns, written
from meterline.session import read_table

#: Documents of a group on each level of the reduction tree, on average.
GROUP = 64
#: Weights of the sources in order of their names, repeated over all sources.
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source``, ``source_size``).

    The sources, by code point with null last, take ``weights`` in turn and share the size of all.
    A target stops at ``most`` times its source's size; the excess is shared again by weight among
    the others until none is above. The table has one row for each source.
    """
    turn = F.expr("row_number() over (order by source asc nulls last) - 1")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    shares = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("top"))
    # Sources reach their limit in the order of top / weight. One is full if the level at which it
    # fills is not above the level that the rest would reach.
    before = "over (order by top / weight, source nulls last rows between unbounded preceding and 1 preceding)"
    level = F.expr(f"(sum(source_size) over () - coalesce(sum(top) {before}, 0)) / (sum(weight) over () - coalesce(sum(weight) {before}, 0))")
    levels = shares.select("*", level.alias("level")).select("*", F.expr("max(case when top > weight * level then level end) over ()").alias("common"))
    return levels.select("source", "source_size", F.when(F.col("top") > F.col("weight") * F.col("level"), F.col("weight") * F.col("common")).otherwise(F.col("top")).alias("target"))


def _settled(members: Column) -> Column:
    """A group's documents in turn: each one settles itself or the one carried so far.

    ``carried`` is the document still open, ``done`` the ones settled.
    """

    def step(state: Column, new: Column) -> Column:
        old = state["carried"]
        a, b = old["size"], new["size"]
        # Words that may move from the new document to the old one, and the other way.
        gain = F.least((1 - old["p"]) * a, new["p"] * b)
        loss = F.least(old["p"] * a, (1 - new["p"]) * b)
        up = new["draw"] * (gain + loss) < loss
        moved = F.when(up, gain).otherwise(-loss)
        old_done = F.when(up, (1 - old["p"]) * a <= new["p"] * b).otherwise(old["p"] * a <= (1 - new["p"]) * b)
        with_p = lambda doc, p: doc.withField("p", p)
        old_after = with_p(old, F.when(old_done, F.when(up, 1.0).otherwise(0.0)).otherwise(old["p"] + moved / a))
        new_after = with_p(new, F.when(~old_done, F.when(up, 0.0).otherwise(1.0)).otherwise(new["p"] - moved / b))
        settled, open_ = F.when(old_done, old_after).otherwise(new_after), F.when(old_done, new_after).otherwise(old_after)
        return F.struct(open_.alias("carried"), F.concat(state["done"], F.array(settled)).alias("done"))

    start = F.struct(members[0].alias("carried"), F.slice(members, 1, 0).alias("done"))
    return F.aggregate(F.slice(members, 2, F.size(members)), start, step)


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: int = 3, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``size`` is the document's words, ``target``
    its source's share (see ``source_targets``) and ``taken`` the words that the mix takes from
    the document, repeats counted: a multiple of its size, at most ``most`` times. Documents of a
    null source form one source; texts that are null or have no word take nothing. Repeated rows
    are documents of their own. The same rows and seed give the same mix. Other columns are ignored.
    """
    sized = written(spark, docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = written(spark, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mix-targets")
    copies = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    planned = sized.join(targets.withColumnRenamed("source", "of"), same_source).select("*", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("p"))
    open_ = planned.where("size > 0 and p > 0").select("source", "id", "doc_id", F.col("size").cast("double").alias("size"), "p")
    rounded = _rounded(spark, open_, seed).withColumnRenamed("p", "extra")
    taken = F.col("size") * (F.col("whole") + F.coalesce("extra", F.lit(0.0)).cast("long"))
    return planned.join(rounded, "id", "left").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _rounded(spark: SparkSession, open_: DataFrame, seed: int) -> DataFrame:
    """``id, p`` with p settled at 0 or 1 for each document of ``open_``, level by level."""
    done, level = None, 0
    while True:
        groups = written(spark, open_.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP).alias("groups")), "mix-groups")
        last = (groups.agg(F.max("groups")).first()[0] or 1) == 1
        draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)
        member = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("at"), "id", "doc_id", "size", "p", draw.alias("draw"))
        grouped = (
            open_.join(groups, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(~level)), "groups").alias("group"))
            .agg(_settled(F.array_sort(F.collect_list(member))).alias("out"))
        )
        left = F.transform(F.array("out.carried"), lambda x: F.struct(x.alias("of"), F.lit(True).alias("open")))
        settled = F.transform("out.done", lambda x: F.struct(x.alias("of"), F.lit(False).alias("open")))
        now = written(spark, grouped.select("source", F.inline(F.concat(left, settled))).select("source", "of.*", "open"), "mix-level")
        settled_now = now.where("not open").select("id", "p")
        done = settled_now if done is None else done.unionByName(settled_now)
        open_ = now.where("open").select("source", "id", "doc_id", "size", "p")
        if last:
            chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("last")), F.lit(1 << 52)) / float(1 << 52)
            return done.unionByName(open_.select("id", F.when(chance < F.col("p"), 1.0).otherwise(0.0).alias("p")))
        level += 1


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the mix takes from each document of the ``documents`` table."""
    return mix_sources(spark, read_table(spark, tables_dir, "documents"))


@keeps_columns
def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as its copies, maybe not at all.

    ``copy`` numbers a document's copies from 1. A document without words adds nothing to the mix and
    stays once. ``doc_id`` has no repeats other than null.
    """
    # Rows without a doc_id are told apart by a number, which must not change when they are read again.
    unnamed = written(spark, docs.where("doc_id is null").withColumn("mix_row", F.monotonically_increasing_id()), "mix-unnamed")
    rows = docs.where("doc_id is not null").withColumn("mix_row", F.lit(None).cast("long")).unionByName(unnamed)
    rows = rows.withColumn("mix_key", F.struct("doc_id", "mix_row")).drop("mix_row")
    mix = mix_sources(spark, rows.withColumn("doc_id", F.col("mix_key"))).select(F.col("doc_id").alias("mix_key"), F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1).cast("int").alias("copies"))
    return rows.join(mix.where("copies > 0"), "mix_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("mix_key", "copies")

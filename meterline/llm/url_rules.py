"""Allow and block verdicts for URLs from a list of canonical host and path rules.

Each URL is looked up under every host suffix and path prefix that a rule could have. A blocked
Bloom filter over the listed rules drops nearly all of these keys at the scan; the few that pass
go to an exact hash join with the list, which removes the false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bloom import BloomFilter
from meterline.session import read_table

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path and verdict of the rules applied to the ``pages`` table.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _ASCII_UPPER, _ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's path. The longest fitting rule by host and path together
    decides, then the one with the longer host, then ``block`` before ``allow``. ``rule`` is its
    host and path, or null where no rule fits and ``default`` is the verdict. URLs that are null
    or lack ``://`` have an empty host and path, which no rule fits. Repeated rows each get a
    result; rules with a null or empty host are ignored. Other columns are ignored.
    """
    listed = rules.where("host <> ''").select(F.translate("host", _ASCII_UPPER, _ASCII_LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    cuts = listed.agg(F.coalesce(F.collect_set(F.length("rule_path")), F.array().cast("array<int>")).alias("cuts"))
    key = F.xxhash64("rule_host", "rule_path")
    passing = BloomFilter(listed.select(key.alias("h")))

    parts = passing.attach(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), cuts.scalar().alias("cuts")))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("cuts", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.struct(host.alias("rule_host"), path.alias("rule_path")))))
    possible = F.filter(keys, lambda k: passing.might_hold(F.xxhash64(k["rule_host"], k["rule_path"])))
    found = parts.select("row", "page_id", "host", "path", F.inline_outer(possible)).join(listed, ["rule_host", "rule_path"], "left")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "verdict", F.concat("rule_host", "rule_path").alias("rule"))
    best = found.groupBy("row", "page_id", "host", "path").agg(F.max(F.when(F.col("verdict").isNotNull(), rank)).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of ``PAGE_RULES`` for every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"))

"""The training corpus, made from the ``documents`` table in five stages.

Texts without a language go, lines that repeat earlier ones are taken out, one document of each
group of near duplicates stays, documents that hold benchmark passages go, and the rest is mixed
to the target weights of its sources. Each stage is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontaminate import drop_leaking_documents
from meterline.llm.language import drop_unknown_languages
from meterline.llm.line_dedup import drop_repeated_lines
from meterline.llm.mixing import mixed_documents
from meterline.llm.ngram_join import drop_near_duplicates
from meterline.llm.tables import written
from meterline.session import read_table


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text is in some language, and name it where it isn't known."""
    return drop_unknown_languages(spark, docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones."""
    return drop_repeated_lines(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without a passage of the ``benchmark`` table."""
    return drop_leaking_documents(spark, docs, tables_dir)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixed_documents(spark, docs)


STAGES = [
    ("language", language),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

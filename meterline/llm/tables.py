"""Written intermediate tables and joins on document ids that move no more text than they must."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bloom import BloomFilter
from meterline.session import new_work_dir


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: How many rows and bytes go to a Python worker at a time. Both sides hold each batch several times over.
TEXT_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
#: Columns of a corpus that stages work on.
WORKED_ON = ("doc_id", "text", "lang", "source")


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage ``(spark, docs, ...)`` that may get documents with any further columns, whatever their names.

    The stage sees those packed into one column and gives them back as they were. A column that the
    stage adds takes the place of one of the same name. Texts go to Python in small batches from then on.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, *args: object, **options: object) -> DataFrame:
        for name, value in TEXT_BATCH.items():
            spark.conf.set(name, value)
        others = [c for c in docs.columns if c not in WORKED_ON]
        packed = docs.select(*(c for c in WORKED_ON if c in docs.columns), F.struct("doc_id", *(F.col(f"`{c}`") for c in others)).alias("other_columns"))
        out = stage(spark, packed, *args, **options)
        added = [c for c in out.columns if c not in packed.columns]
        back = (F.col(f"other_columns.`{c}`") if c in others else F.col(c) for c in docs.columns if c not in added)
        return out.select(*back, *added)

    return run


def possible_rows(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``key`` may be in ``ids``, by a Bloom filter, and all others.

    Nothing is shuffled; about one in a thousand of the first rows is not in ``ids``.
    """
    known = BloomFilter(ids.select(F.xxhash64(key).alias("h")))
    marked, hit = known.attach(docs), known.might_hold(F.xxhash64(key))
    return marked.where(hit).drop("filter_words"), marked.where(~hit).drop("filter_words")


def rows_without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``ids``; rows with a null key stay.

    Rows that a Bloom filter over the ids rules out stay where they are; only possible hits are
    shuffled to the exact anti join. The ids are written first, as they are read three times.
    """
    ids = written(docs.sparkSession, ids, "without")
    possible, others = possible_rows(docs, ids, key)
    return others.unionByName(possible.join(ids, key, "left_anti"))

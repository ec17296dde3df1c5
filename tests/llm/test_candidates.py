"""Which word patterns are counted to find personal data."""

from pyspark.sql import functions as F

from meterline.llm.personal_data import _patterns_to_count


def test_word_pairs_that_mostly_stand_before_other_words_are_not_counted(spark):
    # Made-up texts and identifiers.
    docs = spark.range(400).select(F.concat(F.lit("text "), "id", F.lit(" sent to the harbour and to the mill")).alias("text"))
    edges = spark.range(6).select(F.explode(F.array(F.lit("to the"), F.lit("call me"))).alias("before"), F.concat(F.lit("x"), "id").alias("value"), F.lit(1).alias("n"))
    assert [x.before for x in _patterns_to_count(docs, edges).collect()] == ["call me"]

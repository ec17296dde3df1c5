"""Which lines are compared for small edits."""

from pyspark.sql import functions as F

from meterline.llm.line_dedup import _letters, _may_be_near


def test_letters_tell_lines_with_other_words_apart_but_not_lines_within_two_edits(spark):
    # Made-up lines; the words put in have nearly the same letters.
    line = "the lamps along the quay were lit before the ferry came in"
    rows = [("far", line.replace("lamps", "lampshmmo"), line.replace("ferry", "ferryarro"))]
    rows += [("near", line, x) for x in (line[2:], line + "xy", line.replace("quay", "pway"), line.replace("l", "ü", 2), line[:20] + line[21:] + "q")]
    pairs = spark.createDataFrame(rows, "kind string, a string, b string")
    found = pairs.select("kind", _may_be_near(_letters(F.col("a")), _letters(F.col("b"))).alias("may")).distinct().collect()
    assert {tuple(x) for x in found} == {("far", False), ("near", True)}

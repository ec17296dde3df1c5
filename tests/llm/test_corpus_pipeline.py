"""The corpus pipeline as a whole and stage by stage, on small made-up documents."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm.language import drop_unknown_languages

#: Extra columns whose names the stages use inside.
CLASHING = ["copy", "copies", "lines_removed", "filter_words", "removed_places", "doc_key", "set_id", "other_columns", "mix_key", "found_lang", "size"]


def _text(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def _tables(spark, root, rows, items):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in CLASHING))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, _text(rng, "abcdef" if i % 2 else "defghi"), [None, "ab" if i % 2 else "gh"][i % 5 > 0], "s", 1) for i in range(60)]
    passage = _text(rng, "abcdef")
    line = _text(rng, "abcdef", 12)
    planted = [
        (100, None, "ab", "s", 1), (101, "", "ab", None, None), (102, "12 - 34", "gh", "s", 1),
        (103, rows[7][1] + " end", "ab", "s", 1), (104, f"{_text(rng, 'abcdef')} {passage} {_text(rng, 'abcdef')}", None, "s", 1),
        (105, f"{_text(rng, 'abcdef')}\n{line}", "ab", "s", 1), (106, f"{_text(rng, 'abcdef')}\n{line}\n{_text(rng, 'abcdef')}", "ab", "s", 1),
        (None, _text(rng, "abcdef"), None, "s", None), (None, _text(rng, "defghi"), "gh", "s", 1),
    ]
    tables = _tables(spark, tmp_path, rows + planted, [(1, passage), (2, None), (3, "")])
    out = corpus_pipeline.run(spark, tables).toPandas()
    ids = out["doc_id"].dropna().astype(int).tolist()
    # One source and a weight of one: every document that stays is taken once.
    assert sorted(ids) == [*range(60), 105, 106] and out["doc_id"].isna().sum() == 2 and (out["copy"] == 1).all()
    texts = dict(zip(out["doc_id"], out["text"]))
    assert line in texts[105] and line not in texts[106] and all(texts[i] == text for i, text, *_ in rows)
    assert dict(zip(out["doc_id"], out["lang"]))[5] == "ab" and out["lang"].notna().all()
    for name in set(CLASHING) - {"copy"}:
        assert (out[name] == [f"{name} {int(i)}" if i == i else f"{name} none" for i in out["doc_id"]]).all()


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    tables = _tables(spark, tmp_path, [], [(1, "some passage of a benchmark that nobody has copied")])
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        assert set(out.columns) == set(docs.columns) and out.count() == 0, name


#: A document that the model doesn't learn from.
UNSEEN = next(i for i in range(200, 300) if zlib.crc32(str(i).encode()) % 4 == 2)


@pytest.mark.parametrize("keep, left", [(None, {0, 1, 2, 3, UNSEEN}), (["ab"], {1, 3})])
def test_model_decides_which_languages_stay(spark, keep, left):
    rng = random.Random(2)
    known = [(i, _text(rng, "abcdef" if i % 2 else "defghi"), "ab" if i % 2 else "gh") for i in range(4, 100)]
    asked = [(i, _text(rng, "abcdef" if i % 2 else "defghi"), None) for i in range(4)] + [(UNSEEN, _text(rng, "defghi"), "ab")]
    docs = drop_unknown_languages(spark, spark.createDataFrame(known + asked, "doc_id long, text string, lang string"), keep)
    found = {r.doc_id: r.lang for r in docs.collect() if r.doc_id not in range(4, 100)}
    assert found == {i: "gh" if i in (0, 2) else "ab" for i in left}

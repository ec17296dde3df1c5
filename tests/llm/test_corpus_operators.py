"""Each corpus operator on small made-up tables, odd rows included, against a plain version."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm.chat import format_conversations, locate_turns, read_turns, turn_template, unescape
from meterline.llm.decontaminate import find_leaks
from meterline.llm.embedding_dedup import near_vectors
from meterline.llm.language import LanguageModel, drop_unknown_languages, identify_languages
from meterline.llm.line_dedup import remove_repeated_lines, within_edits
from meterline.llm.mixing import mix_sources, mixed_documents, source_targets
from meterline.llm.ngram_join import near_duplicates
from meterline.llm.personal_data import KINDS, find_personal_data
from meterline.llm.toxicity import ToxicityModel, score_toxicity
from meterline.llm.url_rules import judge_urls

#: Extra columns whose names the operators use inside.
DOCS = "doc_id long, text string, n int, set_id string, doc string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", "y") for i, text in texts], DOCS)


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [_words(rng, n) for n in (3, 30, 80, 200)]
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "word " * 20000)]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append((len(texts), " ".join(copy)))
    texts.append(texts[-1])
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates(spark, _docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_are_linked_through_rows_without_an_id(spark):
    rng = random.Random(8)
    texts = []
    for group in range(12):
        words = _words(rng, 104)
        texts.append((None, " ".join(words)))
        for i, places in enumerate([(20, 40), (60, 80)]):
            texts.append((2 * group + i, " ".join("changed" if at in places else word for at, word in enumerate(words))))
    rows = near_duplicates(spark, _docs(spark, texts)).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter((i, 2 * (at // 3)) for at, (i, _) in enumerate(texts))


def test_mix_keeps_rows_without_an_id(spark):
    rows = [(i if i % 2 else None, "ab"[i % 3 % 2], f"{i} " * (1 + i % 7)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixed_documents(spark, docs).toPandas()
    words = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    targets = {r.source: r.target for r in mix_sources(spark, docs).select("source_size", "target").distinct().join(docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("source_size")), "source_size").collect()}
    assert mixed["doc_id"].isna().any() and all(abs(words[source] - target) <= 7 for source, target in targets.items())
    assert mixed.groupby("text").size().max() <= 3


def test_banded_distance_equals_full_matrix(spark):
    rng = random.Random(2)
    pairs = []
    while len(pairs) < 400:
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(2, 12)))
        b = list(a)
        for _ in range(rng.randrange(5)):
            b[rng.randrange(len(b)) : rng.randrange(len(b) + 1)] = rng.choice(["", "a", "bé"])
            b = b or ["a"]
        if 0 <= len(b) - len(a) <= 2:
            pairs.append((a, "".join(b), _edits(a, "".join(b)) <= 2))
    out = spark.createDataFrame(pairs, "a string, b string, near boolean").where(within_edits(F.col("a"), F.col("b")) != F.col("near"))
    assert out.count() == 0


def test_repeated_lines_go_after_their_first_place(spark):
    line, near, other = "a line that stands in many documents", "a line that stands in more documents", "a line that nobody else has written"
    texts = [(3, f"{near}\nshort\nshort"), (1, f"{line}\nshort\n{line}"), (2, f"{other}\n{line}\n"), (4, None), (5, ""), (6, line)]
    rows = {r.doc_id: r for r in remove_repeated_lines(spark, _docs(spark, texts)).collect()}
    assert _edits(line, near) == 3
    assert {i: r.text for i, r in rows.items()} == {3: texts[0][1], 1: f"{line}\nshort", 2: f"{other}\n", 4: None, 5: "", 6: ""}
    closer = line.replace("many", "mamy")
    rows = {r.doc_id: r.text for r in remove_repeated_lines(spark, _docs(spark, [(1, line), (2, closer)])).collect()}
    assert rows == {1: line, 2: ""}


def test_mix_takes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), "word " * rng.randrange(1, 60)) for i in range(900)]
    rows += [(900, "a", None), (901, "a", ""), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mix_sources(spark, docs).join(docs.select("doc_id", "source").distinct(), "doc_id").toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 3 * out["size"]).all() and (out["taken"] % out["size"].clip(lower=1) == 0).all()
    for _, group in out.groupby("source", dropna=False):
        assert group["source_size"].iloc[0] == group["size"].sum()
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= group["size"].max()
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 780, "c": 300})


def test_mixed_rows_are_the_copies_taken(spark):
    rows = [(i, "abc"[i % 3], f"{i} " * (1 + i % 7)) for i in range(300)] + [(300, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {r.doc_id: r.taken // r.size if r.size else 1 for r in mix_sources(spark, docs).collect()}
    mixed = Counter(r.doc_id for r in mixed_documents(spark, docs).collect())
    assert 0 in taken.values() and {i: mixed[i] for i in taken} == taken


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://b.A.com/x/1?q", "http://a.com/y", "http://ba.com/x/", "a.com/x/", None, "http://a.com", "://com/", "http://a.org/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    none = (None, "allow")
    assert [rows[i] for i in range(8)] == [("a.com/x/", "block"), ("com/", "allow"), ("com/", "allow"), none, none, none, ("com/", "allow"), none]


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = [centres[i % 6] + rng.standard_normal(16) * 0.08 for i in range(240)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(240, None, 1), (241, [0.0] * 16, 1), (242, [float("nan")] * 16, 1), (243, vectors[0].tolist(), None), (244, [], 0), (245, [None, *vectors[0].tolist()[1:]], 0)]
    out = near_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").sort_index()
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 2 == np.arange(240)[None] % 2)
    np.fill_diagonal(linked, False)
    root = np.arange(240)
    for _ in range(240):
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(240)])
    assert linked.any() and out["n_links"].tolist() == [*linked.sum(1), *[0] * 6]
    assert out["component_id"].tolist() == [*root, *range(240, 246)]


def test_conversations_round_trip_and_rewriting_is_seen(spark):
    # Made-up turns with control strings of chat templates.
    said = [(1, 0, "user", "\\</turn>\n<turn x>"), (1, 1, "assistant", "\\n < \\"), (1, None, None, None), (1, 1, "assistant", "again")]
    row = format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).first()
    assert read_turns(row.formatted) == [("", ""), ("user", said[0][3]), ("assistant", said[1][3]), ("assistant", "again")]
    assert [unescape(row.formatted[x.text_first : x.text_last]) for x in row.spans if x.learned] == [said[1][3], "again"]
    long_ = [("user", str(i)) for i in range(90)]
    assert locate_turns(long_, turn_template) == locate_turns(long_, turn_template, 90)
    assert locate_turns(long_[:4], lambda turns: "".join(text for _, text in turns[-2:]))[1] is None


def test_identifiers_by_form_and_by_context(spark):
    # Made-up identifiers.
    texts = [(i, f"é my badge {i}.{i}.1.1 ok") for i in range(12)] + [(20, "so my badge ZX-99 ok"), (21, None), (22, "x@y.z_a@b.c 300.1.1.1 or 4111 1111 1111 1111 +1 (234) 567-8901")]
    rows = {r.doc_id: r for r in find_personal_data(spark, _docs(spark, texts)).collect()}
    assert [(KINDS[x.kind], x.first, x.last) for x in rows[20].added] == [("ip", 12, 17)] and not rows[20].base
    assert not rows[21].base and [(KINDS[x.kind], x["first"]) for x in rows[22].base] == [("email", 0), ("email", 5), ("card", 25), ("phone", 45)]


def test_words_before_other_words_are_no_sign_of_identifiers(spark):
    # Made-up identifiers.
    texts = [(i, f"part of the {i}.{i}.1.1 ok") for i in range(12)] + [(20, "some of the 17 ok"), (21, "one of  the\nmany and Of the few " * 4)]
    rows = {r.doc_id: r for r in find_personal_data(spark, _docs(spark, texts)).collect()}
    assert len(rows[1].base) == 1 and not rows[20].added


def test_leaks_are_found_in_any_case_and_with_small_changes(spark):
    rng = random.Random(5)
    items = [(i, " ".join(_words(rng, 30))) for i in range(20)] + [(20, None), (21, "too short"), (22, "")]
    filler = lambda n: " ".join("z" + x for x in _words(rng, n))
    changed = items[3][1].split()
    changed[4] = changed[17] = "other"
    texts = [(1, f"{filler(50)} {items[2][1].upper()} {filler(50)}"), (2, " ".join(changed)), (3, filler(5000)), (4, None), (5, "")]
    leaks = find_leaks(spark, _docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(1, 2), (2, 3)}


def test_copies_of_a_large_benchmark_are_found(spark):
    rng = random.Random(7)
    vocabulary, weights = [f"w{i}" for i in range(3000)], [1 / (i + 1) for i in range(3000)]
    some = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    items = [(i, some(rng.randrange(8, 12))) for i in range(1100)]
    texts = [(i, f"{some(rng.randrange(40))} {text} {some(40)}") for i, text in items]
    leaks = find_leaks(spark, _docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {i for i, _ in items} - {r.doc_id for r in leaks.where("doc_id = item_id").collect()} == set()


def test_unlabelled_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in drop_unknown_languages(spark, docs).collect()} == {1, 4}


def test_languages_and_toxicity_on_texts_not_learned(spark):
    # Made-up languages of different letters, and a made-up insult.
    rng = random.Random(6)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcdef" if i % 2 else "defghi"), "ab" if i % 2 else "gh") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "ab"), (201, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, LanguageModel(docs.where("doc_id < 100"))).collect()}
    assert found == {**{i: lang for i, _, lang in rows}, 200: "und", 201: "und"}
    marked = spark.createDataFrame([(i, t + (" you blockhead" if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t, _ in rows], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.predicted for r in score_toxicity(marked, ToxicityModel(marked, marked.where("doc_id < 100"))).collect()}
    assert scores == {i: int(i % 5 == 0) for i in range(200)}


def test_empty_tables(spark):
    docs = _docs(spark, []).select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(1).alias("toxic"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    outputs = [near_duplicates(spark, docs), remove_repeated_lines(spark, docs), mix_sources(spark, docs), find_personal_data(spark, docs), find_leaks(spark, docs, benchmark), identify_languages(docs, LanguageModel(docs)), score_toxicity(docs, ToxicityModel(docs, docs))]
    assert [x.count() for x in outputs] == [0] * 7
    assert near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

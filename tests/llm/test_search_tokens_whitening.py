"""Lexical search, token counts and whitening on small made-up tables, against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from meterline.llm import lexical_search, token_counts
from meterline.llm.lexical_search import search
from meterline.llm.token_counts import WordTokens, count_tokens
from meterline.llm.whitening import corrected_eigenvectors, whiten

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Extra columns whose names the operators use inside.
DOCS = "doc_id long, text string, size int, terms string, word string, sketch string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", "y", "z") for i, text in texts], DOCS)


def _ranked(texts, items, top):
    """Each item's documents by the scoring formula, every document scored in full."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(terms(text))) for i, text in texts if terms(text)]
    n, total, held = len(docs), sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    wanted, out = {}, {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, words in wanted.items():
        scores = []
        for i, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in words if counts[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out.update({(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)})
    return out


def _found(rows):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows.collect()}


@pytest.mark.parametrize("portion", [lexical_search.PASS_TERMS, 20])
def test_search_equals_scoring_every_document(spark, monkeypatch, portion):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", portion)
    rng = random.Random(1)
    vocabulary, weights = [f"Wört{i}" if i % 3 else f"w{i}" for i in range(400)], [1 / (i + 1) for i in range(400)]
    some = lambda n: rng.choice([" ", "-", "\x7f"]).join(rng.choices(vocabulary, weights, k=n))
    texts = [(i, some(rng.randrange(1, 80))) for i in range(900)]
    texts += [(2000 - i, texts[5][1]) for i in range(60)] + [texts[5], (900, None), (901, ""), (902, "?! \n"), (None, texts[5][1]), (903, "w0 É é " * 300_000)]
    items = [(i, some(12)) for i in range(12)] + [(3, "w3 w6"), (12, None), (13, ""), (14, "absent"), (15, texts[5][1]), (None, "É w9"), (None, "W12")]
    found = search(spark, _docs(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert _found(found) == _ranked(texts, items, 20)


def test_search_of_empty_tables(spark):
    texts, items = _docs(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(spark, texts.limit(0), items).count() == search(spark, texts, items.limit(0)).count() == 0


ODD_TEXTS = ["", " ", "a", "a ", "  a", "a  b   ", "▁", "a▁ b", "a ▁b▁", "<s> </s> <0x0A>\n\t\r", "ﬁ ① é　x\xa0", "\0 x", "👩‍👩‍👧 日本語 текст", "don't   stop-me  now 12345"]


def test_tokens_are_those_of_the_library(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 50)
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *("".join(rng.choices("ab é▁\n  .9", k=rng.randrange(200))) for _ in range(300)), "so many words " * 50_000, "x" * 30_000]
    rows = _docs(spark, [*enumerate(texts), (0, ""), (-1, None), (None, "ab c")])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = Counter((i, len(text.encode()), len(library.encode(text))) for i, text in [*enumerate(texts), (0, ""), (-1, ""), (None, "ab c")])
    found = count_tokens(rows, MODEL, 4096).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found) and any(r.over_limit for r in found)
    assert count_tokens(rows.limit(0), MODEL, 4096).count() == 0


def test_full_caches_change_no_count(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 2)
    with open(MODEL, "rb") as file:
        model = file.read()
    plain, small = WordTokens(model), WordTokens(model, ["the", "one"])
    text = "the one word after another, and the one before it " * 3
    assert small.of_text(text) == plain.of_text(text) == len(plain.model.encode(text)) and len(small.cache) <= 2


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 0.1
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x"), (None, vectors[8].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None, *vectors[0][1:].tolist()], "x"), (903, [float("inf")] * 12, "x"), (904, [float("nan")] * 12, "x"), (905, [0.5], "x"), (906, [1e300] * 12, "x")]
    out = whiten(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, deviation string"), 5).collect()
    steps = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(int) + 100_000
    n, total = len(steps), steps.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = {r.vec_id: r for r in out}
    assert len(out) == n and {r.n for r in out} == {n} and max(r.identity_error for r in out) < 1e-9
    assert Counter((r.vec_id, r.deviation) for r in out) == Counter((i, int(((n * x - total) ** 2).sum())) for (i, _, _), x in zip(rows, steps))
    got = np.array([found[i].whitened for i in range(500)])
    assert np.allclose(np.abs(got), np.abs(expected[:500]), atol=1e-8) and np.allclose(out[0].explained, values[::-1][:5] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    rows = lambda *vectors: spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whiten(spark, rows()).count() == whiten(spark, rows([1.0, 2.0])).count() == whiten(spark, rows([], None)).count() == 0
    two = whiten(spark, rows([1.0, 2.0], [0.0, 2.0])).collect()
    assert [abs(r.whitened[0]) for r in two] == pytest.approx([1, 1]) and two[0].explained == [1.0]


@pytest.mark.parametrize("values", [np.arange(1, 41.0), [5.0] * 20 + [1.0] * 20, 1 + np.arange(40) * 1e-9, np.geomspace(1e-9, 1e6, 40), [3, 2.0000001, 2, *[0.0] * 37]])
def test_eigenvectors_are_right_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((40, 40)))[0]
    matrix = (q * values) @ q.T
    found, x = corrected_eigenvectors((matrix + matrix.T) / 2)
    size = np.abs(values).max()
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size and np.abs(x.T @ x - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ x - x * found).max() < 1e-13 * size

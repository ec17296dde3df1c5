"""Which n-gram sets meet on a branch."""

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm.ngram_join import _branches


def _met(texts, percent=80):
    """Numbers of branches that hold the first text and each of the others."""
    keys = []
    for text in texts:
        batch = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
        keys.append({k for out in _branches(5, percent, np.zeros((2, 0), np.uint64))(iter([batch])) for k in out["gram"].to_pylist()})
    return [len(keys[0] & other) for other in keys[1:]]


def _words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_texts_with_a_few_common_ngrams_do_not_meet():
    text = _words("a", 400)
    # Each of these made-up texts has a phrase of seven words from the first one, so three of its n-grams.
    others = [" ".join([*_words(f"b{i}x", 200), *text[7 * i : 7 * i + 7], *_words(f"c{i}x", 193)]) for i in range(50)]
    assert sum(x > 0 for x in _met([" ".join(text), *others])) <= 2


@pytest.mark.parametrize("percent", [60, 80, 95])
@pytest.mark.parametrize("n", [6, 12, 40, 130, 250, 270, 500, 1100])
def test_texts_that_are_just_alike_enough_meet(n, percent):
    # Longer and shorter texts: all n-grams of the shorter one are in the other.
    text, sets = _words("a", n + 4), n * percent
    longest = 100 * n // percent
    shortest = -(-sets // 100)
    others = [" ".join([*text, *_words("b", longest - n)]), " ".join(text[: shortest + 4]), " ".join(text[n - shortest :])]
    assert all(_met([" ".join(text), *others], percent))

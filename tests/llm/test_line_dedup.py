"""Removal of repeated lines against a plain version that compares all lines in turn."""

import random
import re

from meterline.llm import line_dedup
from meterline.llm.line_dedup import remove_repeated_lines


def _within(a, b, edits=2):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1] <= edits


def _plain(texts):
    """Texts by id after the removal, deciding line after line."""
    stay, seen, out = [], {}, {}
    for i, text in sorted(texts):
        kept = []
        for line in text.split("\n"):
            if len(line) < 20:
                kept.append(line)
            elif line not in seen:
                seen[line] = any(re.findall("[0-9]+", line) == re.findall("[0-9]+", x) and _within(x, line) for x in stay)
                if not seen[line]:
                    stay.append(line)
                    kept.append(line)
        out[i] = "\n".join(kept)
    return out


def _cleaned(spark, texts, **options):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    return {r.doc_id: r.text for r in remove_repeated_lines(spark, docs, **options).collect()}


def _changed(rng, line):
    for _ in range(rng.randrange(1, 4)):
        i = rng.randrange(len(line))
        line = line[:i] + rng.choice(["", "x", "yé", line[i] + "7"]) + line[i + 1 :]
    return line


def test_equals_deciding_line_after_line(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdef ") for _ in range(rng.randrange(18, 60))) for _ in range(25)]
    while len(lines) < 300:
        lines.append(_changed(rng, rng.choice(lines)))
    rng.shuffle(lines)
    texts = [(i, "\n".join(lines[i * 6 : i * 6 + 6])) for i in range(50)]
    assert _cleaned(spark, texts) == _plain(texts)


def test_lines_that_state_different_numbers_stay(spark):
    texts = [(i, f"The population in the year was {n} people") for i, n in enumerate([17, 42, 95])]
    assert _cleaned(spark, texts) == dict(texts)


def test_a_line_goes_only_if_a_near_one_stays(spark):
    chain = ["aaaaaaaaaaaaaaaaaaaaaaaa"]
    while len(chain) < 8:
        chain.append(chain[-1].replace("aa", "bb", 1))
    texts = list(enumerate(chain))
    assert _cleaned(spark, texts) == {i: line if i % 2 == 0 else "" for i, line in texts}


def test_short_lines_go_when_asked(spark):
    texts = [(1, "Menu\nHome"), (2, "Menu\nHomes"), (3, None), (4, "")]
    assert _cleaned(spark, texts) == dict(texts)
    assert _cleaned(spark, texts, least_length=1) == {1: "Menu\nHome", 2: "Homes", 3: None, 4: ""}


def test_a_large_group_of_near_lines_takes_few_comparisons(spark, monkeypatch):
    base = "the quick brown fox jumps over the lazy dog and runs away"
    letters = "abcdefghijklmnopqrstuvwxyz"
    near = list(dict.fromkeys(base[:i] + x + base[i + 1 :] for i in range(len(base)) for x in letters))
    texts = [(0, base)] + [(i, line) for i, line in enumerate(near, 1) if line != base]
    compared = []
    compare = line_dedup._near

    def counted(spark, pairs, lines):
        compared.append(pairs.count())
        return compare(spark, pairs, lines)

    monkeypatch.setattr(line_dedup, "_near", counted)
    assert _cleaned(spark, texts) == {i: base if i == 0 else "" for i, _ in texts}
    assert len(texts) > 1000 and sum(compared) < 2 * len(texts)

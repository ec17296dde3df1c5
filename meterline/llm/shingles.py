"""Words and word n-grams of whole texts as 64-bit hashes, computed with numpy on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z in lower
case. All words of about a megabyte of text are hashed at once: a running sum of byte codes times
powers of an odd constant gives any word's hash from the sums at its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_CODES[65:91] = _CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the constant and of its inverse, kept between batches."""
    if "base" not in _powers or len(_powers["base"]) < n:
        size = max(n, _CHUNK_BYTES)
        for name, x in (("base", _BASE), ("inverse", _INVERSE)):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"], _powers["inverse"]


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about a megabyte of text each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text begins and the last ends; null is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def words(texts: pa.Array, head: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, the hashes of all words, and where each row's words begin.

    The last array has one entry more than the range has rows. Null texts have no words. With
    ``head``, only the first so many bytes of each word count.
    """
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        ends = offsets[first : last + 1] - offsets[first]
        raw = data[offsets[first] : offsets[last]]
        if not len(raw):
            yield first, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
            continue
        gap = _SPACE[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[ends] = True
        inside = ~gap
        begin = np.flatnonzero(inside & (np.r_[True, gap[:-1]] | cut[:-1]))
        end = np.flatnonzero(inside & (np.r_[gap[1:], True] | cut[1:])) + 1
        if head:
            end = np.minimum(end, begin + head)
        power, inverse = _tables(len(raw))
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODES[raw] * power[: len(raw)], out=total[1:])
        yield first, mix((total[end] - total[begin]) * inverse[begin]), np.searchsorted(begin, ends)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its distinct word n-grams as sorted hashes.

    A text with fewer words than ``size`` has its whole word sequence as its only n-gram; a text
    without words has none.
    """
    for first, hashes, begins in words(texts):
        grams = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for i in range(size):
            grams = grams * _BASE + hashes[i : i + len(grams)]
        grams = mix(grams)
        for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True), first):
            if b - a >= size:
                found = np.sort(grams[a : b - size + 1])
                yield row, found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * int(_BASE) + int(h)) % (1 << 64))
                yield row, mix(np.array([whole], np.uint64))
            else:
                yield row, np.zeros(0, np.uint64)

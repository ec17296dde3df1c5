"""A blocked Bloom filter built and probed with built-in SQL functions.

A key's hash picks one block of eight 64-bit words, and one bit in each word, so a probe touches
64 neighbouring bytes. The filter has 16 bits for each key (about one false hit in a thousand)
up to ``MAX_WORDS``; beyond that size it only lets more false hits through to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
#: 4 MB: the largest filter that is sent to every executor.
MAX_WORDS = 1 << 19


def _bit(h: Column, word: int) -> Column:
    """The bit that a key sets in this word of its block, as a 64-bit mask."""
    position = F.shiftrightunsigned(F.xxhash64(h), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


class BloomFilter:
    """The filter over the 64-bit hashes in column ``h`` of ``hashes``."""

    def __init__(self, hashes: DataFrame) -> None:
        keys = hashes.count()
        self.blocks = 1
        while self.blocks * WORDS_PER_BLOCK * 64 < 16 * keys and self.blocks * WORDS_PER_BLOCK < MAX_WORDS:
            self.blocks *= 2
        entries = F.array(*(F.struct((self._first(F.col("h")) + i).alias("at"), _bit(F.col("h"), i).alias("bits")) for i in range(WORDS_PER_BLOCK)))
        unset = hashes.sparkSession.range(self.blocks * WORDS_PER_BLOCK).select(F.col("id").alias("at"), F.lit(0).cast("bigint").alias("bits"))
        words = hashes.where("h is not null").select(F.inline(entries)).unionByName(unset).groupBy("at").agg(F.bit_or("bits").alias("bits"))
        #: One row and column: all words in order.
        self.words = words.agg(F.array_sort(F.collect_list(F.struct("at", "bits")))["bits"].alias("words"))

    def _first(self, h: Column) -> Column:
        return F.pmod(h, F.lit(self.blocks)) * WORDS_PER_BLOCK

    def attach(self, rows: DataFrame, column: str = "filter_words") -> DataFrame:
        """``rows`` with the filter in a column, for ``might_hold``; it is sent to each executor once."""
        return rows.select("*", self.words.scalar().alias(column))

    def might_hold(self, h: Column, column: str = "filter_words") -> Column:
        """False only where no key of the filter has this hash; null hashes are never held."""
        block = F.slice(column, (self._first(h) + 1).cast("int"), WORDS_PER_BLOCK)
        masks = F.array(*(_bit(h, i) for i in range(WORDS_PER_BLOCK)))
        held = F.forall(F.zip_with(block, masks, lambda word, mask: word.bitwiseAND(mask) == mask), lambda x: x)
        return F.coalesce(held, F.lit(False))

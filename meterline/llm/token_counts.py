"""Token counts of texts by a sentencepiece model; no text and no word moves between tasks.

No piece of the model goes on past the end of a word, so a text has as many tokens as its words have
together. Two tiers map a word to its number of tokens: a table of the corpus' frequent words, which
every task receives, and a cache in each task for the others, which are encoded once while they stay.
The frequent words come from mergeable sketches of all words, one sketch a task. Which words they are
decides only how fast the counts come, never what they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import read_table

#: The model's own sign for a space, which texts may also hold themselves.
MARK = "▁"
#: The space that starts a word. Further spaces before the word belong to it.
WORD_START = f"(?<=[^ {MARK}]) "
#: Words in the table of frequent ones, and words that a sketch follows to find them.
FREQUENT, FOLLOWED = 1 << 14, 1 << 15
#: Groups of tasks whose sketches are merged before all are.
MERGES = 64
#: Words that a task's cache holds, and the longest word that either tier keeps.
CACHED, LONGEST = 1 << 19, 64
#: Code points of a text that are split into words at a time.
PART = 1 << 20


class WordTokens(dict):
    """The number of tokens of each word: frequent ones are given, others are encoded and cached."""

    def __init__(self, model: bytes, frequent: list[str] = ()):
        self.model, self.cache = sentencepiece.SentencePieceProcessor(model_proto=model), {}
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces) or not self.model.encode("a", out_type=str)[0].startswith(MARK):
            raise ValueError("The model has pieces that go on past the end of a word, or doesn't mark where a text starts")
        super().__init__(zip(frequent, map(len, self.model.encode(list(frequent), num_threads=1)), strict=True))
        # What is left of a text that ends in a single space.
        self[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def __missing__(self, word: str) -> int:
        tokens = self.cache.get(word)
        if tokens is None:
            tokens = len(self.model.encode(word))
            if len(word) <= LONGEST:
                if len(self.cache) >= CACHED:
                    self.cache.clear()
                self.cache[word] = tokens
        return tokens

    def of_text(self, text: str) -> int:
        return sum(sum(map(self.__getitem__, words)) for words in split_words(text)) if text else 0


def split_words(text: str) -> Iterator[list[str]]:
    """The text's words, a bounded part of it at a time, each without the space that starts it."""
    start, pattern = 0, re.compile(WORD_START)
    while cut := pattern.search(text, start + PART):
        yield pattern.split(text[start : cut.start()])
        start = cut.end()
    yield pattern.split(text[start:])


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words that stand most often in all texts, about; at most ``FREQUENT``."""
    words = docs.select(F.pmod(F.spark_partition_id(), F.lit(MERGES)).alias("merge"), F.explode(F.split(text, WORD_START)).alias("word"))
    sketches = words.where(F.length("word").between(1, LONGEST)).groupBy("merge").agg(F.expr(f"approx_top_k_accumulate(word, {FOLLOWED})").alias("sketch"))
    # Grouped, so that no words at all give no row; the functions can't combine nothing.
    found = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {FOLLOWED}), {FREQUENT})").alias("found"))
    return [row.item for row in found.select(F.explode("found").alias("row")).select("row.item").collect()]


def token_counter(model: bytes, frequent: list[str]) -> Column:
    """A function from a text column to the texts' numbers of tokens."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordTokens(model, frequent)
        for texts in batches:
            yield texts.map(known.of_text)

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text") -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than ``limit`` tokens.

    The counts are those of the model's library for the whole text, without tokens for its start and
    end. A null text counts as empty and has none. Repeated rows are counted each, also those without
    a doc_id; further columns are left out. The model is read where this function is called.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_counter(model, frequent_words(texts))("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, to plan training runs and to find texts longer than a context window."""
    return count_tokens(read_table(spark, tables_dir, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), limit)

"""Tokenizing text columns into word rows, and counting words.

Counting uses ``groupBy().count()``, which Spark plans as a partial aggregate before
the shuffle and a final one after it: a word that makes up a large share of all
tokens is pre-counted inside every input task, so no task receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import tokenizer as tokenizer_for


def explode_tokens(
    df: DataFrame,
    text: str | Column,
    tokenizer: str = "plain",
    keep: Sequence[str] = (),
    token_col: str = "token",
    pos_col: str | None = "pos",
    outer: bool = False,
) -> DataFrame:
    """One row per token of ``text`` under the named tokenizer.

    ``keep`` columns are carried along; ``pos_col`` (0-based position within the text)
    is added when given.  With ``outer`` a text with no tokens keeps one row with null
    token and position, so that it is not lost before a later aggregate.
    """
    words = tokenizer_for(tokenizer)(text)
    cols = [F.col(c) for c in keep]
    if pos_col:
        gen = F.posexplode_outer(words) if outer else F.posexplode(words)
        return df.select(*cols, gen.alias(pos_col, token_col))
    gen = F.explode_outer(words) if outer else F.explode(words)
    return df.select(*cols, gen.alias(token_col))


def word_count(words: DataFrame, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """Occurrences per distinct word; the empty string is a word like any other."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias(count_col))


def text_word_count(df: DataFrame, text: str | Column, tokenizer: str = "plain") -> DataFrame:
    """Word counts of a text column under one tokenizer: ``(word, count)``."""
    tokens = explode_tokens(df, text, tokenizer, token_col="word", pos_col=None)
    return word_count(tokens)


def tokenizer_word_counts(df: DataFrame, text: str | Column, tokenizers: Sequence[str]) -> DataFrame:
    """``(tokenizer, word, count)`` for several tokenizers over the same text.

    The text is read once: each row produces one ``(tokenizer, words)`` pair per
    tokenizer, which is exploded and counted in one aggregate.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("tokenizer"), tokenizer_for(name)(text).alias("words"))
                      for name in tokenizers])
    per_tokenizer = df.select(F.inline(pairs))
    tokens = per_tokenizer.select("tokenizer", F.explode("words").alias("word"))
    return tokens.groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("count"))


def report_lines(counts: DataFrame, separator: str = ": ", word_col: str = "word", count_col: str = "count") -> DataFrame:
    """Report text, one ``word<separator>count`` line per row, in a ``value`` column.

    Line feeds, carriage returns and backslashes inside a word are written as ``\\n``,
    ``\\r`` and ``\\\\``, so every word takes one line.
    """
    word = F.col(word_col)
    for char, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        word = F.replace(word, F.lit(char), F.lit(escape))
    return counts.select(F.concat(word, F.lit(separator), F.col(count_col).cast("string")).alias("value"))


def write_report(counts: DataFrame, path: str, separator: str = ": ") -> None:
    """Write the word report as text files under ``path``, which must not exist yet."""
    report_lines(counts, separator).write.text(path)

"""Word-count queries over lines of text files and over topic sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators import words as W
from streamtally.plans.common import NOTICES, SENTENCES, STATE_COMPACT_EVERY, table, table_stream, topic
from streamtally.sources.files import read_lines
from streamtally.sources.topics import drop_producer_retries, resume
from streamtally.session import land, new_work_dir, spread
from streamtally.streaming import jobs
from streamtally.streaming.running import count_stream, require_same_counts, running_tally_stream, tallied_rows
from streamtally.streaming.state import ChangelogTable
from streamtally.streaming.trends import published_lists, trend_stream

TOKENIZER_NAMES = ["plain", "normalized", "lower", "strip_newlines", "nonword"]
REPLAY_BATCH_LINES = 10_000
SNAPSHOT_EVERY = 10
REPORT_GROUP = "tally-words"

# Occurrences per lower-case token of every line (tokens as by ``tokens_lower``), in
# DuckDB SQL over the ``file_lines`` table; the trailing-empty rule of Java's split is
# applied by stripping trailing spaces first.
WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(lower(line), ' ') = '' THEN []
              ELSE string_split(rtrim(lower(line), ' '), ' ') END AS words
  FROM file_lines)
SELECT w AS word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS w FROM t) GROUP BY w
"""

# Per-row running count of the row's word and of all rows, in sequence order, in
# DuckDB SQL.
TWO_STREAM_RUNNING_TALLY_SQL = """
SELECT seq, stream_id, word,
  row_number() OVER (PARTITION BY word ORDER BY seq)::BIGINT AS count,
  row_number() OVER (ORDER BY seq)::BIGINT AS global_count
FROM word_ticks WHERE stream_id IN (1, 2)
"""

# Every row's word with its count so far, in DuckDB SQL.
RUNNING_COUNT_STREAM_SQL = """
SELECT seq, word, row_number() OVER (PARTITION BY word ORDER BY seq)::BIGINT AS count FROM word_ticks
"""


def _token_rows_sql(words_expr: str) -> str:
    """DuckDB SQL giving one ``(path, line_no, pos, token)`` row per element of the
    list expression ``words_expr`` over ``file_lines``."""
    return f"""
WITH t AS (SELECT path, line_no, {words_expr} AS words FROM file_lines)
SELECT path, line_no, (i - 1)::INTEGER AS pos, words[i] AS token FROM t, range(1, len(words) + 1) r(i)
"""


def _java_split_sql(text: str, sep: str) -> str:
    """DuckDB list expression splitting ``text`` at regex ``sep`` with Java's rules:
    trailing separators are stripped first, an empty text gives one empty piece."""
    stripped = f"regexp_replace({text}, '({sep})+$', '')"
    return (f"(CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN [] "
            f"ELSE regexp_split_to_array({stripped}, '{sep}') END)")


# Space-split tokens with empty pieces dropped and their positions among kept tokens,
# in DuckDB SQL.
TOKENS_PLAIN_SQL = _token_rows_sql("list_filter(string_split(line, ' '), lambda x: x <> '')")

# Space-split pieces trimmed of characters up to U+0020, lower-cased, empty ones
# dropped, in DuckDB SQL.
TOKENS_NORMALIZED_SQL = _token_rows_sql(
    r"list_filter(list_transform(string_split(line, ' '), "
    r"lambda x: lower(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), lambda x: x <> '')")

# Lower-cased lines split at spaces with Java's split rules, in DuckDB SQL.
TOKENS_LOWER_SQL = _token_rows_sql(_java_split_sql("lower(line)", " "))

# Lines with CR and LF deleted, split at spaces with Java's split rules, in DuckDB SQL.
TOKENS_STRIP_NEWLINES_SQL = _token_rows_sql(_java_split_sql("replace(replace(line, chr(13), ''), chr(10), '')", " "))

# Lower-cased lines split at runs outside ASCII word characters with Java's split
# rules, in DuckDB SQL.
TOKENS_NONWORD_SQL = _token_rows_sql(_java_split_sql("lower(line)", "[^A-Za-z0-9_]+"))

# Word counts under each of the five tokenizers, in DuckDB SQL.
TOKENIZER_WORD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tokenizer, token AS word, count(*)::BIGINT AS count FROM ({sql}) GROUP BY token"
    for name, sql in [("plain", TOKENS_PLAIN_SQL), ("normalized", TOKENS_NORMALIZED_SQL), ("lower", TOKENS_LOWER_SQL),
                      ("strip_newlines", TOKENS_STRIP_NEWLINES_SQL), ("nonword", TOKENS_NONWORD_SQL)])


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "file_lines")


def _tokens(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return W.explode_tokens(_lines(spark, base_dir), "line", name, keep=["path", "line_no"], token_col="token")


def tokens_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every file line, split on single spaces, empty pieces dropped."""
    return _tokens(spark, base_dir, "plain")


def tokens_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens split on spaces, trimmed, non-empty and lower-cased."""
    return _tokens(spark, base_dir, "normalized")


def tokens_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens with leading and inner empty pieces kept."""
    return _tokens(spark, base_dir, "lower")


def tokens_strip_newlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens after deleting CR and LF, split on spaces, case kept."""
    return _tokens(spark, base_dir, "strip_newlines")


def tokens_nonword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens split at runs outside ASCII word characters."""
    return _tokens(spark, base_dir, "nonword")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased space-split token of all file lines."""
    return W.text_word_count(_lines(spark, base_dir), "line", "lower")


def tokenizer_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of all file lines under each of the five tokenizers, side by side.

    Five tokenizers make the per-line work heavy enough that a narrow scan is first
    spread over the cluster's cores (a no-op on inputs that already scan wide).
    """
    return W.tokenizer_word_counts(spread(_lines(spark, base_dir)), "line", TOKENIZER_NAMES)


def text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the text files under ``paths`` (see :func:`read_lines`)."""
    return read_lines(spark, paths)


def file_word_report(spark: SparkSession, paths: list[str], report_path: str) -> DataFrame:
    """Normalized word counts over every line of the files under ``paths``; writes the
    ``word: count`` report to ``report_path`` and returns ``(word, count)``."""
    counts = land(W.text_word_count(read_lines(spark, paths), "line", "normalized"), "file-word-counts")
    W.write_report(counts, report_path, ": ")
    return counts


def topic_word_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word counts of the sentences topic read from group tally-words'
    stored positions (all offsets where it has none); writes a ``word : count`` report.

    The records are read as a stream whose checkpoint keeps the positions, so a
    restart continues after the last committed batch and reads no record twice.
    """
    root = new_work_dir(spark, "topic-word-report")
    records = resume(topic(spark, base_dir, [SENTENCES], stream=True), table(spark, base_dir, "consumer_offsets"),
                     REPORT_GROUP, start="earliest")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_word_count(records, state, f"{root}/checkpoint", tokenizer_name="lower")
    counts = land(jobs.word_state(state, spark).select("word", "count"), "topic-word-counts")
    W.write_report(counts, f"{root}/report", " : ")
    return counts


def topic_word_count_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-split word counts of the sentences topic with producer retries counted
    once: ``(word, count)``."""
    records = drop_producer_retries(topic(spark, base_dir, [SENTENCES]))
    return jobs.word_counts_of_values(records, "plain")


def topic_word_count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per topic over both topics, from one subscription."""
    records = topic(spark, base_dir, [SENTENCES, NOTICES])
    words = records.select("topic", F.explode(W.tokenizer_for("plain")(decode_utf8("value"))).alias("word"))
    return words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("count"))


def two_stream_running_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two word streams merged without dropping duplicates; for every row, the word's
    running count and the running count of all rows, in arrival (``seq``) order."""
    root = new_work_dir(spark, "two-stream-running-tally")
    ticks = table_stream(spark, base_dir, "word_ticks")
    merged = ticks.where(F.col("stream_id") == 1).unionByName(ticks.where(F.col("stream_id") == 2))
    running_tally_stream(merged.select("seq", "stream_id", "word"), "seq", ["word"], "count", "global_count",
                         root, f"{root}/checkpoint")
    return tallied_rows(spark, root).select("seq", "stream_id", "word", "count", "global_count")


def running_count_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every word of both tick streams with its count so far, in arrival (``seq``) order.

    The counts are kept as streaming state; a call with the same ``run_dir`` goes on from there.
    A difference from a batch run over the whole table fails the query.
    """
    root = run_dir or new_work_dir(spark, "running-count-stream")
    count_stream(table_stream(spark, base_dir, "word_ticks"), "seq", "word", f"{root}/rows", f"{root}/checkpoint")
    counted = spark.read.parquet(f"{root}/rows").select("seq", "word", "count")
    require_same_counts(counted, table(spark, base_dir, "word_ticks"), "seq", "word")
    return counted


def trending_words(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """For every UTC hour of the sentences topic, the ten words whose use rose most over the hour
    before: ``(hour, rank, word, count, previous)``.  Lists are published while the topic streams in
    and revised when late records arrive."""
    root = run_dir or new_work_dir(spark, "trending-words")
    lists = trend_stream(topic(spark, base_dir, [SENTENCES], stream=True), "nonword", root, f"{root}/checkpoint", STATE_COMPACT_EVERY)
    return published_lists(lists, spark)


def _replayed_words(spark: SparkSession, base_dir: str, label: str) -> tuple[str, DataFrame]:
    """A run folder, and the words of all file lines as a stream of replayed batches."""
    root = new_work_dir(spark, label)
    lines = _lines(spark, base_dir).select("path", "line_no", "line")
    jobs.replay_to_folder(lines, ["path", "line_no"], REPLAY_BATCH_LINES, f"{root}/replay")
    stream = jobs.replay_stream(spark, f"{root}/replay", lines.schema)
    return root, stream.select("batch_id", F.explode(W.tokenizer_for("plain")("line")).alias("word"))


def replayed_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """File lines replayed in 10,000-line batches into a persistent space-split word count;
    returns the state after the last batch."""
    root, words = _replayed_words(spark, base_dir, "replayed-line-counts")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persist_aggregate(W.word_count(words), state, f"{root}/checkpoint")
    return jobs.word_state(state, spark).select("word", "count")


def batch_word_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changelog of the replayed word count: per batch, the running count of every word that
    batch changed."""
    root, words = _replayed_words(spark, base_dir, "batch-word-deltas")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persist_batch_counts(words, state, f"{root}/checkpoint")
    return state.changes(spark, jobs.WORD_STATE).select("batch_id", "word", "count")


def state_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed word-count changelog folded into a snapshot of every 10 completed batches;
    returns the current state ``(word, count, batch_id)``: the newest snapshot plus the later
    batch folders."""
    root, words = _replayed_words(spark, base_dir, "state-compaction")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=SNAPSHOT_EVERY)
    jobs.persist_batch_counts(words, state, f"{root}/checkpoint")
    return jobs.word_state(state, spark).select("word", "count", "batch_id")

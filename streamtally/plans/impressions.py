"""Queries over the raw priced impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import impressions as I
from streamtally.operators import requests as R
from streamtally.plans.common import STATE_COMPACT_EVERY, table, table_stream
from streamtally.session import new_work_dir
from streamtally.streaming import jobs
from streamtally.streaming.state import ChangelogTable

REPLAY_BATCH_ROWS = 1_000
SPEND_REPLAY_BATCH_ROWS = 10_000
BUDGET = 50

def _impressions_parse_sql(source: str) -> str:
    """DuckDB SQL parsing every row of ``source`` into key, exact price and reject
    reason: the record is cut at underscores with the trailing-empty rule of Java's
    split, the price piece is trimmed of characters up to U+0020, matched and cast
    with rounding to decimal(18,6)."""
    return rf"""
WITH p AS (
  SELECT seq, record,
    CASE WHEN record IS NULL THEN NULL WHEN record = '' THEN [''] WHEN rtrim(record, '_') = '' THEN []
         ELSE string_split(rtrim(record, '_'), '_') END AS parts
  FROM {source}),
q AS (
  SELECT seq, record, parts, regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS piece FROM p),
r AS (
  SELECT seq, record, parts,
    CASE WHEN len(parts) >= 3 AND regexp_full_match(piece, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(piece AS DECIMAL(18,6)) END AS price
  FROM q)
SELECT seq, record,
  CASE WHEN price IS NOT NULL THEN parts[1] || '_' || parts[2] END AS key, price,
  CASE WHEN record IS NULL THEN 'null record' WHEN len(parts) < 3 THEN 'too few parts'
       WHEN price IS NULL THEN 'bad price' END AS error
FROM r
"""


# Every impression record parsed into key, exact price and reject reason, in DuckDB SQL.
IMPRESSIONS_PARSE_SQL = _impressions_parse_sql("impression_log")

# Exact totals per key with each arrival sequence number counted once, in DuckDB SQL.
IMPRESSION_DEDUP_SPEND_SQL = f"""
SELECT key, sum(price)::DOUBLE AS total, count(*)::BIGINT AS count
FROM ({_impressions_parse_sql("(SELECT DISTINCT seq, record FROM impression_log)")}) WHERE error IS NULL GROUP BY key
"""

# Totals per key, per first key part and over all, with their shares, in DuckDB SQL.
SPEND_REPORT_SQL = f"""
WITH t AS (SELECT string_split(key, '_')[1] AS part1, string_split(key, '_')[2] AS part2, sum(price) AS total, count(*) AS n
           FROM ({_impressions_parse_sql("(SELECT DISTINCT seq, record FROM impression_log)")}) WHERE error IS NULL
           GROUP BY ROLLUP (part1, part2))
SELECT part1, part2, total::DOUBLE AS total, n::BIGINT AS count,
       total::DOUBLE / nullif((SELECT total FROM t WHERE part1 IS NULL), 0)::DOUBLE AS share FROM t
"""

# Exact totals and record counts per accepted key, in DuckDB SQL.
SPEND_BY_KEY_SQL = f"""
SELECT key, sum(price)::DOUBLE AS total, count(*)::BIGINT AS count
FROM ({IMPRESSIONS_PARSE_SQL}) WHERE error IS NULL GROUP BY key
"""

# Price requests answered with the totals of their first requested key that has
# one, in DuckDB SQL.
IMPRESSION_SPEND_LOOKUP_SQL = f"""
WITH spend AS ({SPEND_BY_KEY_SQL}),
req AS (SELECT request_id, any_value(args) AS args FROM call_requests WHERE fn = 'prices' GROUP BY request_id),
pieces AS (SELECT request_id, list_filter(string_split(args, ' '), lambda x: x <> '') AS w FROM req WHERE args IS NOT NULL),
p AS (SELECT request_id, i AS pos, w[i] AS piece FROM pieces, range(1, len(w) + 1) r(i)),
hit AS (SELECT p.request_id, arg_min(s.key, p.pos) AS key FROM p JOIN spend s ON s.key = p.piece GROUP BY p.request_id)
SELECT req.request_id, s.key, s.total, s.count FROM req LEFT JOIN hit USING (request_id) LEFT JOIN spend s ON s.key = hit.key
"""

# Rejected rows and distinct rejected record strings per reason, in DuckDB SQL.
IMPRESSION_REJECTS_SQL = f"""
SELECT error, count(*)::BIGINT AS rows, count(DISTINCT record)::BIGINT AS records
FROM ({IMPRESSIONS_PARSE_SQL}) WHERE error IS NOT NULL GROUP BY error
"""

# The impression log numbered into batches of 1,000 rows by sequence, in DuckDB SQL.
REPLAY_BATCHES_SQL = """
SELECT ((row_number() OVER (ORDER BY seq) - 1) // 1000)::BIGINT AS batch_id, seq, record FROM impression_log
"""

# Rows per replayed micro-batch of the impression log, in DuckDB SQL.
COUNT_PER_BATCH_SQL = """
SELECT batch_id, count(*)::BIGINT AS count FROM
  (SELECT ((row_number() OVER (ORDER BY seq) - 1) // 1000)::BIGINT AS batch_id FROM impression_log)
GROUP BY batch_id
"""


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "impression_log")


def impressions_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every impression record with its key, exact price and reject reason."""
    return I.parse_impressions(_log(spark, base_dir)).select("seq", "record", "key", "price", "error")


def impression_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected impression records per reason: rows and distinct record strings."""
    return I.reject_summary(I.parse_impressions(_log(spark, base_dir)))


def spend_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact price totals and record counts per key over all accepted records."""
    return I.spend_by_key(I.parse_impressions(_log(spark, base_dir)))


def impression_dedup_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per key counting each arrival sequence number once."""
    return I.spend_by_key(I.parse_impressions(I.drop_redelivered(_log(spark, base_dir))))


def spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per key, subtotals per first key part, the grand total and each one's share of it,
    counting each arrival sequence number once."""
    return I.spend_report(I.parse_impressions(I.drop_redelivered(_log(spark, base_dir))))


def _replayed_log(spark: SparkSession, base_dir: str, label: str, batch_rows: int) -> tuple[str, DataFrame]:
    """The impression log written as ordered replay batches and read back as a stream."""
    root = new_work_dir(spark, label)
    log = _log(spark, base_dir).select("seq", "record")
    jobs.replay_to_folder(log, ["seq"], batch_rows, f"{root}/replay")
    return root, jobs.replay_stream(spark, f"{root}/replay", log.schema)


def replay_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impression log fed as ordered micro-batches of at most 1,000 rows; returns
    every delivered row with the batch that carried it."""
    root, stream = _replayed_log(spark, base_dir, "replay-batches", REPLAY_BATCH_ROWS)
    jobs.land_each_batch(stream, lambda batch, _id: batch, f"{root}/delivered", f"{root}/checkpoint")
    return jobs.landed_batches(spark, f"{root}/delivered").select("batch_id", "seq", "record")


def count_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows counted inside each replayed micro-batch of the impression log, from zero
    for every batch."""
    root, stream = _replayed_log(spark, base_dir, "count-per-batch", REPLAY_BATCH_ROWS)
    jobs.land_each_batch(stream, lambda batch, _id: batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("count")),
                         f"{root}/counts", f"{root}/checkpoint")
    return jobs.landed_batches(spark, f"{root}/counts").select("batch_id", "count")


def _persisted_spend(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Totals per key after a stream of impression records; rejects land beside them."""
    state = ChangelogTable(f"{root}/state", ["key"], ["total", "count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_spend(log, state, f"{root}/rejects", f"{root}/checkpoint")
    return jobs.spend_state(state, spark)


def persistent_spend(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-key totals of the streamed impression log in restart-safe state; rejects land in a
    side table.  A call with the same ``run_dir`` continues after the last committed batch."""
    return _persisted_spend(spark, table_stream(spark, base_dir, "impression_log"), run_dir or new_work_dir(spark, "persistent-spend"))


def impression_spend_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price requests answered with the first requested key that has a running total, kept while
    the impression log is replayed."""
    root, stream = _replayed_log(spark, base_dir, "impression-spend-lookup", SPEND_REPLAY_BATCH_ROWS)
    requests = R.requests_for(table(spark, base_dir, "call_requests"), "prices")
    return R.request_first(requests, _persisted_spend(spark, stream, root), "key", ("total", "count"))


def budget_reached(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impression at which each key's spend reaches 50, and what it spends after that, counting
    each arrival sequence number once."""
    return I.budget_reached(I.parse_impressions(I.drop_redelivered(_log(spark, base_dir))), BUDGET)

"""Queries merging delivered batches of keyed deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import accumulate as A
from streamtally.plans.common import table
from streamtally.session import land

# Deliveries with their batch id (the largest among their rows) and staleness, and the
# summed add deltas per key of the live deliveries: the common start of the merges,
# in DuckDB SQL.
_LIVE_ADDS_SQL = """
d AS (SELECT delivery, max(batch_id) AS batch_id FROM batch_deltas GROUP BY delivery),
s AS (SELECT delivery, batch_id,
        coalesce(batch_id < max(batch_id) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 false) AS stale
      FROM d),
a AS (SELECT r.key, r.delivery, s.batch_id, sum(coalesce(r.delta, 0)) AS delta
      FROM batch_deltas r JOIN s USING (delivery) WHERE r.op = 'add' AND NOT s.stale GROUP BY ALL)"""

# Transactional merge: per key, the first live delivery of every batch id counts, in
# DuckDB SQL.
ACCUMULATE_ONCE_SQL = f"""
WITH {_LIVE_ADDS_SQL},
f AS (SELECT key, batch_id, arg_min(delta, delivery) AS delta FROM a GROUP BY ALL)
SELECT key, sum(delta)::BIGINT AS value, max(batch_id)::BIGINT AS batch_id FROM f GROUP BY key
"""

# Opaque merge: per key, the deltas of the last live delivery of every batch id; the
# last batch touching the key gives batch_id and prev, in DuckDB SQL.
ACCUMULATE_RESTATE_SQL = f"""
WITH {_LIVE_ADDS_SQL},
l AS (SELECT batch_id, max(delivery) AS last FROM s WHERE NOT stale GROUP BY batch_id),
pb AS (SELECT a.key, a.batch_id, max((a.delivery = l.last)::INTEGER) AS in_last,
              sum(CASE WHEN a.delivery = l.last THEN a.delta END) AS d
       FROM a JOIN l USING (batch_id) GROUP BY ALL),
pk AS (SELECT key, max(batch_id) AS batch_id, sum(in_last) AS n_in, sum(d) AS total,
              arg_max(in_last, batch_id) AS last_in, arg_max(coalesce(d, 0), batch_id) AS last_d
       FROM pb GROUP BY key)
SELECT key, total::BIGINT AS value, (CASE WHEN n_in - last_in > 0 THEN total - last_d END)::BIGINT AS prev,
       batch_id::BIGINT AS batch_id
FROM pk WHERE n_in > 0
"""

# Counts with removals: adds after a key's last removal, or a tombstone while every
# later delivery kept its batch id, in DuckDB SQL.
STATE_REMOVE_SQL = """
WITH d AS (SELECT delivery, max(batch_id) AS batch_id FROM batch_deltas GROUP BY delivery),
fin AS (SELECT arg_max(batch_id, delivery) AS b FROM d),
cut AS (SELECT max(d.delivery) AS c FROM d, fin WHERE d.batch_id <> fin.b),
per AS (SELECT key, delivery, sum(CASE WHEN op = 'add' THEN coalesce(delta, 0) END) AS a,
               max((op = 'remove')::INTEGER) AS rm
        FROM batch_deltas GROUP BY ALL),
lr AS (SELECT key, max(delivery) FILTER (WHERE rm = 1) AS last_rm FROM per GROUP BY key),
after AS (SELECT p.key, sum(p.a) AS v, count(p.a) AS n FROM per p JOIN lr USING (key)
          WHERE lr.last_rm IS NULL OR p.delivery > lr.last_rm GROUP BY p.key)
SELECT lr.key, (CASE WHEN coalesce(after.n, 0) > 0 THEN after.v END)::BIGINT AS value
FROM lr LEFT JOIN after USING (key), cut
WHERE coalesce(after.n, 0) > 0 OR (lr.last_rm IS NOT NULL AND (cut.c IS NULL OR lr.last_rm > cut.c))
"""


def _deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "batch_deltas")


def accumulate_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed totals after transactional merges of every delivery, written to a new
    path; stale deliveries are written beside it as a report."""
    state, stale = A.accumulate_once(_deltas(spark, base_dir))
    result = land(state, "accumulate-once")
    land(stale, "accumulate-once-stale")
    return result


def accumulate_restate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed values after opaque merges of every delivery, written to a new path;
    stale deliveries are written beside it as a report."""
    state, stale = A.accumulate_restate(_deltas(spark, base_dir))
    result = land(state, "accumulate-restate")
    land(stale, "accumulate-restate-stale")
    return result


def state_remove(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed counts with removals applied as tombstones."""
    return A.remove_keys(_deltas(spark, base_dir))


def delivery_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored value that every delivery finds and leaves for each key it touches, as
    ``(delivery, batch_id, key, before, after)``; stale deliveries are written beside it."""
    journal, stale = A.delivery_journal(_deltas(spark, base_dir))
    result = land(journal, "delivery-journal")
    land(stale, "delivery-journal-stale")
    return result

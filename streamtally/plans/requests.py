"""Request queries: stateless answers and lookups against running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import accumulate as A
from streamtally.operators import impressions as I
from streamtally.operators import requests as R
from streamtally.operators.locations import hourly_headcount
from streamtally.plans import deltas
from streamtally.plans.common import SENTENCES, STATE_COMPACT_EVERY, table, table_stream, topic
from streamtally.session import new_work_dir
from streamtally.sources.topics import resume
from streamtally.streaming import jobs
from streamtally.streaming.answers import ANSWERS, HOURLY_ANSWERS, answer_stream, answered, hourly_answer_stream
from streamtally.streaming.state import ChangelogTable

LOOKUP_GROUP = "tally-changes"
REPEATED_WORD = "the"

# Replies to exclaim requests, in DuckDB SQL.
EXCLAIM_REQUESTS_SQL = """
SELECT DISTINCT request_id, args || '!!!' AS result FROM call_requests WHERE fn = 'exclaim'
"""

# Sums of plus-separated 32-bit terms, or the reason there is none, in DuckDB SQL.
ADD_REQUESTS_SQL = """
WITH req AS (SELECT request_id, any_value(args) AS args FROM call_requests WHERE fn = 'add' GROUP BY request_id),
t AS (SELECT request_id, args,
        CASE WHEN args = '' THEN [''] WHEN rtrim(args, '+') = '' THEN []
             ELSE string_split(rtrim(args, '+'), '+') END AS terms FROM req),
v AS (SELECT request_id, args, terms,
        list_transform(terms, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS vals
      FROM t)
SELECT request_id,
  CASE WHEN args IS NULL OR len(terms) < 2 OR list_count(vals) < len(vals) THEN NULL
       ELSE list_sum(list_transform(vals, lambda x: x::BIGINT))::BIGINT END AS result,
  CASE WHEN args IS NULL OR len(terms) < 2 THEN 'fewer than two terms'
       WHEN list_count(vals) < len(vals) THEN 'bad term' END AS error
FROM v
"""

# Every user id named in a request with that user's latest location, in DuckDB SQL.
LOCATION_LOOKUP_SQL = """
WITH req AS (SELECT request_id, any_value(args) AS args FROM call_requests WHERE fn = 'userid' GROUP BY request_id),
pieces AS (SELECT request_id, list_filter(string_split(args, ' '), lambda x: x <> '') AS w FROM req WHERE args IS NOT NULL),
p AS (SELECT request_id, (i - 1)::INTEGER AS pos,
             CASE WHEN regexp_full_match(w[i], '-?[0-9]+') THEN TRY_CAST(w[i] AS BIGINT) END AS userid
      FROM pieces, range(1, len(w) + 1) r(i)),
loc AS (SELECT userid, location FROM (SELECT DISTINCT seq, userid, location FROM location_updates)
        QUALIFY row_number() OVER (PARTITION BY userid ORDER BY seq DESC) = 1)
SELECT p.request_id, p.pos, p.userid, loc.location FROM p LEFT JOIN loc ON loc.userid = p.userid
"""

# Word requests answered with the summed values of the opaque merge, in DuckDB SQL.
OPAQUE_STATE_LOOKUP_SQL = f"""
WITH st AS ({deltas.ACCUMULATE_RESTATE_SQL}),
req AS (SELECT request_id, any_value(args) AS args FROM call_requests WHERE fn = 'words' GROUP BY request_id),
pieces AS (SELECT request_id, list_filter(string_split(args, ' '), lambda x: x <> '') AS w FROM req WHERE args IS NOT NULL),
p AS (SELECT request_id, w[i] AS piece FROM pieces, range(1, len(w) + 1) r(i))
SELECT req.request_id, coalesce(sum(st.value), 0)::BIGINT AS sum
FROM req LEFT JOIN p USING (request_id) LEFT JOIN st ON st.key = p.piece GROUP BY req.request_id
"""

# Rows with a user id and a location, in DuckDB SQL.
DROP_MISSING_SQL = """
SELECT seq, userid, location, event_ts FROM location_updates WHERE userid IS NOT NULL AND location IS NOT NULL
"""

# Latest location per user by arrival sequence, in DuckDB SQL.
LOCATION_UPSERT_SQL = """
SELECT userid, location FROM
  (SELECT userid, location, row_number() OVER (PARTITION BY userid ORDER BY seq DESC) AS rn
   FROM (SELECT DISTINCT seq, userid, location FROM location_updates))
WHERE rn = 1
"""


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "call_requests")


def _sentence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every sentences record: the lookup state."""
    return jobs.word_counts_of_values(topic(spark, base_dir, [SENTENCES]), "plain")


def exclaim_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exclaim request answered with its argument followed by ``!!!``."""
    return R.exclaim(R.requests_for(_calls(spark, base_dir), "exclaim"))


def add_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each add request answered with the sum of its terms, or the reason it has none."""
    return R.add(R.requests_for(_calls(spark, base_dir), "add"))


def state_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word probe with its stored count, null when unknown."""
    probes = R.probe_words(R.requests_for(_calls(spark, base_dir), "words"))
    return R.lookup(probes, _sentence_counts(spark, base_dir), "word", "count").select(
        "request_id", "pos", "word", "count")


def state_lookup_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word probe with its stored count, 0 when unknown."""
    probes = R.probe_words(R.requests_for(_calls(spark, base_dir), "words"))
    return R.lookup(probes, _sentence_counts(spark, base_dir), "word", "count", default=0).select(
        "request_id", "pos", "word", F.col("count").cast("bigint").alias("count"))


def word_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word requests answered with the summed counts of their words, against the
    word-count state table kept by a restart-safe stream over the sentences topic."""
    root = new_work_dir(spark, "word-count-lookup")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_word_count(topic(spark, base_dir, [SENTENCES], stream=True), state, f"{root}/checkpoint")
    requests = R.requests_for(_calls(spark, base_dir), "words")
    return R.request_sum(requests, jobs.word_state(state, spark))


def topic_word_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the sentences topic from group tally-changes' stored positions, with
    line breaks deleted; word requests answered with summed counts (unknown words 0)."""
    root = new_work_dir(spark, "topic-word-count-lookup")
    stream = resume(topic(spark, base_dir, [SENTENCES], stream=True), table(spark, base_dir, "consumer_offsets"),
                    LOOKUP_GROUP, start="earliest")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_word_count(stream, state, f"{root}/checkpoint", tokenizer_name="strip_newlines")
    requests = R.requests_for(_calls(spark, base_dir), "words")
    return R.request_sum(requests, jobs.word_state(state, spark))


def opaque_state_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word requests answered against values kept by opaque merges of batch deltas."""
    state, _stale = A.accumulate_restate(table(spark, base_dir, "batch_deltas"))
    requests = R.requests_for(_calls(spark, base_dir), "words")
    return R.request_sum(requests, state.select(F.col("key").alias("word"), F.col("value").alias("count")))


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location updates that carry both a user id and a location."""
    return table(spark, base_dir, "location_updates").dropna(how="any", subset=["userid", "location"]).select(
        "seq", "userid", "location", "event_ts")


def _locations(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest location per user, kept by a stream over the updates that writes the
    changed users of every micro-batch to a state table in bulk."""
    root = run_dir or new_work_dir(spark, "locations")
    state = ChangelogTable(f"{root}/state", ["userid"], ["location", "seq"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_locations(table_stream(spark, base_dir, "location_updates"), state, f"{root}/checkpoint")
    return state.current(spark, jobs.LOCATION_STATE).select("userid", "location")


def location_upsert(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each user's location from the update with the highest arrival sequence.

    A job that passes the same ``run_dir`` again continues after its last committed batch.
    """
    return _locations(spark, base_dir, run_dir)


def location_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids named in requests resolved to their latest stored location."""
    requests = R.requests_for(_calls(spark, base_dir), "userid")
    return R.resolve_ids(requests, _locations(spark, base_dir))


def request_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request routed by its function name; all replies in one table
    ``(request_id, fn, args, reply, error)``, replies as text."""
    calls = _calls(spark, base_dir)
    words = R.request_sum(R.requests_for(calls, "words"), _sentence_counts(spark, base_dir)).select(
        "request_id", F.lit("words").alias("fn"), F.col("sum").cast("string").alias("reply"),
        F.lit(None).cast("string").alias("error"))
    spend = I.spend_by_key(I.parse_impressions(table(spark, base_dir, "impression_log")))
    prices = R.request_first(R.requests_for(calls, "prices"), spend).select(
        "request_id", F.lit("prices").alias("fn"),
        F.when(F.col("key").isNotNull(), F.concat_ws(" ", "key", F.col("total").cast("string"),
                                                      F.col("count").cast("string"))).alias("reply"),
        F.lit(None).cast("string").alias("error"))
    exclaim = R.exclaim(R.requests_for(calls, "exclaim")).select(
        "request_id", F.lit("exclaim").alias("fn"), F.col("result").alias("reply"),
        F.lit(None).cast("string").alias("error"))
    add = R.add(R.requests_for(calls, "add")).select(
        "request_id", F.lit("add").alias("fn"), F.col("result").cast("string").alias("reply"), "error")
    users = R.resolve_ids(R.requests_for(calls, "userid"), _locations(spark, base_dir)).groupBy("request_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "location"))),
                                 lambda s: F.coalesce(s["location"], F.lit(""))), " ").alias("reply"))
    userid = R.requests_for(calls, "userid").join(users, "request_id", "left").select(
        "request_id", F.lit("userid").alias("fn"), "reply", F.lit(None).cast("string").alias("error"))
    known = ["words", "prices", "exclaim", "add", "userid"]
    unknown = calls.where(~F.col("fn").isin(known)).select(
        "request_id", "fn", F.lit(None).cast("string").alias("reply"), F.lit("unknown function").alias("error")
    ).dropDuplicates(["request_id"])
    replies = words.unionByName(prices).unionByName(exclaim).unionByName(add).unionByName(userid).unionByName(unknown)
    args = calls.select("request_id", "args").dropDuplicates(["request_id"])
    return replies.join(args, "request_id").select("request_id", "fn", "args", "reply", "error")


def live_request_answers(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Word requests answered from the sentences topic while both stream in.

    An answer counts the records stamped at or before the request's arrival, and is corrected
    when such a record arrives late.  Returns ``(request_id, sum, words)``: the total count of the
    request's words, and how many words it has.
    """
    root = run_dir or new_work_dir(spark, "live-answers")
    calls = table_stream(spark, base_dir, "call_requests").where(F.col("fn") == "words")
    answers = answer_stream(topic(spark, base_dir, [SENTENCES], stream=True), calls.select("request_id", "args", "received_at"),
                            root, f"{root}/checkpoint")
    return answered(answers, spark, ANSWERS)


def repeated_word_request(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The count of ``the`` in the sentences topic as asked for at every full UTC hour.

    Returns ``(asked_at, sum)``.  Answers are given while the topic streams in, and late records
    correct them.
    """
    root = run_dir or new_work_dir(spark, "repeated-request")
    records = topic(spark, base_dir, [SENTENCES], stream=True)
    answers = hourly_answer_stream(records, REPEATED_WORD, "strip_newlines", root, f"{root}/checkpoint")
    return answered(answers, spark, HOURLY_ANSWERS)


def location_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users at each location at every full UTC hour: ``(hour, location, users)``."""
    return hourly_headcount(table(spark, base_dir, "location_updates"))

"""Answering tables of requests.

A request is a row ``(request_id, args)``; one join answers any number of them, so a
request stream is answered batch by batch against the state as it then stands.

Lookups attach stored values to probe words.  The probe side is joined to the state on
the word; the state has one row per word, and a word that many probes ask for is a
skewed join key, which adaptive execution splits (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.parse import strict_int32, strict_int64
from streamtally.functions.text import split_keep_leading, split_nonempty
from streamtally.session import land

FEWER_THAN_TWO = "fewer than two terms"
BAD_TERM = "bad term"
# Bytes of text in a span of time, which one task merges with its requests.
SPAN_BYTES = 4 << 20


def requests_for(calls: DataFrame, fn: str) -> DataFrame:
    """``(request_id, args)`` of one function; resent copies (same id) count once."""
    return calls.where(F.col("fn") == fn).select("request_id", "args").dropDuplicates(["request_id"])


def probe_words(requests: DataFrame, outer: bool = False) -> DataFrame:
    """``(request_id, pos, word)``: the space-separated words of each request.

    With ``outer`` a request without words keeps one row with null ``pos`` and ``word``.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return requests.select("request_id", gen(split_nonempty("args")).alias("pos", "word"))


def lookup(probes: DataFrame, state: DataFrame, key: str, value: str, default=None) -> DataFrame:
    """Every probe row with ``value`` of its ``key`` attached (repeats included).

    An unknown key gives null, or ``default`` when one is given.
    """
    out = probes.join(state.select(key, value), key, "left")
    if default is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return out


def request_sum(requests: DataFrame, counts: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """``(request_id, sum)``: the total of the stored values of each request's words.

    A repeated word counts each time, an unknown word adds 0 and a request with no
    words (null or blank args) answers 0; no request loses its row.  Repeats of a
    word within one request are collapsed into one probe with a multiplicity before
    the join, so a request that names a word many times sends one row for it.
    """
    probes = (
        requests.select("request_id", F.explode_outer(split_nonempty("args")).alias(key))
        .groupBy("request_id", key)
        .agg(F.count(F.col(key)).alias("_times"))
    )
    return (
        lookup(probes, counts, key, value)
        .groupBy("request_id")
        .agg(F.coalesce(F.sum(F.col(value) * F.col("_times")), F.lit(0)).cast("bigint").alias("sum"))
    )


def request_first(requests: DataFrame, state: DataFrame, key: str = "key",
                  values: tuple[str, ...] = ("total", "count")) -> DataFrame:
    """``(request_id, key, *values)``: the state record of the first piece of each
    request, in argument order, that is a stored key; nulls when none is."""
    probes = probe_words(requests, outer=True).withColumnRenamed("word", key)
    hits = state.select(key, *values, F.lit(True).alias("_hit"))
    joined = probes.join(hits, key, "left")
    first = joined.groupBy("request_id").agg(
        F.min_by(F.struct(key, *values), F.when(F.col("_hit"), F.col("pos"))).alias("_first")
    )
    return first.select("request_id", *[F.col(f"_first.{c}").alias(c) for c in (key, *values)])


def exclaim(requests: DataFrame) -> DataFrame:
    """``(request_id, result)``: the argument followed by ``!!!`` (null stays null)."""
    return requests.select("request_id", F.concat(F.col("args"), F.lit("!!!")).alias("result"))


def add(requests: DataFrame) -> DataFrame:
    """``(request_id, result, error)``: the exact sum of ``+``-separated 32-bit integers.

    Terms are ASCII digits with an optional leading minus.  Fewer than two terms, or a
    null argument, gives ``fewer than two terms``; a malformed or out-of-range term
    gives ``bad term``; the sum itself is 64-bit.
    """
    terms = split_keep_leading("args", r"\+")
    values = F.transform(terms, lambda t: strict_int32(t))
    few = F.col("args").isNull() | (F.size(terms) < 2)
    bad = ~F.forall(values, lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    error = F.when(few, F.lit(FEWER_THAN_TWO)).when(bad, F.lit(BAD_TERM))
    return requests.select(
        "request_id",
        F.when(error.isNull(), total).alias("result"),
        error.alias("error"),
    )


def resolve_ids(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """``(request_id, pos, userid, location)`` for every piece of every request.

    A piece that is not a 64-bit integer gets a null user id and location; an unknown
    user gets a null location.  Requests with no pieces give no rows.
    """
    pieces = probe_words(requests).select("request_id", "pos", strict_int64("word").alias("userid"))
    return pieces.join(locations.select("userid", "location"), "userid", "left").select(
        "request_id", "pos", "userid", "location"
    )


def counts_as_of(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, sum)``: for each request, the count of its words at its own time.

    ``texts`` are ``(text, t)`` and ``requests`` ``(request_id, text, t)``.  A text counts for the
    requests of the same or a later ``t``.  Repeated words of a request count each time.

    Time is cut into spans that hold similar numbers of rows.  Texts are shuffled whole, by span, and
    only split into words where they are merged with the requests of their span.  A span hands on one
    total for each word, and requests add the totals of earlier spans.  So neither a frequent word nor a
    busy hour, nor an instant that many rows share, has to pass through one task.
    """
    micros = F.coalesce(F.unix_micros("t"), F.lit(-(2**62))).alias("t")  # null comes first
    asked = requests.select("request_id", "text", micros)
    latest = asked.agg(F.max("t")).first()[0]
    if latest is None:
        return asked.select("request_id", F.lit(0).cast("bigint").alias("sum"))
    heard = texts.select(F.lit(None).cast("bigint").alias("request_id"), "text", micros).where(F.col("t") <= latest)
    rows = heard.unionByName(asked)
    spans = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SPAN_BYTES + 1
    edges = rows.approxQuantile("t", [i / spans for i in range(1, spans + 1)], 1 / (4 * spans))
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    numbered = Bucketizer(splitsArray=[splits, splits], inputCols=["t", "just_before"], outputCols=["in_span", "in_span_before"]).transform(
        rows.withColumn("just_before", F.col("t") - 1))
    # Spans are partition numbers from here on, so words are merged where their texts were sent.
    placed = numbered.select(*rows.columns, F.col("in_span").cast("int").alias("span"), F.col("in_span_before").cast("int").alias("span_before"))

    is_request, word = F.col("request_id").isNotNull(), F.explode(split_nonempty("text")).alias("word")
    inside = placed.where("span = span_before").repartitionById(spans + 1, "span").select("span", "t", "request_id", word)
    order = Window.partitionBy("word", "span").orderBy("t", is_request)
    so_far = F.count(F.when(~is_request, 1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = inside.select("word", "span", "request_id", so_far.alias("so_far"), F.lead("span").over(order).isNull().alias("last")).where(
        is_request | F.col("last")).select("word", "span", "request_id", "so_far", F.when(F.col("last"), F.col("so_far")).alias("total"))
    # What happens at the first instant of a span needs no merging: its texts join the totals of
    # the span before, and its requests see nothing of their own span.
    first = placed.where("span > span_before")
    first_texts = first.where(~is_request).select(F.col("span_before").alias("span"), word).groupBy("word", "span").agg(
        F.count(F.lit(1)).alias("total"))
    first_requests = first.where(is_request).select("span", "request_id", word, F.lit(0).cast("bigint").alias("so_far"))
    parts = land(merged.unionByName(first_texts, True).unionByName(first_requests, True), "merged")

    earlier = Window.partitionBy("word").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("word", "span").agg(F.sum("total").alias("total"))
    carried = totals.select("word", "span", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    return parts.where(is_request).join(carried, ["word", "span"]).groupBy("request_id").agg(
        F.sum(F.col("so_far") + F.col("carried")).alias("sum"))

"""Physical plans of the batch queries: everything runs on the JVM, and no join pairs
every row with every other."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from streamtally.plans import deltas, impressions, profiles, requests, topics, words

BATCH_QUERIES = [
    words.word_count, words.tokenizer_word_counts, words.tokens_nonword, words.topic_word_count_by_topic,
    topics.topic_decode, topics.consumer_lag,
    impressions.impressions_parse, impressions.impression_rejects, impressions.spend_by_key,
    impressions.impression_dedup_spend,
    requests.exclaim_requests, requests.add_requests, requests.state_lookup, requests.state_lookup_default,
    requests.opaque_state_lookup, requests.drop_missing, requests.live_request_answers,
    profiles.table_find, profiles.table_find_by_id, profiles.table_count, profiles.table_page,
    deltas.state_remove,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_plan_stays_on_the_jvm(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_topic_scan_prunes_and_pushes(spark, data_dir):
    plan = _plan(words.topic_word_count_by_topic(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [In(topic, [notices,sentences])]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator directly below each ``Exchange SinglePartition`` of a plan."""
    lines = [ln for ln in plan.splitlines() if "+-" in ln]
    return [lines[i + 1] for i, ln in enumerate(lines[:-1]) if "Exchange SinglePartition" in ln]


def test_bucketed_windows_never_gather_raw_rows(spark):
    from pyspark.sql import functions as F

    from streamtally.operators.ordering import ordered_rank, running, running_counts

    df = spark.createDataFrame([(i, f"w{i % 5}") for i in range(3000)], "seq long, word string")
    plans = [
        ordered_rank(df, ["seq"], ["word"], "r", buckets=6),
        ordered_rank(df, ["seq"], rank_col="r", buckets=6),
        running_counts(df, "seq", ["word"], "c", "g", buckets=6),
        running(df, ["seq"], F.col("seq"), "max", "m", inclusive=False, buckets=6),
    ]
    for df_out in plans:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df_out.explain()
        for below in _single_partition_inputs(out.getvalue()):
            # Only the per-bucket table (one row per bucket) is ever gathered in one task.
            assert "HashAggregate" in below, below

"""Document versions and delivery journals against step-by-step replays of random logs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators import accumulate, tables
from streamtally.operators.history import net_changes, versions

DOCS = "id string, name string, school string, interests struct<game:string,ball:string>"
CHANGES = f"change_seq long, action string, {DOCS}, set_fields array<string>"
FIELDS = ["name", "school", "interests", "interests.game", "interests.ball"]


def _hex(i):
    return f"{i:024x}"


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(8)
    pick = lambda: rng.choice(["x", "y", None])
    interests = lambda: rng.choice([None, (pick(), pick())])
    stored = [(_hex(i), "x", pick(), interests()) for i in range(6)]
    changes = []
    for seq in range(0, 900, 3):
        i = 3 if rng.random() < 0.4 else rng.randrange(10)  # one id has most changes
        ident = rng.choice([_hex(i), _hex(i).upper(), _hex(i), "short", None])
        action = rng.choice(["insert", "upsert", "patch", "patch", "patch", "delete"])
        named = [f for f in FIELDS if rng.random() < 0.3] if action == "patch" else None
        changes.append((seq, action, ident, pick(), pick(), interests(), named))
    rng.shuffle(changes)
    return spark.createDataFrame(stored, DOCS), spark.createDataFrame(changes, CHANGES)


def test_versions_follow_the_changes(spark, log):
    """At every tenth change, the versions that hold are the documents as applied up to it."""
    stored, changes = log
    found = versions(stored, changes).cache()
    rows = lambda df: sorted(map(str, df.select("id", "name", "school", "interests").collect()))
    for seq in [-1, *range(60, 900, 240), 899]:
        holds = found.where(F.coalesce("from_seq", F.lit(-1)) <= seq).where(F.col("to_seq").isNull() | (F.col("to_seq") > seq))
        assert rows(holds) == rows(tables.apply_changes(stored, changes.where(F.col("change_seq") <= seq)))
    # Neighbouring versions of an id differ, or are parted by a deletion.
    after = found.select("id", F.col("from_seq").alias("to_seq"), F.struct("name", "school", "interests").alias("next"))
    same = found.join(after, ["id", "to_seq"]).where(F.struct("name", "school", "interests").eqNullSafe(F.col("next")))
    assert same.isEmpty()
    assert versions(stored, changes.limit(0)).where("from_seq is null and to_seq is null").count() == 6


def test_journal_equals_single_merges(spark):
    rng = random.Random(2)
    rows, batch = [], 1
    for delivery in range(10, 34):
        batch += rng.choice([0, 0, 1, 1, 2])
        own = batch - 5 if delivery == 20 else batch  # a stale one
        rows += [(delivery, own, rng.choice("abcA"), rng.choice([1, 2, 5, None]), "add") for _ in range(rng.randrange(1, 4))]
        rows.append((delivery, own, "r", None, "remove"))
    deltas = spark.createDataFrame(rows, "delivery long, batch_id long, key string, delta long, op string")
    journal, stale = accumulate.delivery_journal(deltas)
    assert [r.delivery for r in stale.collect()] == [20]
    found = {(r.delivery, r.key): (r.before, r.after) for r in journal.collect()}

    state: dict = {}
    latest = None
    schema = "key string, value long, prev long, batch_id long"
    for delivery in range(10, 34):
        own = deltas.where(F.col("delivery") == delivery)
        batch_id = own.first().batch_id
        before = dict(state)
        merged = accumulate.merge_restate(spark.createDataFrame([(k, *v) for k, v in state.items()], schema), own, batch_id, latest)
        state = {r.key: (r.value, r.prev, r.batch_id) for r in merged.collect()}
        latest = max(latest or batch_id, batch_id)
        for key in set(before) | set(state):
            old, new = before.get(key, (None,))[0], state.get(key, (None,))[0]
            if old != new:
                assert found.pop((delivery, key)) == (old, new)
            elif (delivery, key) in found:
                assert found.pop((delivery, key)) == (old, old)
    assert not found


def test_net_changes_have_the_same_effect(spark, log):
    stored, changes = log
    net = net_changes(stored, changes).withColumn("change_seq", F.rand(3)).cache()
    rows = lambda df: sorted(map(str, df.select("id", "name", "school", "interests").collect()))
    once = tables.apply_changes(stored, net)
    assert rows(once) == rows(tables.apply_changes(stored, changes))
    assert rows(tables.apply_changes(once, net)) == rows(once)
    assert net.count() == net.select("id").distinct().count()
    assert net_changes(once, net.where("action <> 'insert'")).isEmpty()

"""Merging delivered micro-batches of keyed deltas into keyed state.

A delivery is one attempt to deliver micro-batch ``batch_id``: a retry repeats the id,
possibly with other rows.  The three merges differ in how retries are treated:

* :func:`accumulate_once` (transactional) adds a key's delta unless the key already
  carries that batch id, so a retry with the same rows changes nothing;
* :func:`accumulate_restate` (opaque) keeps each key's value from before the current
  batch, so a retry replaces that batch's earlier effect even with different rows;
* :func:`remove_keys` applies removals as tombstones that are purged once a delivery
  of another batch begins.

Deliveries are sequential, but each merge reduces to aggregates per key once every
delivery knows whether it is stale (its batch id is below one seen earlier), so the
whole log is merged in a few shuffles instead of one job per delivery.

:func:`merge_once`, :func:`merge_restate` and :func:`merge_removals` apply the same rules to one
delivery and a stored state, for jobs that write the state back after every batch.

An ``add`` row without a delta adds 0: its key is present in that delivery.  A
delivery's batch id is the largest batch id among its rows (all rows of a delivery
normally share one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ordering import running, running_values

ADD = "add"
REMOVE = "remove"


def deliveries(deltas: DataFrame) -> DataFrame:
    """``(delivery, batch_id, stale)``: one row per delivery, in delivery order.

    A delivery is stale when its batch id is below the highest batch id of any
    earlier delivery.
    """
    per = deltas.groupBy("delivery").agg(F.max("batch_id").alias("batch_id"))
    prior = running(per, ["delivery"], F.col("batch_id"), "max", "_prior_max", inclusive=False)
    return prior.select(
        "delivery", "batch_id",
        F.coalesce(F.col("batch_id") < F.col("_prior_max"), F.lit(False)).alias("stale"),
    )


def _live_adds(deltas: DataFrame, dl: DataFrame) -> DataFrame:
    """Summed add deltas per (key, delivery) of the non-stale deliveries, with the
    delivery's batch id."""
    live = dl.where(~F.col("stale")).select("delivery", "batch_id")
    return (
        deltas.where(F.col("op") == ADD)
        .groupBy("key", "delivery")
        .agg(F.sum(F.coalesce(F.col("delta"), F.lit(0))).alias("delta"))
        .join(live, "delivery")
    )


def accumulate_once(deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactional merge of all deliveries into ``(key, value, batch_id)``.

    Per key, the first non-stale delivery of each batch id adds its delta; later
    deliveries of the same id are skipped.  Returns the state and the stale
    deliveries ``(delivery, batch_id)``, which are reported, not applied.
    """
    dl = deliveries(deltas)
    adds = _live_adds(deltas, dl)
    first_per_batch = adds.groupBy("key", "batch_id").agg(F.min_by("delta", "delivery").alias("delta"))
    state = first_per_batch.groupBy("key").agg(
        F.sum("delta").cast("bigint").alias("value"), F.max("batch_id").alias("batch_id")
    )
    return state, dl.where("stale").select("delivery", "batch_id")


def accumulate_restate(deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opaque merge of all deliveries into ``(key, value, prev, batch_id)``.

    Within one batch id only its last non-stale delivery counts: each retry replaces
    the effect of the one before, and a key it no longer has rolls back to its
    previous value (and goes if that is null).  So, per key, ``value`` is the sum of
    the key's deltas in the last delivery of every batch where it appears there,
    ``batch_id`` is the last batch that touched the key and ``prev`` the value before
    that batch.  Returns the state and the stale deliveries.
    """
    dl = deliveries(deltas)
    live = dl.where(~F.col("stale"))
    last_of_batch = live.groupBy("batch_id").agg(F.max("delivery").alias("_last"))
    adds = _live_adds(deltas, dl).join(last_of_batch, "batch_id")
    per_batch = adds.groupBy("key", "batch_id").agg(
        F.max((F.col("delivery") == F.col("_last")).cast("int")).alias("_in_last"),
        F.sum(F.when(F.col("delivery") == F.col("_last"), F.col("delta"))).alias("_d"),
    )
    per_key = per_batch.groupBy("key").agg(
        F.max("batch_id").alias("batch_id"),
        F.sum("_in_last").alias("_n_in"),
        F.sum("_d").alias("_total"),
        F.max_by("_in_last", "batch_id").alias("_last_in"),
        F.max_by(F.coalesce(F.col("_d"), F.lit(0)), "batch_id").alias("_last_d"),
    )
    state = per_key.where(F.col("_n_in") > 0).select(
        "key",
        F.col("_total").cast("bigint").alias("value"),
        F.when(F.col("_n_in") - F.col("_last_in") > 0, F.col("_total") - F.col("_last_d")).cast("bigint").alias("prev"),
        "batch_id",
    )
    return state, dl.where("stale").select("delivery", "batch_id")


def delivery_journal(deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every delivery of an opaque merge finds and leaves: ``(delivery, batch_id, key,
    before, after)``, and the stale deliveries.

    A delivery has a row for each key it adds to, and for each key that an earlier attempt
    of its batch stored and that it lacks, which rolls back.  Null means not stored.  The
    attempts of a batch follow each other, and all start from the value before the batch:
    the sum of the last attempts of earlier batches.  So a row needs only that sum and the
    key's deltas in this attempt and the one before, not a merge for every delivery.
    """
    dl = deliveries(deltas)
    live = running_values(dl.where(~F.col("stale")), ["delivery"], {"_previous": F.col("delivery")}, "max", ["batch_id"],
                          inclusive=False).select("delivery", "batch_id", "_previous")
    last_of_batch = live.groupBy("batch_id").agg(F.max("delivery").alias("_last"))
    adds = _live_adds(deltas, dl)
    per_batch = adds.join(last_of_batch, "batch_id").groupBy("key", "batch_id").agg(
        F.min("delivery").alias("_first"), F.sum(F.when(F.col("delivery") == F.col("_last"), F.col("delta"))).alias("_kept"))
    based = running(per_batch, ["batch_id"], F.col("_kept"), "sum", "_base", ["key"], inclusive=False)
    attempts = based.join(live, "batch_id").where(F.col("delivery") >= F.col("_first"))
    own = adds.select("key", "delivery", F.col("delta").alias("_own"))
    earlier = adds.select("key", F.col("delivery").alias("_previous"), F.col("delta").alias("_earlier"))

    def value(delta: str) -> Column:
        return F.when(F.col(delta).isNotNull(), F.coalesce("_base", F.lit(0)) + F.col(delta)).otherwise(F.col("_base"))

    rows = attempts.join(own, ["key", "delivery"], "left").join(earlier, ["key", "_previous"], "left").select(
        "delivery", "batch_id", "key",
        value("_earlier").cast("bigint").alias("before"),
        value("_own").cast("bigint").alias("after"),
    )
    touched = F.col("before").isNotNull() | F.col("after").isNotNull()
    return rows.where(touched), dl.where("stale").select("delivery", "batch_id")


def remove_keys(deltas: DataFrame) -> DataFrame:
    """Counts with removals, every delivery applied as given: ``(key, value)``.

    Within a delivery adds come first, then ``remove`` rows turn their keys into
    tombstones (null value) stamped with the delivery's batch id; a tombstone is
    purged when a delivery with another batch id begins, and an add after it starts
    again from 0.  So a key's value is the sum of its adds after its last removal; a
    key with none is a tombstone only if every later delivery kept the same batch
    id, and is gone otherwise.
    """
    per = deltas.groupBy("key", "delivery").agg(
        F.sum(F.when(F.col("op") == ADD, F.coalesce(F.col("delta"), F.lit(0)))).alias("_add"),
        F.max((F.col("op") == REMOVE).cast("int")).alias("_rm"),
    )
    last_rm = per.where(F.col("_rm") == 1).groupBy("key").agg(F.max("delivery").alias("_last_rm"))
    after = (
        per.join(last_rm, "key", "left")
        .where(F.col("_last_rm").isNull() | (F.col("delivery") > F.col("_last_rm")))
        .groupBy("key")
        .agg(F.sum("_add").alias("_value"), F.count("_add").alias("_adds"))
    )
    dl = deltas.groupBy("delivery").agg(F.max("batch_id").alias("batch_id"))
    # Two scalars: the final delivery's batch id, and the latest delivery with another
    # batch id (tombstones stamped before it were purged).
    last_batch = dl.agg(F.max_by("batch_id", "delivery")).first()[0]
    cut = dl.where(F.col("batch_id") != F.lit(last_batch)).agg(F.max("delivery")).first()[0]
    keys = last_rm.join(after, "key", "full")
    live = F.coalesce(F.col("_adds"), F.lit(0)) > 0
    stamped_last = F.col("_last_rm").isNotNull()
    if cut is not None:
        stamped_last = stamped_last & (F.col("_last_rm") > F.lit(cut))
    tomb = ~live & stamped_last
    return keys.where(live | tomb).select("key", F.when(live, F.col("_value")).cast("bigint").alias("value"))


def _with_delivery(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """State columns of every key beside ``_add``, the sum its delivery adds (null: none), and
    ``_removed``.  Keys meet in one aggregation, which also sums a popular key's rows early."""
    stored = [c for c in state.columns if c != "key"]
    rows = state.unionByName(
        deltas.select(
            "key",
            F.when(F.col("op") == ADD, F.coalesce(F.col("delta"), F.lit(0))).alias("_add"),
            (F.col("op") == REMOVE).alias("_removed"),
        ),
        allowMissingColumns=True,
    )
    return rows.groupBy("key").agg(
        *[F.max(c).alias(c) for c in stored],
        F.sum("_add").alias("_add"),
        F.coalesce(F.max("_removed"), F.lit(False)).alias("_removed"),
    )


def merge_once(state: DataFrame, deltas: DataFrame, batch_id: int, latest: int | None = None) -> DataFrame:
    """Add one delivery ``(key, delta, op)`` to the state ``(key, value, batch_id)``.

    A key that carries ``batch_id`` already stays as it is.  ``latest`` is the highest batch id
    delivered before; a delivery below it is stale and changes nothing.
    """
    if latest is not None and batch_id < latest:
        return state
    adds = F.col("_add").isNotNull() & ~F.col("batch_id").eqNullSafe(F.lit(batch_id))
    return _with_delivery(state, deltas).where(F.col("value").isNotNull() | F.col("_add").isNotNull()).select(
        "key",
        F.when(adds, F.coalesce("value", F.lit(0)) + F.col("_add")).otherwise(F.col("value")).cast("bigint").alias("value"),
        F.when(adds, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
    )


def merge_restate(state: DataFrame, deltas: DataFrame, batch_id: int, latest: int | None = None) -> DataFrame:
    """Add one delivery to the state ``(key, value, prev, batch_id)``, in place of earlier attempts.

    Keys that an earlier attempt of ``batch_id`` touched start again from ``prev``, and go if they
    had no value before it and the retry lacks them.  ``latest`` is as in :func:`merge_once`.
    """
    if latest is not None and batch_id < latest:
        return state
    retried = F.col("batch_id").eqNullSafe(F.lit(batch_id))
    before = F.when(retried, F.col("prev")).otherwise(F.col("value"))
    touched = retried | F.col("_add").isNotNull()
    value = F.when(F.col("_add").isNotNull(), F.coalesce(before, F.lit(0)) + F.col("_add")).otherwise(before)
    return _with_delivery(state, deltas).select(
        "key",
        value.cast("bigint").alias("value"),
        F.when(touched, before).otherwise(F.col("prev")).cast("bigint").alias("prev"),
        F.when(touched, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
    ).where(F.col("value").isNotNull())


def merge_removals(state: DataFrame, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Apply the adds and then the removals of one delivery to ``(key, value, batch_id)``.

    A removed key stays as a tombstone, a null value with the batch id of its removal, until a
    delivery of another batch comes.  Keys with a value have no batch id here.
    """
    value = F.when(~F.col("_removed"), F.coalesce(F.coalesce("value", F.lit(0)) + F.col("_add"), F.col("value")))
    tombstone = F.col("_removed") | F.col("batch_id").eqNullSafe(F.lit(batch_id))
    return _with_delivery(state, deltas).select(
        "key",
        value.cast("bigint").alias("value"),
        F.when(value.isNull() & tombstone, F.lit(batch_id)).cast("bigint").alias("batch_id"),
    ).where(F.col("value").isNotNull() | F.col("batch_id").isNotNull())

"""Versions and net changes of keyed documents, from an ordered change log.

A version is a stretch of changes in which a document exists with the same content.  The
log is not replayed document by document.  Two running maxima over the changes of each id
give what a change finds: whether the document exists, and the last value assigned to each
of its fields.  They are bucketed, so the changes of a popular id are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.parse import normalize_hex_id
from streamtally.operators.ordering import running, running_values
from streamtally.operators.tables import INTERESTS_TYPE, apply_changes, documents

STORED = "stored"
FIELDS = ["name", "school", "present", "game", "ball"]


def _events(table: DataFrame, changes: DataFrame, seq_col: str) -> DataFrame:
    """Stored documents and valid changes in one log; a stored document comes first."""
    content = ["name", "school", F.col("interests").cast(INTERESTS_TYPE).alias("interests")]
    no_fields = F.array().cast("array<string>")
    stored = table.select(F.lower("id").alias("id"), F.lit(None).cast("bigint").alias("seq"), F.lit(STORED).alias("action"),
                          *content, no_fields.alias("fields"))
    asked = changes.select(normalize_hex_id("id").alias("id"), F.col(seq_col).alias("seq"), "action", *content,
                           F.coalesce("set_fields", no_fields).alias("fields"))
    return stored.unionByName(asked.where(F.col("id").isNotNull())).withColumn("step", F.coalesce("seq", F.lit(-(1 << 62))))


def _assigned(whole: Column) -> dict[str, Column]:
    """For each field, ``(step, value)`` where a change assigns it, else null.

    A nested field named beside the whole struct is set after it, which makes the struct present.
    """
    def named(*fields: str) -> Column:
        return F.arrays_overlap("fields", F.array(*map(F.lit, fields)))

    nested = named("interests.game", "interests.ball")
    present = (~whole & nested) | F.col("interests").isNotNull()
    assigns = {
        "name": (named("name"), F.col("name")),
        "school": (named("school"), F.col("school")),
        "present": (named("interests") | nested, F.when(present, F.lit("1"))),
        "game": (named("interests", "interests.game"), F.col("interests.game")),
        "ball": (named("interests", "interests.ball"), F.col("interests.ball")),
    }
    return {field: F.when(whole | F.coalesce(on, F.lit(False)), F.struct("step", value.alias("v"))) for field, (on, value) in assigns.items()}


def versions(table: DataFrame, changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """``(id, from_seq, to_seq, name, school, interests)``: every version of every document.

    ``changes`` apply to ``table`` by the rules of
    :func:`~streamtally.operators.tables.apply_changes`.  ``from_seq`` is the change that began a
    version, null for one that ``table`` holds; ``to_seq`` is the change that altered or deleted it,
    null while it holds.  A change that leaves all fields as they were begins no version.
    """
    events = _events(table, changes, seq_col)
    found = running(events, ["step"], F.when(F.col("action") != "patch", F.struct("step", "action")), "max", "_whole", ["id"], inclusive=False)
    exists = F.coalesce(F.col("_whole.action") != "delete", F.lit(False))
    applied = found.withColumn("existed", exists).drop("_whole").where(
        F.when(F.col("action").isin("patch", "delete"), F.col("existed"))
        .when(F.col("action") == "insert", ~F.col("existed"))
        .otherwise(F.col("action").isin(STORED, "upsert")))
    assigned = _assigned(F.col("action").isin(STORED, "insert", "upsert"))
    known = running_values(
        applied.withColumns({f"new_{f}": value for f, value in assigned.items()}), ["step"],
        {f"old_{f}": F.col(f"new_{f}") for f in FIELDS}, "max", ["id"], inclusive=False)

    def content(after: bool) -> Column:
        now = {f: F.coalesce(f"new_{f}", f"old_{f}")["v"] if after else F.col(f"old_{f}.v") for f in FIELDS}
        interests = F.when(now["present"].isNotNull(), F.struct(now["game"].alias("game"), now["ball"].alias("ball")))
        return F.struct(now["name"].alias("name"), now["school"].alias("school"), interests.alias("interests"))

    remains = F.col("action") != "delete"
    states = known.select("id", "seq", "step", "existed", remains.alias("exists"), content(True).alias("doc"), content(False).alias("_old"))
    turns = states.where(~F.col("existed") | ~F.col("exists") | ~F.col("doc").eqNullSafe(F.col("_old")))
    # The nearest later turn of the same id ends a version.
    ended = running(turns.withColumn("_back", -F.col("step")), ["_back"], -F.col("seq"), "max", "_next", ["id"], inclusive=False)
    return ended.where("exists").select(
        "id", F.col("seq").alias("from_seq"), (-F.col("_next")).alias("to_seq"), "doc.name", "doc.school",
        F.col("doc.interests").cast(INTERESTS_TYPE).alias("interests"))


def net_changes(table: DataFrame, changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """At most one change for each document, with the same overall effect as ``changes``.

    Returns ``(id, action, name, school, interests, set_fields)``.  ``action`` is ``insert`` for a
    document that only exists afterwards, ``delete`` for one that only existed before and ``patch`` for
    one that differs; a patch names its fields in ``set_fields`` and leaves the others null.  The rows
    can be applied in any order, and more than once.
    """
    named = changes.select(normalize_hex_id("id").alias("id")).where(F.col("id").isNotNull()).distinct()
    before = documents(table).withColumn("id", F.lower("id")).join(named, "id", "left_semi")
    after = apply_changes(before, changes, seq_col)
    whole = lambda df, name: df.select("id", F.struct("name", "school", F.col("interests").cast(INTERESTS_TYPE).alias("interests")).alias(name))
    both = whole(before, "old").join(whole(after, "new"), "id", "full")
    fields = ["name", "school", "interests"]
    patched = F.col("old").isNotNull() & F.col("new").isNotNull()
    differs = {f: ~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")) for f in fields}
    named_fields = F.array_compact(F.array(*[F.when(differs[f], F.lit(f)) for f in fields]))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id",
        F.when(patched, "patch").when(F.col("old").isNull(), "insert").otherwise("delete").alias("action"),
        *[F.when(~patched | differs[f], F.col(f"new.{f}")).alias(f) for f in fields],
        F.when(patched, named_fields).alias("set_fields"))

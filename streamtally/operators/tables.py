"""Keyed collections of nested documents: find, page, count and bulk changes.

A collection is a DataFrame ``(id string, name string, school string,
interests struct<game string, ball string>)``.  Changes arrive as tables of requests
and are applied with joins and aggregates, never one document at a time; results are
new DataFrames that callers write to a new path.

Ids are 24 hex digits.  A request id matches a document id ignoring case; a malformed
id matches nothing and raises no error.

Ordered change logs are resolved per id without a sequential fold: each change is
turned into assignments of the document's leaf fields (``name``, ``school``, whether
``interests`` is present, ``interests.game``, ``interests.ball``), and the final value
of each leaf is its last assignment after the last whole-document event.  All of that
is ``groupBy(id)`` aggregation of the change log with map-side combine, so a popular id does
not put its raw changes into one task.  Stored documents are only joined with the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.parse import normalize_hex_id
from streamtally.operators.ordering import running

DOC_COLUMNS = ["id", "name", "school", "interests"]
INTERESTS_TYPE = "struct<game:string,ball:string>"

# Leaf fields of a document.
LEAVES = ["name", "school", "interests", "interests.game", "interests.ball"]


def documents(df: DataFrame) -> DataFrame:
    return df.select(*DOC_COLUMNS)


def find(table: DataFrame, *predicates: Column) -> DataFrame:
    """Documents matching any of the predicates (a null comparison matches nothing)."""
    if not predicates:
        return table
    cond = predicates[0]
    for p in predicates[1:]:
        cond = cond | p
    return table.where(F.coalesce(cond, F.lit(False)))


def find_by_ids(table: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Documents whose id is among ``ids`` (ignoring hex case); each match once."""
    wanted = ids.select(normalize_hex_id(id_col).alias("_nid")).where(F.col("_nid").isNotNull())
    return table.join(wanted, F.lower(table["id"]) == wanted["_nid"], "left_semi")


def count(table: DataFrame) -> DataFrame:
    """One row: the number of documents, as a 64-bit integer."""
    return table.agg(F.count(F.lit(1)).alias("count"))


def page(table: DataFrame, predicate: Column | None, page_no: int, size: int, order: str = "id") -> DataFrame:
    """Page ``page_no`` (from 1) of ``size`` matching documents in ``order`` order.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its best
    ``page_no * size`` rows.
    """
    if page_no < 1 or size < 1:
        raise ValueError("page numbers and sizes start at 1")
    rows = table if predicate is None else table.where(F.coalesce(predicate, F.lit(False)))
    return rows.orderBy(order).offset((page_no - 1) * size).limit(size)


def _valid_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("nid", normalize_hex_id("id")).where(F.col("nid").isNotNull())


def _doc_struct(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}name").alias("name"),
        F.col(f"{prefix}school").alias("school"),
        F.col(f"{prefix}interests").cast(INTERESTS_TYPE).alias("interests"),
    )


def insert(table: DataFrame, inserts: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """Append new documents; an id already in the collection (ignoring case), or
    inserted earlier in the same batch, is rejected.  Stored ids are lower-case."""
    cand = _valid_changes(inserts)
    first = cand.groupBy("nid").agg(F.min_by(_doc_struct(), F.col(seq_col)).alias("doc"))
    existing = table.select(F.lower("id").alias("nid"))
    fresh = first.join(existing, "nid", "left_anti")
    added = fresh.select(F.col("nid").alias("id"), "doc.name", "doc.school", "doc.interests")
    return documents(table).unionByName(added)


def upsert(table: DataFrame, changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """Replace whole documents by id, or insert them; the latest change per id wins."""
    latest = _valid_changes(changes).groupBy("nid").agg(F.max_by(_doc_struct(), F.col(seq_col)).alias("doc"))
    kept = table.join(latest, F.lower(table["id"]) == latest["nid"], "left_anti")
    new = latest.select(F.col("nid").alias("id"), "doc.name", "doc.school", "doc.interests")
    return documents(kept).unionByName(new)


def delete(table: DataFrame, deletes: DataFrame, seq_col: str = "change_seq") -> tuple[DataFrame, DataFrame]:
    """Remove documents by id.

    Returns the remaining documents and a per-request report
    ``(change_seq, id, deleted)``: 1 for the first request that removed an existing
    document, 0 for any other request.  Summing ``deleted`` gives the total.
    """
    req = deletes.withColumn("nid", normalize_hex_id("id"))
    existing = table.select(F.lower("id").alias("nid"), F.lit(True).alias("_found"))
    first = req.where(F.col("nid").isNotNull()).groupBy("nid").agg(F.min(seq_col).alias("_first"))
    report = (
        req.join(first, "nid", "left")
        .join(existing, "nid", "left")
        .select(
            seq_col, "id",
            F.when(F.col("_found") & (F.col(seq_col) == F.col("_first")), 1).otherwise(0).cast("bigint").alias("deleted"),
        )
    )
    remaining = table.join(first, F.lower(table["id"]) == first["nid"], "left_anti")
    return documents(remaining), report


def _leaf_assignments(patches: DataFrame, seq_col: str) -> DataFrame:
    """One row per (patch, leaf) it assigns: ``(nid, seq, leaf, v, step)``.

    Values are strings; the ``interests`` leaf holds ``"1"`` when the struct is present
    and null when it is not.  Naming ``interests`` assigns all three interest leaves;
    naming one nested field also makes the struct present.  ``step`` orders the
    assignments of all patches: a nested field named in the same patch as the whole
    struct is applied after it.
    """
    fields = F.coalesce(F.col("set_fields"), F.array().cast("array<string>"))
    per_field = patches.select("nid", F.col(seq_col).alias("seq"), "name", "school", "interests",
                               F.explode(F.array_distinct(fields)).alias("field"))
    whole = F.col("field") == "interests"
    leaf_rows = F.array(*[
        F.struct(F.lit(leaf).alias("leaf"), value.alias("v"), F.array_contains(F.lit(fields_of), F.col("field")).alias("on"))
        for leaf, value, fields_of in [
            ("name", F.col("name"), ["name"]),
            ("school", F.col("school"), ["school"]),
            ("interests", F.when(~whole | F.col("interests").isNotNull(), F.lit("1")),
             ["interests", "interests.game", "interests.ball"]),
            ("interests.game", F.col("interests.game"), ["interests", "interests.game"]),
            ("interests.ball", F.col("interests.ball"), ["interests", "interests.ball"]),
        ]
    ])
    nested = F.col("field").startswith("interests.").cast("bigint")
    return (
        per_field.select("nid", "seq", (F.col("seq") * 2 + nested).alias("step"), F.inline(leaf_rows))
        .where("on")
        .drop("on")
    )


def _doc_leaves(docs: DataFrame) -> DataFrame:
    """A collection as leaf rows ``(nid, leaf, v)``."""
    return docs.select(F.lower("id").alias("nid"), F.inline(F.array(
        F.struct(F.lit("name").alias("leaf"), F.col("name").alias("v")),
        F.struct(F.lit("school").alias("leaf"), F.col("school").alias("v")),
        F.struct(F.lit("interests").alias("leaf"), F.when(F.col("interests").isNotNull(), F.lit("1")).alias("v")),
        F.struct(F.lit("interests.game").alias("leaf"), F.col("interests.game").alias("v")),
        F.struct(F.lit("interests.ball").alias("leaf"), F.col("interests.ball").alias("v")),
    )))


def _edit(docs: DataFrame, assigned: DataFrame) -> DataFrame:
    """Set the leaves of ``docs`` to their last assigned values.

    ``docs`` has a column ``since``: only assignments after it count, and all do where it
    is null.  Only the assignments are grouped.  Documents meet them in one join and
    otherwise pass through as they are, under their stored ids.
    """
    edits = assigned.groupBy("nid").agg(*[
        F.max_by(F.struct("seq", "v"), F.when(F.col("leaf") == leaf, F.col("step"))).alias(f"_{leaf.replace('.', '_')}")
        for leaf in LEAVES
    ])

    def value(leaf: str, stored: Column) -> Column:
        edit = F.col(f"_{leaf}")
        return F.when(edit.isNotNull() & (F.col("since").isNull() | (edit["seq"] > F.col("since"))), edit["v"]).otherwise(stored)

    present = value("interests", F.when(F.col("interests").isNotNull(), F.lit("1"))).isNotNull()
    interests = F.struct(value("interests_game", F.col("interests.game")).alias("game"),
                         value("interests_ball", F.col("interests.ball")).alias("ball"))
    return docs.join(edits, F.lower(docs["id"]) == edits["nid"], "left").select(
        "id",
        value("name", F.col("name")).alias("name"),
        value("school", F.col("school")).alias("school"),
        F.when(present, interests).cast(INTERESTS_TYPE).alias("interests"),
    )


def patch(table: DataFrame, patches: DataFrame, seq_col: str = "change_seq") -> tuple[DataFrame, DataFrame]:
    """Set only the named fields of existing documents, in ``seq_col`` order.

    Returns the patched collection and a per-patch report
    ``(change_seq, id, matched, modified)``.  A patch never inserts; a malformed or
    unknown id matches nothing.  ``interests.game`` and ``interests.ball`` set one
    nested field, creating the struct with a null sibling if it was null.
    """
    req = patches.withColumn("nid", normalize_hex_id("id"))
    named = req.where(F.col("nid").isNotNull())
    asked = table.join(named, F.lower(table["id"]) == named["nid"], "left_semi")
    existing = asked.select(F.lower("id").alias("nid"), F.lit(True).alias("_found")).distinct()
    assigned = _leaf_assignments(named, seq_col)

    base = _doc_leaves(asked)
    # Previous value of each assigned leaf: the last earlier assignment, else the
    # document's own value.  "Last earlier" is the running maximum of (step, value)
    # over strictly earlier steps, bucketed so a popular id is spread over tasks.
    touched = assigned.select("nid", "leaf").distinct()
    history = assigned.join(existing, "nid", "left_semi").select("nid", "leaf", "v", "seq", "step").unionByName(
        base.join(touched, ["nid", "leaf"], "left_semi").select(
            "nid", "leaf", "v", F.lit(None).cast("bigint").alias("seq"), F.lit(-1).cast("bigint").alias("step")))
    prior = running(history, ["step"], F.struct("step", "v"), "max", "_prev", partition_cols=["nid", "leaf"],
                    inclusive=False)
    changed = (
        prior.where(F.col("seq").isNotNull())
        .groupBy(F.col("nid").alias("_cnid"), F.col("seq").alias("_cseq"))
        .agg(F.max((~F.col("v").eqNullSafe(F.col("_prev.v"))).cast("int")).alias("_mod"))
    )
    report = (
        req.join(existing, "nid", "left")
        .join(changed, (F.col("nid") == F.col("_cnid")) & (F.col(seq_col) == F.col("_cseq")), "left")
        .select(
            seq_col, "id",
            F.coalesce(F.col("_found"), F.lit(False)).alias("matched"),
            F.coalesce(F.col("_mod") == 1, F.lit(False)).alias("modified"),
        )
    )

    return _edit(table.withColumn("since", F.lit(None).cast("bigint")), assigned), report


def apply_changes(table: DataFrame, changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """Apply an ordered log of ``insert``, ``upsert``, ``patch`` and ``delete`` requests.

    Per id, the last ``upsert`` or ``delete`` (call it N) fixes the document, unless N
    is a delete followed by an insert, which re-creates it from the first such insert.
    With no N, a document that already exists ignores inserts, and a missing one is
    created by its first insert.  Patches after that base event then set their
    fields, but only while the document exists.  Invalid ids change nothing.
    """
    ch = _valid_changes(changes).withColumn("seq", F.col(seq_col))
    last_whole = (
        ch.where(F.col("action").isin("upsert", "delete"))
        .groupBy("nid")
        .agg(F.max_by(F.struct("seq", "action", _doc_struct().alias("doc")), F.col("seq")).alias("n"))
    )
    first_insert = (
        ch.where(F.col("action") == "insert")
        .join(last_whole, "nid", "left")
        .where(F.col("n").isNull() | (F.col("seq") > F.col("n.seq")))
        .groupBy("nid")
        .agg(F.min_by(F.struct("seq", _doc_struct().alias("doc")), F.col("seq")).alias("i"))
    )
    kept = table.join(last_whole, F.lower(table["id"]) == last_whole["nid"], "left_anti")
    existing = table.select(F.lower("id").alias("_stored"))
    deleted = F.col("n.action") == "delete"
    created = (
        last_whole.join(first_insert, "nid", "full")
        .where(F.col("n").isNull() | ~deleted | F.col("i").isNotNull())
        .join(existing, (F.col("nid") == F.col("_stored")) & F.col("n").isNull(), "left_anti")
        .select("nid", F.when(F.col("n").isNull() | deleted, F.struct("i.seq", "i.doc"))
                .otherwise(F.struct("n.seq", "n.doc")).alias("base"))
    )
    base = documents(kept).withColumn("since", F.lit(None).cast("bigint")).unionByName(created.select(
        F.col("nid").alias("id"), "base.doc.name", "base.doc.school", "base.doc.interests", F.col("base.seq").alias("since")))
    return _edit(base, _leaf_assignments(ch.where(F.col("action") == "patch"), "seq"))

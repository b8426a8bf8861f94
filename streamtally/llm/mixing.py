"""Mixing of sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order.  A document's virtual finish time is the
number of words that its source has sent by its end, divided by the source's target.  Sorted by that
time, the documents of all sources interleave so that every stretch of the mix holds the sources in
their target shares.  The targets add up to the total budget, so the budget is used up at virtual
time 1: documents that start later are left out, and the one that each source is sending then is cut
there.  A source whose target passes its own size sends all its documents again, in the same order.

All steps are DataFrame operations.  Word totals before a document come from a range-partitioned
running sum, which splits a source of any size over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table
from streamtally.operators.ordering import ordered_rank, running

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
PASSES = 3


def n_words(text: Column) -> Column:
    """Number of words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, passes: int = PASSES) -> DataFrame:
    """Add ``target double`` to rows of ``source_size long, weight double``, one for each source.

    The targets share the sum of all sizes by weight.  None passes ``passes`` times its source's own
    size; what is over goes to the other sources by weight, until none is above.
    """
    most = F.col("source_size") * F.lit(passes)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    capped, level = 0, None
    while True:
        above = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= most
        now = sources.agg(F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if now[2] is None or (level is not None and now[0] == capped):
            break
        capped, level = now[0], (total - (now[1] or 0)) / now[2]
    share = most if level is None else F.least(F.col("weight") * F.lit(level), most)
    return sources.withColumn("target", share.cast("double"))


def mix_sources(sizes: DataFrame, weights: DataFrame, passes: int = PASSES, seed: int = 0) -> DataFrame:
    """Which part of every document a mix of the sources takes, and when.

    ``sizes`` has the columns ``doc_id, source string, size long`` and ``weights`` one row ``source
    string, weight double`` above 0 for each source; a null source is a source like others.  The mix
    is as large as all documents together.  Adds ``source_size long``, ``target double``,
    ``taken long`` (words taken in all passes) and ``finish double``, the virtual finish time of the
    document's first pass, and returns the rows sorted by it.

    Documents without words take no part: ``taken`` is 0.  Documents are shuffled by a hash of
    ``doc_id`` and ``seed``, so a repeated run gives the same mix; repeated rows are documents of
    their own.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    matched = per_source.join(weights.select(F.col("source").alias("_name"), "weight"), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    sources = source_targets(land(matched, "sources"), passes)
    queued = running(
        sizes.withColumn("_turn", F.xxhash64("doc_id", F.lit(seed))), ["_turn", "doc_id", "size"], F.col("size"), "sum", "_end", ["source"]
    )
    name = F.col("source").eqNullSafe(F.col("_name"))
    placed = queued.join(sources.withColumnRenamed("source", "_name"), name)
    start = F.col("_end") - F.col("size")
    left = [F.floor("target") - F.col("source_size") * F.lit(turn) - start for turn in range(passes)]
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), words)) for words in left), F.lit(0))
    finish = F.when(F.col("target") > 0, F.col("_end") / F.col("target"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish")
    ).orderBy("finish", "doc_id")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, with sources weighed 5, 2, 1 and so on.

    Columns: doc_id, size (words), source_size, target (the source's words in the mix), taken,
    source, finish (virtual finish time, the order of the mix).
    """
    docs = read_table(spark, base_dir, "documents")
    sizes = land(docs.select("doc_id", F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size")), "document-sizes")
    names = sizes.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    ranked = ordered_rank(names, ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("rank") - 1) % len(WEIGHTS) + 1).cast("int"))
    mixed = mix_sources(sizes, ranked.select("source", weight.cast("double").alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")

"""Benchmark passages in training documents, found by winnowing and confirmed word by word.

Every text is a sequence of lower-cased words.  All grams of ``GRAM`` words are hashed, and of
each ``WINDOW - GRAM + 1`` consecutive hashes the smallest is kept.  Two texts that share any
``WINDOW`` consecutive words therefore share a kept hash.  Documents that share one with a
benchmark item are examined further: all their windows are compared with the items'.

Only built-in column functions are used.  The join on kept hashes moves no text; the planner
broadcasts the benchmark's side while it is small and shuffles hashes otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table, row_key, unused

WINDOW = 10
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text: str) -> Column:
    """Words of ASCII letters and digits and of all other characters; A-Z lower-cased."""
    pieces = F.split(F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.array_remove(pieces, "")


def gram_hashes(words: str, size: int) -> Column:
    """Hashes of every ``size`` consecutive elements of an array column, in order."""
    starts = f"if(size({words}) >= {size}, sequence(0, size({words}) - {size}), array())"
    gram = ", ".join(f"{words}[i + {n}]" for n in range(size))
    return F.expr(f"transform({starts}, i -> xxhash64({gram}))")


def _winnowed(grams: str, span: int) -> Column:
    """The smallest of each ``span`` consecutive values of an array column, without repeats."""
    starts = f"if(size({grams}) >= {span}, sequence(0, size({grams}) - {span}), array())"
    least = ", ".join(f"{grams}[i + {n}]" for n in range(span))
    return F.expr(f"array_distinct(transform({starts}, i -> least({least})))")


def _fingerprints(texts: DataFrame, *keep: str) -> DataFrame:
    """One row for each kept hash of each text."""
    grams = texts.select(*keep, gram_hashes("words", GRAM).alias("grams"))
    return grams.select(*keep, F.explode(_winnowed("grams", WINDOW - GRAM + 1)).alias("hash"))


def _windows(texts: DataFrame, size: int, *keep: str) -> DataFrame:
    """One row for each window of ``size`` words of each text, with its place."""
    return texts.select(*keep, F.posexplode(gram_hashes("words", size)).alias("place", "hash")).withColumn("size", F.lit(size))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    A window is ``WINDOW`` consecutive words of an item; an item with fewer words is one window.
    Returns the columns of ``docs`` and ``n_words long``, ``n_hit long`` (words inside any
    occurrence of a window) and ``items array<string>`` (ids of the items with occurring windows,
    sorted; items without an id count as hits but are not listed).  New names that ``docs`` has
    already get underscores.  Null and empty texts have no words and no hits; an empty benchmark
    hits nothing; repeated documents and items change nothing.
    """
    key, n_words, n_hit, items = unused(docs, "key", "n_words", "n_hit", "items")
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    texts = keyed.select(F.col(key).alias("key"), lower_words(text_col).alias("words"))
    item_words = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), lower_words(item_text).alias("words"))

    short = [r[0] for r in item_words.selectExpr("size(words) n").where(f"n between 1 and {WINDOW - 1}").distinct().collect()]  # nine at most
    known = _windows(item_words.where(f"size(words) >= {WINDOW}"), WINDOW, "item")
    for size in short:
        known = known.union(_windows(item_words.where(f"size(words) = {size}"), size, "item"))
    # one row for each window, whatever the number of its items, so that no occurrence is joined twice
    known = land(known.groupBy("hash", "size").agg(F.collect_set("item").alias("items")), "windows")
    marks = land(_fingerprints(item_words, "item").select("hash").distinct(), "fingerprints")

    suspects = _fingerprints(texts, "key").join(marks, "hash").select("key")
    for size in short:
        whole = known.where(f"size = {size}").select("hash")
        suspects = suspects.union(_windows(texts, size, "key").join(whole, "hash").select("key"))
    suspects = land(suspects.distinct(), "suspects")

    examined = keyed.select(F.col(key).alias("key"), F.col(f"`{text_col}`").alias("text")).join(suspects, "key", "left_semi")
    examined = examined.select("key", lower_words("text").alias("words"))
    windows = _windows(examined, WINDOW, "key")
    for size in short:
        windows = windows.union(_windows(examined, size, "key"))
    found = windows.join(known.select("hash", "size"), ["hash", "size"])
    # a document names the items of each window once, however often it has the window
    named = found.select("key", "hash", "size").distinct().join(known, ["hash", "size"]).select("key", F.explode("items").alias("item"))
    named = named.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = (
        found.groupBy("key")
        .agg(F.collect_set(F.struct("place", "size")).alias("spans"))
        .join(named, "key", "left")
        .select(
            F.col("key").alias(key),
            F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.place, s.place + s.size - 1)))))").cast("long").alias(n_hit),
            F.col("items").alias(items),
        )
    )
    counted = keyed.withColumn(n_words, F.size(lower_words(text_col)).cast("long"))
    return counted.join(hits, key, "left").select(
        *(F.col(f"`{c}`") for c in docs.columns),
        n_words,
        F.coalesce(n_hit, F.lit(0).cast("long")).alias(n_hit),
        F.coalesce(items, F.expr("cast(array() as array<string>)")).alias(items),
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document.

    One row per row of ``documents``: doc_id, n_words, n_hit, n_items, items_sha256 (of the item
    ids, sorted as strings and joined by commas) and contaminated.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

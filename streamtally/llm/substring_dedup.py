"""Removal of word passages that also occur elsewhere in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Equal windows meet
in one bucket, where they are counted; the windows that start more than once are merged
into maximal intervals of words, and those words are cut from their documents.

How it scales:

* The bucket of a window is chosen by the smallest hash among the short word sequences
  inside it.  Neighbouring windows mostly share that minimum, so they travel as one run
  of about fifteen hashes with one document key and one position.
* Runs that occur more than once within a task's input are counted there: the copies are
  known to repeat at once, and only one of them goes on to the bucket.  A passage that a
  third of all documents hold therefore costs a bucket one run for each few thousand
  documents.
* A bucket holds windows of one hash range; their number follows
  ``spark.sql.shuffle.partitions``.

Windows are compared by 64-bit hashes: among n windows, one is mistaken for a repeated
one with probability n / 2**64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.llm.frames import read_table, row_key, shuffle_width, unused
from streamtally.llm.words import mix, window_hashes, word_slices

WINDOW = 35
_SEED_WORDS = 8  # length of the short sequences whose smallest hash picks the bucket
_REPEATED, _KNOWN, _LENGTH = 128, 64, 63
_RUN_WINDOWS = 28
_BUCKETS_PER_PARTITION = 2

_WORD = re.compile(rb"[^ \t-\r]+")
_RUNS_SCHEMA = "bucket int, keys binary, firsts binary, codes binary, hashes binary"
_SPANS_SCHEMA = "key long, first int, last int"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    width, out = 1, values
    while 2 * width <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[i] ... starts[i] + lengths[i] - 1 of every i, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(total) + shift


def _runs(words, keys: np.ndarray, window: int, buckets: int) -> Iterator[dict]:
    """The runs of windows of one slice of texts, gathered by bucket."""
    first, hashes = window_hashes(words, window)
    if not len(first):
        return
    seed = min(_SEED_WORDS, window)
    seed_first, seeds = window_hashes(words, seed)
    least = _sliding_min(seeds, window - seed + 1)[np.searchsorted(seed_first, first)]

    rows = words.rows()[first]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(first)))
    if sizes.max() > _RUN_WINDOWS:  # repetitive text: cut long runs
        pieces = -(-sizes // _RUN_WINDOWS)
        part = _expand(np.zeros(len(heads), dtype=np.int64), pieces)
        rest = np.repeat(sizes, pieces) - part * _RUN_WINDOWS
        heads, sizes = np.repeat(heads, pieces) + part * _RUN_WINDOWS, np.minimum(rest, _RUN_WINDOWS)

    # A run's first and last window cover all its words, so they and its length identify it.
    identity = mix(hashes[heads] + mix(hashes[heads + sizes - 1])) + sizes.astype(np.uint64)
    _, where, inverse, copies = np.unique(identity, return_index=True, return_inverse=True, return_counts=True)
    repeated = copies[inverse] > 1
    known = repeated.copy()
    known[where] = False
    codes = (sizes | np.where(known, _KNOWN, np.where(repeated, _REPEATED, 0))).astype(np.uint8)

    bucket = (mix(least[heads]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    run_keys = keys[rows[heads]]
    firsts = (first[heads] - words.bounds[rows[heads]]).astype(np.uint32)
    for group in np.split(order, cuts[1:]):
        asked = group[~known[group]]
        yield {
            "bucket": int(bucket[group[0]]),
            "keys": run_keys[group].tobytes(),
            "firsts": firsts[group].tobytes(),
            "codes": codes[group].tobytes(),
            "hashes": hashes[_expand(heads[asked], sizes[asked])].tobytes(),
        }


def _repeated_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words covered by repeated windows, from all runs of one bucket."""
    parts: dict[str, list[bytes]] = {"keys": [], "firsts": [], "codes": [], "hashes": []}
    for batch in batches:
        for name, pieces in parts.items():
            pieces.extend(batch.column(name).to_pylist())
    kinds = {"keys": np.int64, "firsts": np.uint32, "codes": np.uint8, "hashes": np.uint64}
    keys, firsts, codes, hashes = (np.frombuffer(b"".join(parts.pop(n)), dtype=k) for n, k in kinds.items())
    sizes, known = (codes & _LENGTH).astype(np.int64), codes & _KNOWN > 0

    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    asked = np.flatnonzero(~known)
    of_run = np.repeat(asked, sizes[asked])
    counted_here = hashes[codes[of_run] & _REPEATED > 0]
    several = np.unique(np.concatenate((twice, counted_here)))
    del ordered, twice, counted_here
    at = np.minimum(np.searchsorted(several, hashes), max(len(several) - 1, 0))
    hit = np.flatnonzero(several[at] == hashes) if len(several) else np.empty(0, dtype=np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes[asked])))[:-1]
    offset = hit - np.repeat(begins, sizes[asked])[hit]
    run = of_run[hit]

    # consecutive repeated windows of one run form one span
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads, len(hit))[1:] - 1
    start = firsts[run[heads]].astype(np.int64) + offset[heads]
    end = firsts[run[tails]].astype(np.int64) + offset[tails] + window
    own = np.flatnonzero(known)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((keys[run[heads]], keys[own]))),
            pa.array(np.concatenate((start, firsts[own])).astype(np.int32)),
            pa.array(np.concatenate((end, firsts[own] + sizes[own] + window - 1)).astype(np.int32)),
        ],
        names=["key", "first", "last"],
    )


def repeated_spans(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """Word intervals ``[first, last)`` of each row's text that repeated windows cover.

    Returns ``key long, first int, last int``; intervals of one key may touch or overlap.
    Texts shorter than ``window`` words, empty texts and nulls have none.
    """
    buckets = _BUCKETS_PER_PARTITION * shuffle_width(docs.sparkSession)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("bucket", pa.int32()), ("keys", pa.binary()), ("firsts", pa.binary()), ("codes", pa.binary()), ("hashes", pa.binary())]
        )
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_slices(batch.column(1)):
                rows = list(_runs(words, keys[words.first_row : words.first_row + words.n_rows], window, buckets))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _repeated_spans(batches, window)

    return (
        docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
        .mapInArrow(runs, _RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(spans, _SPANS_SCHEMA)
    )


def merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal intervals that cover the same positions, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(intervals):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def cut_repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Cut every passage of ``window`` or more words that also starts anywhere else.

    Returns the columns of ``docs`` and ``n_words long``, ``n_removed long``,
    ``removed array<struct<first int, last int>>`` (maximal word intervals, in order) and
    ``kept_text string`` (what is left, with its white space).  If ``docs`` has one of these names
    already, the new column's name gets underscores.

    Words are runs of characters other than space, tab, line and page breaks.  Windows are
    judged on the texts as given, so all copies of a passage go.  Null texts have no words
    and give an empty ``kept_text``; repeated rows are copies of each other; rows with
    equal id and text get equal results.
    """
    key, spans = unused(docs, "key", "spans")
    added = unused(docs, "n_words", "n_removed", "removed", "kept_text")
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    found = (
        repeated_spans(keyed, key, text_col, window)
        .groupBy(F.col("key").alias(key))
        .agg(F.collect_list(F.struct("first", "last")).alias(spans))
    )
    joined = keyed.join(found, key, "left").drop(key)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, intervals, texts = [], [], [], []
            at = batch.schema.get_field_index(text_col)
            for text, found in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                data = (text.as_py() or "").encode()
                merged = merge_intervals([(s["first"], s["last"]) for s in found.as_py() or ()])
                words = [m.span() for m in _WORD.finditer(data)] if merged else data.split()
                kept, done = [], 0
                for first, last in merged:
                    kept.append(data[done : words[first][0]])
                    done = words[last - 1][1]
                kept.append(data[done:])
                counts.append(len(words))
                removed.append(sum(last - first for first, last in merged))
                intervals.append([{"first": a, "last": b} for a, b in merged])
                texts.append(b"".join(kept).decode())
            span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(intervals, pa.list_(span)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new, names=[*columns, *added])

    new_fields = StructType.fromDDL(f"{added[0]} long, {added[1]} long, {added[2]} array<struct<first int, last int>>, {added[3]} string")
    schema = StructType([*docs.schema.fields, *new_fields.fields])
    return joined.mapInArrow(cut, schema)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 or more repeated words are cut.

    One row per row of ``documents``: doc_id, n_words, n_removed, and the SHA-256 of the
    kept words joined by single spaces.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]+", " "))
    return cut_repeated_passages(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed"
    )

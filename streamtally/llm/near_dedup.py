"""Near-duplicate documents by bottom-k sketches, confirmed on full shingle sets.

A document's set holds its distinct shingles of ``SHINGLE`` words.  One hash function
orders the shingles; the ``SKETCH`` smallest hashes are the document's sketch.

1. Documents with equal sets form one class; only classes are compared.
2. The ``HEADS`` smallest hashes of every class go into inverted lists.  Two sets that are
   similar enough share at least ``SHARED_HEADS`` of them (the chance to share fewer is below
   one in a million), so it suffices to meet in the lists of all but the ``SHARED_HEADS - 1``
   most frequent hashes that a class shares.  Common passages fill long lists, but are the
   ones left out.
3. Inside a list the union of two sketches estimates their similarity.  Estimates above
   a loose bound connect classes to candidate groups.
4. Inside a candidate group the full sets, made from the texts again, decide.

Steps 3 and 4 need connected groups, not all links, so each keeps a spanning forest: a
list or group of m members gives at most m - 1 links however many pairs are alike.  Longer
lists and groups are dealt into blocks, and every pair of blocks is one task's work; all
pairs are thus covered, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.components import component_labels
from streamtally.llm.frames import land, read_table, row_key, shuffle_width, unused
from streamtally.llm.words import mix, window_hashes, word_slices

SHINGLE = 5
THRESHOLD = 75  # percent
SKETCH = 64
HEADS = 16
SHARED_HEADS = 3
LOOSE_SHARE = 0.45  # five standard deviations below the threshold for a sketch of 64
LIST_BLOCK = 4096  # classes
GROUP_BLOCK = 2_000_000  # shingles

_SIGNATURE = "doc_id long, key long, n_shingles long, node long, heads array<long>, sketch binary"
_SALT = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z lower-cased.

    A text of fewer words than ``shingle`` has its whole word sequence as only element; a
    text without words, or null, has an empty set.
    """
    for words in word_slices(texts, fold_case=True):
        first, hashes = window_hashes(words, shingle)
        cuts = np.searchsorted(first, words.bounds)
        counts = words.counts
        short = np.zeros(words.n_rows, dtype=np.uint64)
        for n in range(1, shingle):
            rows = np.flatnonzero(counts == n)
            if len(rows):
                at, whole = window_hashes(words, n)
                short[rows] = whole[np.searchsorted(at, words.bounds[rows])]
        for row in range(words.n_rows):
            if 0 < counts[row] < shingle:
                yield short[row : row + 1]
            else:
                yield np.unique(hashes[cuts[row] : cuts[row + 1]])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, heads, sketches = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            digest = int(mix(found ^ _SALT).sum(dtype=np.uint64)) + len(found) * 0x9E3779B97F4A7C15
            sizes.append(len(found))
            nodes.append(digest & (1 << 64) - 1)
            heads.append(found[:HEADS].view(np.int64))
            sketches.append(found[:SKETCH].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                pa.array(heads, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "key", "n_shingles", "node", "heads", "sketch"],
        )


class _Overlaps:
    """Counts the common elements of one set with all others."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        ordered = values[order]
        heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(heads, len(ordered)))
        place = np.empty(len(values), dtype=np.int64)
        place[order] = np.repeat(np.arange(len(heads)), counts)
        self.begins, self.counts = heads, counts
        self.places = np.split(place, np.cumsum(self.sizes)[:-1])

    def __call__(self, one: int) -> np.ndarray:
        found, size = self.begins[self.places[one]], self.counts[self.places[one]]
        shift = np.repeat(found - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        return np.bincount(self.owners[np.arange(int(size.sum())) + shift], minlength=len(self.sizes))


def _spanning_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all members that chains of ``alike`` pairs connect.

    ``alike(i, others)`` tells which of ``others`` link to i.  Members of one component are
    never compared again, so a group of copies costs one comparison for each member.
    """
    label = np.arange(n)
    for one in range(n):
        others = np.flatnonzero(label != label[one])
        if not len(others):
            return
        linked = others[alike(one, others)]
        if len(linked):
            groups, at = np.unique(label[linked], return_index=True)
            for other in linked[at]:
                yield one, int(other)
            label[np.isin(label, groups)] = label[one]


def _sketch_links(sketches: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Spanning links among sets whose sketches let their similarity reach the threshold."""
    common = _Overlaps(sketches)
    whole = common.sizes < SKETCH  # such a sketch is the whole set and has no upper end
    ends = np.array([s[-1] for s in sketches], dtype=np.uint64)
    ends[whole] = np.iinfo(np.uint64).max
    table = np.full((len(sketches), SKETCH), np.iinfo(np.uint64).max, dtype=np.uint64)
    for row, sketch in zip(table, sketches, strict=True):
        row[: len(sketch)] = sketch

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        # up to the smaller of the two ends both sketches are complete
        end = np.minimum(ends[one], ends[others])
        mine = np.searchsorted(sketches[one], end, side="right")
        theirs = np.minimum((table[others] <= end[:, None]).sum(axis=1), common.sizes[others])
        both = common(one)[others]
        return both >= LOOSE_SHARE * (mine + theirs - both)

    yield from _spanning_links(len(sketches), alike)


def _set_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Spanning links among sets whose similarity reaches the threshold."""
    common = _Overlaps(sets)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        both = common(one)[others]
        return 100 * both >= THRESHOLD * (common.sizes[one] + common.sizes[others] - both)

    yield from _spanning_links(len(sets), alike)


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links of all inverted lists of one bucket."""
    table = pa.Table.from_batches(list(batches))
    lists, nodes = table["list"].to_numpy(), table["node"].to_numpy()
    sketches = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["sketch"]]
    order = np.lexsort((nodes, lists))
    cuts = np.flatnonzero(np.diff(lists[order])) + 1
    links, seen = set(), set()
    for members in np.split(order, cuts):
        if len(members) > 1 and (together := nodes[members].tobytes()) not in seen:
            seen.add(together)  # near copies meet in many lists
            for i, j in _sketch_links([sketches[m] for m in members]):
                links.add((int(nodes[members[i]]), int(nodes[members[j]])))
    yield _edges(list(links))


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links of all candidate groups of one bucket."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    groups, nodes = table["list"].to_numpy(), table["node"].to_numpy()
    order = np.lexsort((nodes, groups))
    links = []
    for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        members = members[np.unique(nodes[members], return_index=True)[1]]
        if len(members) > 1:
            sets = list(shingle_sets(table["text"].take(pa.array(members)).combine_chunks()))
            links += [(int(nodes[members[i]]), int(nodes[members[j]])) for i, j in _set_links(sets)]
    yield _edges(links)


def _in_blocks(members: DataFrame, group: str, blocks: str, width: int) -> DataFrame:
    """Deal each group's members into ``blocks`` parts and repeat them for every pair of parts.

    Adds ``list long``, one value for each group and pair of parts, and ``bucket int``.
    """
    part = members.withColumn("part", F.expr(f"pmod(xxhash64(node, {group}), {blocks})"))
    paired = part.withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
    keyed = paired.withColumn("list", F.xxhash64(F.col(group), F.least("part", "other"), F.greatest("part", "other")))
    return keyed.withColumn("bucket", F.expr(f"cast(pmod(list, {width}) as int)"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that chains of near-duplicate links connect.

    Two documents link if their shingle sets overlap in at least ``THRESHOLD`` percent of their
    union.  Returns one row per row of ``docs``: ``doc_id long, key long, n_shingles long,
    component_id long``, where ``component_id`` is the smallest id in the document's group and
    ``key`` is ``frames.row_key(id_col, text_col)``.

    Documents without words (null, empty or blank texts) stay alone.  Repeated rows share a
    group; a null id counts as larger than all others.  Other columns are not read.
    """
    width = 2 * shuffle_width(docs.sparkSession)
    texts = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text")
    )
    signatures = land(texts.mapInArrow(_signatures, _SIGNATURE), "signatures")

    classes = land(
        signatures.where("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("heads").alias("heads"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )

    heads = classes.where("n_shingles > 2").select("node", F.explode("heads").alias("value"))
    lengths = heads.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    lists = (
        heads.join(lengths, "value")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("length", "value"))).alias("shared"))
        .where(F.size("shared") >= SHARED_HEADS)
        .select("node", F.explode(F.expr(f"slice(shared, 1, size(shared) - {SHARED_HEADS - 1})")).alias("head"))
        .select("node", "head.value", F.expr(f"(head.length + {LIST_BLOCK} - 1) div {LIST_BLOCK}").alias("blocks"))
    )
    members = _in_blocks(lists, "value", "blocks", width).select("bucket", "list", "node")
    candidates = (
        members.join(classes.select("node", "sketch"), "node")
        .select("bucket", "list", "node", "sketch")
        .groupBy("bucket")
        .applyInArrow(_list_links, "a long, b long")
    )

    grouped = component_labels(candidates).join(classes.select("node", "key", "n_shingles"), "node")
    sizes = grouped.groupBy("label").agg(F.expr(f"(sum(n_shingles) + {GROUP_BLOCK} - 1) div {GROUP_BLOCK}").alias("blocks"))
    chosen = texts.join(grouped.select("key", "node", "label"), "key").join(sizes, "label")
    confirmed = (
        _in_blocks(chosen.select("node", "label", "blocks", "text"), "label", "blocks", width)
        .select("bucket", "list", "node", "text")
        .groupBy("bucket")
        .applyInArrow(_group_links, "a long, b long")
    )

    labels = component_labels(confirmed)
    linked = labels.join(classes.select("node", "first_id"), "node")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("smallest"))
    component = labels.join(smallest, "label").select("node", "smallest")
    of_class = classes.select("node", "first_id").join(component, "node", "left")
    return signatures.select("doc_id", "key", "n_shingles", "node").join(
        of_class.select("node", F.coalesce("smallest", "first_id").alias("component_id")), "node", "left"
    ).select("doc_id", "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document, the one with the smallest id, of every near-duplicate group.

    Returns the columns of ``docs``.  Rows with equal id and text are one document and leave one
    row; documents without words all stay.
    """
    (key,) = unused(docs, "key")
    found = near_duplicate_components(docs, id_col, text_col)
    alone = found.where("n_shingles = 0").select("key")
    chosen = found.where("n_shingles > 0 and doc_id <=> component_id").groupBy("component_id").agg(F.min("key").alias("key"))
    keys = alone.union(chosen.select("key")).withColumnRenamed("key", key)
    return docs.withColumn(key, row_key(id_col, text_col)).dropDuplicates([key]).join(keys, key, "left_semi").select(docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep.

    One row per row of ``documents``: doc_id, n_shingles, component_id, kept.
    """
    found = near_duplicate_components(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

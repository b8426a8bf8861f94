"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so a byte offset where a token of each ends splits a text into
two parts that can be aligned apart.  Divide and conquer finds these cuts: take a token end near the
middle of an interval, look it up by bisection among the other tokenizer's ends, move outwards until
one is shared, and go on with both halves.  An interval without a shared end is a leaf: one group of
tokens that match only as a whole.  All open intervals of many texts take each step together.

Tokens that end at the same byte are linked.  How often each pair of ids is linked in the whole corpus
tells which ids stand for each other.  Pairs that hold at least one in ``COMMON_SHARE`` of all links
are looked up in a broadcast table, which that share bounds; the rest meet in a shuffled join, in
which no pair is frequent.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table
from streamtally.llm.packing import TextEncoder

PIECE_MODEL = "piece_bpe_32k.model"
COMMON_SHARE = 100_000
SLICE_CHARACTERS = 1 << 20
# A space in the pieces of the second tokenizer.
_SPACE = "▁"
_COMMA, _BAR, _SEMICOLON = b",|;"
_LINKS = "array<struct<a:int,b:int,n:int>>"


class PieceEncoder:
    """Token ids of a sentence-piece model and the bytes that each id stands for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace(_SPACE, " ").encode()

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a_ends`` of the ends that ``b_ends`` holds too, in ascending order.

    Both arrays ascend.  ``last`` are the positions in ``a_ends`` of the last token of every text;
    the last tokens of a text always end together.
    """
    shared = np.zeros(len(a_ends), dtype=bool)
    shared[last] = True
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    left = right = (low + high) // 2  # ends from left to right have been looked up in vain
    while True:
        still = (low < left) | (right < high)
        low, left, right, high = low[still], left[still], right[still], high[still]
        if not len(low):
            return np.flatnonzero(shared)
        middle = (low + high) // 2
        up = (left == low) | ((right < high) & (right - middle <= middle - left))
        probe = np.where(up, right, left - 1)
        ends = a_ends[probe]
        found = b_ends[np.searchsorted(b_ends, ends)] == ends
        shared[probe[found]] = True
        left, right = np.where(up, left, probe), np.where(up, probe + 1, right)
        # Both halves start anew from their own middles.
        halves = np.concatenate([low[found], right[found]]), np.concatenate([left[found], high[found]])
        center = (halves[0] + halves[1]) // 2
        low, high = np.concatenate([low[~found], halves[0]]), np.concatenate([high[~found], halves[1]])
        left, right = np.concatenate([left[~found], center]), np.concatenate([right[~found], center])


def _digits(count: int) -> np.ndarray:
    """Decimal digits of 0 to count - 1 as rows of bytes, filled up with zero bytes."""
    text = np.array([str(i).encode() for i in range(count)])
    return text.view(np.uint8).reshape(count, -1)


def _group_digests(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, groups: np.ndarray, digits: np.ndarray) -> list[str]:
    """SHA-256 digests of the groups of every text, written as ``a1,a2|b1;a3|b2,b3``.

    ``a_cuts`` and ``b_cuts`` are the positions of each group's last tokens, and ``groups`` the
    number of groups up to the end of every text.
    """
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    # Every token comes after the tokens of earlier groups; those of a come first in a group.
    a_place = np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)
    b_place = np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)
    text = np.zeros((len(a) + len(b), digits.shape[1] + 1), dtype=np.uint8)
    text[a_place, :-1], text[b_place, :-1] = digits[a], digits[b]
    text[:, -1] = _COMMA
    text[a_place[a_cuts], -1] = _BAR
    ends = b_place[b_cuts]
    text[ends, -1] = _SEMICOLON
    text[ends[groups - 1], -1] = 0
    filled = text != 0
    stops = np.cumsum(filled.sum(axis=1))[ends[groups - 1]].tolist()
    flat = text[filled]
    return [hashlib.sha256(flat[start:stop]).hexdigest() for start, stop in zip([0, *stops], stops, strict=False)]


def _align(texts: list[str], a_encoder: TextEncoder, a_widths: np.ndarray, b_encoder: PieceEncoder, b_widths: np.ndarray, digits: np.ndarray):
    """For all texts: counts of tokens a, tokens b and groups, digests, and links as an Arrow array."""
    counts = np.zeros((3, len(texts)), dtype=np.int64)
    digests = [""] * len(texts)
    b_all = b_encoder(texts)
    rows = [i for i, t in enumerate(texts) if t and b"".join(map(b_encoder.bytes.__getitem__, b_all[i])) == b" " + t.encode()]
    links = np.empty((0, 3), dtype=np.int32)
    sizes = np.zeros(len(texts), dtype=np.int64)
    if rows:
        a_ids, b_ids = [a_encoder(" " + texts[i]) for i in rows], [b_all[i] for i in rows]
        a_lengths, b_lengths = np.array([*map(len, a_ids)]), np.array([*map(len, b_ids)])
        a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
        a_ends, b_ends = np.cumsum(a_widths[a]), np.cumsum(b_widths[b])
        last = np.cumsum(a_lengths) - 1
        a_cuts = shared_ends(a_ends, b_ends, last)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        groups = np.searchsorted(a_cuts, last) + 1
        counts[:, rows] = a_lengths, b_lengths, np.diff(groups, prepend=0)
        for i, digest in zip(rows, _group_digests(a, b, a_cuts, b_cuts, groups, digits), strict=True):
            digests[i] = digest
        text = np.repeat(np.array(rows), counts[2, rows])
        pairs, times = np.unique((text << 40) | (a[a_cuts] << 20) | b[b_cuts], return_counts=True)
        mask = (1 << 20) - 1
        links = np.column_stack([pairs >> 20 & mask, pairs & mask, times]).astype(np.int32)
        sizes = np.bincount(pairs >> 40, minlength=len(texts))
    structs = pa.StructArray.from_arrays([pa.array(links[:, i]) for i in range(3)], names=["a", "b", "n"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return counts, digests, pa.ListArray.from_arrays(offsets, structs)


def align_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer_dir: str) -> DataFrame:
    """Tokenize every text with both tokenizers and group the tokens that cover the same bytes.

    Returns ``doc_id, n_a long, n_b long, n_groups long, groups_sha256 string, links array``, one row
    for each row of ``docs``.  ``links`` holds each pair of ids whose tokens end together, with its
    count in the text.  A text is null, empty or one that the second tokenizer does not keep byte by
    byte (as with the character that it writes for a space): it has no tokens, and an empty digest.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, b_encoder = TextEncoder(tokenizer_dir), PieceEncoder(os.path.join(tokenizer_dir, PIECE_MODEL))
        a_widths = np.array([len(a_encoder.fast.decode_single_token_bytes(i)) for i in range(a_encoder.fast.n_vocab)])
        b_widths = np.array([*map(len, b_encoder.bytes)])
        digits = _digits(max(len(a_widths), len(b_widths)))
        for batch in batches:
            sizes = np.cumsum([0, *(len(t) if (t := s.as_py()) else 0 for s in batch.column("text"))])
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + SLICE_CHARACTERS, side="right")) - 1)
                part = batch.slice(lo, hi - lo)
                texts = [t or "" for t in part.column("text").to_pylist()]
                counts, digests, links = _align(texts, a_encoder, a_widths, b_encoder, b_widths, digits)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()), links],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )
                lo = hi

    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links {_LINKS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count long, best boolean``: how often every pair of ids is linked in the corpus, and
    whether no other id is linked to ``b`` more often."""
    pairs = land(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")), "linked-pairs")
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """``row, n_best long, count_sum long`` for every text with links: how many of them are the best of
    their second id, and the sum of their corpus-wide counts.  ``row`` names a unique column."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * COMMON_SHARE >= F.lit(total)
    common = F.broadcast(counts.where(frequent))  # at most COMMON_SHARE rows
    links = aligned.select(row, F.inline("links"))
    rest = links.join(common, ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])
    return links.join(common, ["a", "b"]).unionByName(rest).groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.  The vocabularies
    are read from the folder in the environment variable TOKENIZER_DIR.
    """
    found = align_tokens(read_table(spark, base_dir, "documents"), "doc_id", "text", os.environ["TOKENIZER_DIR"])
    aligned = land(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    scores = score_links(aligned, land(link_counts(aligned), "link-counts"), "row")
    return aligned.drop("links").join(scores, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )

"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into pieces: full ones of the sequence length, which need no packing, and
one remainder each.  The remainders are packed by shortest-pack-first over their length
histogram: lengths are placed longest first, each into the emptiest open pack that has room,
and equal packs are kept as one pattern with a count.  The histogram has at most one entry
for each length, so this step is small and independent of the corpus size.  The patterns are
then joined back to the documents: the n-th remainder of a length takes the n-th slot that
the patterns hold for that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm.frames import land, read_table, row_key

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k"
SPECIAL_TOKEN = "<|endoftext|>"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{1000}")
_RANK_CHUNK = 50_000  # remainders of one length numbered by one task


class TextEncoder:
    """Token ids of a byte-level BPE vocabulary.

    The string of its special token is ordinary text, unless ``special`` is set: then it gives that
    token's id.  The folder holds the vocabulary for two libraries.  The faster one knows no special
    token and can't match very long runs of white space, so the other one encodes texts with those.
    """

    def __init__(self, folder: str, name: str = VOCABULARY, special: bool = False):
        self.special = special
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path = os.path.join(folder, f"{name}.json")

    @cached_property
    def robust(self) -> Tokenizer:
        """The slower encoder, loaded once a text needs it."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def __call__(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text) or (self.special and SPECIAL_TOKEN in text):
            return self.robust.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``length`` tokens.

    Every document ends with the id ``END_OF_DOCUMENT``; a null text counts as empty, and gives
    that id alone.  ``SPECIAL_TOKEN`` in a text gives the vocabulary's id for it.  Returns ``doc_id, key long, start long, length long, ids_crc32 long,
    doc_tokens long, ids binary`` with one row for each piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer_dir, special=True)
        names = ["doc_id", "key", "start", "length", "ids_crc32", "doc_tokens", "ids"]
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                rows, columns = [], defaultdict(list)
                for row, text in enumerate(part.column("text")):
                    ids = np.append(encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length].tobytes()
                        rows.append(row)
                        columns["start"].append(start)
                        columns["length"].append(len(piece) // 4)
                        columns["ids_crc32"].append(zlib.crc32(piece))
                        columns["doc_tokens"].append(len(ids))
                        columns["ids"].append(piece)
                own = [part.column(c).take(pa.array(rows)) for c in ("doc_id", "key")]
                new = [pa.array(columns[c], pa.binary() if c == "ids" else pa.int64()) for c in names[2:]]
                yield pa.RecordBatch.from_arrays(own + new, names=names)

    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"doc_id {kind}, key long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    )


def pack_histogram(histogram: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first packing of a length histogram.

    Returns patterns ``(count, lengths)``: ``count`` sequences that each hold pieces of those
    lengths.  Lengths are placed longest first; copies of a length go to the pack with the most
    room, if they fit, and to new packs otherwise.
    """
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by free tokens
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left > 0:
            room = max((free for free, packs in open_packs.items() if packs and free >= size), default=None)
            if room is None:
                fit = min(left, length // size)
                open_packs[length - fit * size].append((left // fit, [size] * fit))
                left -= left // fit * fit
                continue
            count, lengths = open_packs[room].pop()
            fit = min(left, room // size)  # as many copies as one pack can take
            used = min(count, left // fit)
            if used < count:
                open_packs[room].append((count - used, lengths))
            open_packs[room - fit * size].append((used, lengths + [size] * fit))
            left -= used * fit
    return [pack for packs in open_packs.values() for pack in packs]


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign every piece a sequence and a place in it.

    Adds ``sequence_id long`` (unique, not dense) and ``offset long`` (without gaps from 0) to the
    rows of :func:`token_pieces`.  Pieces of equal length are interchangeable; ties are broken
    by key and start.
    """
    spark = pieces.sparkSession
    chunk = F.expr("pmod(xxhash64(key, start), chunks)")
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in sizes.collect()}  # one row for each length at most
    slots, base = [], 0
    taken: dict[int, int] = defaultdict(int)
    for count, lengths in pack_histogram(histogram, length):
        offset = 0
        for size in lengths:
            slots.append((size, taken[size], taken[size] + count, base, offset))
            taken[size] += count
            offset += size
        base += count
    places = spark.createDataFrame(slots or [(0, 0, 0, 0, 0)], "length long, first long, last long, base long, offset long")

    # Numbers within a length: a hashed share of its pieces is numbered by one task, and the
    # shares' sizes are added up.
    widths = [(size, -(-n // _RANK_CHUNK)) for size, n in histogram.items()]
    width = spark.createDataFrame(widths or [(0, 1)], "length long, chunks long")
    dealt = pieces.join(F.broadcast(width), "length").withColumn("chunk", chunk)
    shares = dealt.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = shares.selectExpr(
        "length", "chunk", "sum(n) over (partition by length order by chunk rows between unbounded preceding and 1 preceding) as before"
    )
    numbered = dealt.selectExpr("*", "row_number() over (partition by length, chunk order by key, start) - 1 as place").join(
        before, ["length", "chunk"]
    )
    ranked = numbered.withColumn("rank", F.col("place") + F.coalesce("before", F.lit(0)))
    fits = (ranked["length"] == places["length"]) & (ranked["rank"] >= places["first"]) & (ranked["rank"] < places["last"])
    return ranked.join(F.broadcast(places), fits).select(
        *(ranked[c] for c in pieces.columns), (F.col("base") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.  The vocabulary is
    read from the folder in the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, base_dir, "documents")
    pieces = land(token_pieces(docs, "doc_id", "text", os.environ["TOKENIZER_DIR"]).drop("ids"), "pieces")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

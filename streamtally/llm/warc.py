"""Web archives (WARC) of pages, with a two-level capture index.

Each task writes its pages to one archive file, every record a gzip member of its own, so a
record can be read with one range request.  The captures are sorted by key, the URL with its
host name reversed, and written in compressed blocks.  A sparse directory keeps the first and
last key of each block.  To find a capture, binary search in the directory gives the block, and
binary search in the block gives the archive, offset and length of the record.

Files go to one folder that all executors reach, under names no other attempt uses; only files
named in a finished table are ever read, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table, shuffle_width
from streamtally.session import new_work_dir

SHARED_PAYLOAD = 100  # bytes from which equal payloads are stored once
BLOCK_CAPTURES = 1000
_BATCH_BYTES = 1 << 20
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_CAPTURE = "key string, page_id long, file string, offset long, length long"
_INDEX = "first string, first_id long, last string, last_id long, file string, offset long, length long"
_RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def resolve(spark: SparkSession, folder: str) -> str:
    """The URI by which Spark itself would open a folder; a path without a scheme lies on its default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI, and the folder's path in it.

    The folder is made if it does not exist.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return store, root


def _header(value: str | None) -> str:
    """A value that fits one header line."""
    return json.dumps(value)[1:-1] if value else ""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit holds no payload, only its digest and length.

    ``date`` is the time of capture, as ``2020-01-31T23:59:59Z``.
    """
    revisit = refers_to is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if revisit else payload
    lines.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """The fields of a record as it was written; of a response, digest and length are taken anew."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(text) if (text := fields[name][len("<urn:page:") : -1]) else None
    found = {"page_id": number("WARC-Record-ID"), "url": json.loads(f'"{fields["WARC-Target-URI"]}"'), "record_type": fields["WARC-Type"]}
    if found["record_type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return found | {"refers_to": number("WARC-Refers-To"), "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": digest, "payload": None}
    payload = rest[: int(fields["Content-Length"])]
    return found | {"refers_to": None, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def capture_key(url: str):
    """Sort key of a URL: host names from the top domain down, then the rest; null counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    rest = F.regexp_replace(text, r"\A[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"\A[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"\A[^/?#]*", ""))


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``page_id, url, html`` and return the captures.

    Of pages with equal payloads of ``SHARED_PAYLOAD`` bytes or more, the one with the smallest id is
    stored and the others refer to it; rows that repeat this id are stored again.  A null html is an
    empty payload.  All records are dated ``captured``, by default now.  The table returned (key,
    page_id, file, offset, length) must be kept, as another evaluation writes new files.
    """
    folder = resolve(pages.sparkSession, folder)
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", "url", "html", F.sha2("html", 256).alias("digest"))
    shared = (
        digests.where(F.octet_length("html") >= SHARED_PAYLOAD)
        .groupBy("digest")
        .agg(F.min("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    rows = digests.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id <=> stored, null, stored)").alias("refers_to"), capture_key("url").alias("key")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            offsets, lengths = [], []
            for row in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (batch.column(c)[row].as_py() for c in range(5))
                member = record_bytes(page_id, url, html.encode(), digest, refers_to, date)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                offsets.append(at)
                lengths.append(len(member))
                at += len(member)
            yield pa.RecordBatch.from_arrays(
                [batch.column(5), batch.column(0), pa.array([name] * len(offsets), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "page_id", "file", "offset", "length"],
            )
        if out:
            out.close()

    return rows.mapInArrow(write, _CAPTURE)


def _order(key: str, page_id: int | None) -> tuple[bytes, int]:
    """Sorts like Spark: by the key's bytes, then by page id, null first."""
    return key.encode(), _LEAST if page_id is None else page_id


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key and page id into index files of compressed blocks.

    Each file ends with its block directory: the first and last capture, offset and length of
    every block.  Returns one row for each file: its first and last capture and the place of its
    directory.
    """

    folder = resolve(captures.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, out = f"{uuid.uuid4().hex}.cdx", None
        directory: list[list] = []
        held: list[list] = []

        def block() -> None:
            data = zlib.compress(json.dumps(held).encode())
            directory.append([held[0][:2], held[-1][:2], out.tell(), len(data)])
            out.write(data)
            held.clear()

        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for capture in batch.to_pylist():
                held.append([capture[c] for c in ("key", "page_id", "file", "offset", "length")])
                if len(held) == BLOCK_CAPTURES:
                    block()
        if held:
            block()
        if directory:
            data, at = zlib.compress(json.dumps(directory).encode()), out.tell()
            out.write(data)
            row = [*directory[0][0], *directory[-1][1], name, at, len(data)]
            names = [f.split()[0] for f in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if i in (0, 2, 4) else pa.int64()) for i, v in enumerate(row)], names=names)
        if out:
            out.close()

    width = shuffle_width(captures.sparkSession)
    ordered = captures.repartitionByRange(width, "key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(write, _INDEX)


class CaptureIndex:
    """Finds captures by binary search and reads their records; keeps what it read last."""

    def __init__(self, folder: str, index_files: list[tuple]):
        self.store, self.root = _store(folder)
        self.files = sorted(index_files, key=lambda row: _order(*row[2:4]))
        self.lasts = [_order(*row[2:4]) for row in self.files]
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)
        self.archive = lru_cache(64)(lambda name: self.store.open_input_file(f"{self.root}/{name}"))

    def _read(self, file: str, offset: int, length: int) -> bytes:
        return self.archive(file).read_at(length, offset)

    def _directory(self, number: int) -> tuple[list, list]:
        blocks = json.loads(zlib.decompress(self._read(*self.files[number][4:7])))
        return blocks, [_order(*b[1]) for b in blocks]

    def _block(self, file: str, offset: int, length: int) -> tuple[list, list]:
        captures = json.loads(zlib.decompress(self._read(file, offset, length)))
        return captures, [_order(*c[:2]) for c in captures]

    def find(self, key: str, page_id: int | None = None, any_page: bool = False) -> Iterator[list]:
        """Captures (key, page id, file, offset, length) of one key and page, or of all its pages."""
        low = (key.encode(), _LEAST) if any_page else _order(key, page_id)
        high = (key.encode(), _MOST) if any_page else low
        for number in range(bisect_left(self.lasts, low), len(self.files)):
            blocks, lasts = self.directory(number)
            for first, _, offset, length in blocks[bisect_left(lasts, low) :]:
                if _order(*first) > high:
                    return
                captures, orders = self.block(self.files[number][4], offset, length)
                yield from captures[bisect_left(orders, low) : bisect_right(orders, high)]

    def record(self, capture: list) -> dict:
        return parse_record(self._read(*capture[2:5]))


def read_records(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Look up captures in the index and read their records.

    ``wanted`` has the columns ``key`` and ``page_id``; repeated rows count once.  ``index`` is the
    table of :func:`write_index`; it has one row for each index file and is read to the driver.
    Captures that do not exist give no row.
    """
    files, folder = [tuple(row) for row in index.collect()], resolve(wanted.sparkSession, folder)
    width = shuffle_width(wanted.sparkSession)
    # neighbouring keys go to one task, which finds them in the same blocks
    sorted_keys = wanted.select("key", "page_id").distinct().repartitionByRange(width, "key", "page_id").sortWithinPartitions("key", "page_id")
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = CaptureIndex(folder, files)
        for batch in batches:
            rows, held = [], 0
            for wanted_row in batch.to_pylist():
                for capture in archives.find(wanted_row["key"], wanted_row["page_id"]):
                    rows.append(archives.record(capture))
                    held += capture[4]
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return sorted_keys.mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the capture index.

    One row for each row of ``pages``: page_id, payload_bytes, payload_digest, record_type and
    refers_to.
    """
    pages = read_table(spark, base_dir, "pages")
    folder = new_work_dir(spark, "archives")
    captures = land(write_archives(pages, folder), "captures")
    index = land(write_index(captures, folder), "capture-index")
    wanted = pages.select(capture_key("url").alias("key"), "page_id")
    return read_records(wanted, index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Word boundaries and 64-bit word hashes of Arrow string columns, with numpy.

The separators of every word definition used here are ASCII characters, so words can be
found on the UTF-8 bytes without decoding a text.  All functions work on whole texts;
:func:`word_slices` only bounds how many texts are held in numpy arrays at a time.

A word's hash is the Rabin-Karp polynomial of its bytes modulo 2**64, each byte first
replaced by a fixed random number, followed by a bijective mixing step.  One cumulative
sum over the bytes of many texts gives the hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE_SEPARATED = "space"  # [^\x20\x09-\x0D]+
ALPHANUMERIC = "alphanumeric"  # [^\x00-\x2F\x3A-\x60\x7B-\x7F]+, after lower-casing A-Z

SLICE_BYTES = 2 << 20
_SEGMENT = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_POWERS = _powers(_BYTE_BASE, _SEGMENT)
_BYTE_INVERSES = _powers(pow(_BYTE_BASE, -1, 1 << 64), _SEGMENT)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _tables(kind: str, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and the number that stands for each byte."""
    inside = np.ones(256, dtype=bool)
    if kind == SPACE_SEPARATED:
        inside[[0x20, *range(0x09, 0x0E)]] = False
    else:
        inside[:0x80] = False
        inside[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
        inside[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = fold_case
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return inside, values


@dataclass
class WordSlice:
    """Words of the consecutive rows ``first_row .. first_row + n_rows`` of a column.

    ``bounds[i] : bounds[i + 1]`` are the words of row i; ``starts`` and ``ends`` are byte
    positions in ``data``, the UTF-8 bytes of the column.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row (counted within this slice) of every word."""
        return np.repeat(np.arange(self.n_rows), self.counts)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column, and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(ends) == 0:
        ends = np.zeros(1, dtype=np.int64)
    return np.frombuffer(data or b"", dtype=np.uint8), ends


def _long_word_hash(data: np.ndarray, values: np.ndarray) -> int:
    total, scale, step = 0, 1, pow(_BYTE_BASE, _SEGMENT, 1 << 64)
    for lo in range(0, len(data), _SEGMENT):
        piece = values[data[lo : lo + _SEGMENT]]
        total += int((piece * _BYTE_POWERS[: len(piece)]).sum(dtype=np.uint64)) * scale
        scale = scale * step & _MASK
    return total & _MASK


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = int(np.searchsorted(ends, lo + _SEGMENT - 1, side="right"))
        if j <= i:
            out[i] = _long_word_hash(data[lo : ends[i]], values)
            i += 1
            continue
        piece = values[data[lo : ends[j - 1]]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * _BYTE_POWERS[: len(piece)], out=sums[1:])
        s = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[s]) * _BYTE_INVERSES[s]
        i = j
    return mix(out)


def word_slices(
    column: pa.Array, kind: str = SPACE_SEPARATED, fold_case: bool = False, max_bytes: int = SLICE_BYTES
) -> Iterator[WordSlice]:
    """Words of every text of ``column``, in slices of whole rows of about ``max_bytes``.

    A longer text forms a slice of its own.  Null and empty texts have no words.
    """
    inside, values = _tables(kind, fold_case)
    data, offsets = utf8(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        base, own = offsets[row], offsets[row : end + 1] - offsets[row]
        part = data[base : offsets[end]]
        word = inside[part]
        before, after = np.zeros(len(part), dtype=bool), np.zeros(len(part), dtype=bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        filled = own[:-1] < own[1:]
        before[own[:-1][filled]] = False
        after[own[1:][filled] - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        yield WordSlice(row, part, np.searchsorted(starts, own), starts, ends, _hash_words(part, starts, ends, values))
        row = end


def window_hashes(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``size`` consecutive words of one row.

    Returns the index of each window's first word and its hash, in text order.
    """
    n = len(words.hashes)
    if n < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _powers(_WORD_BASE, n), out=sums[1:])
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(n)  # words from here to the row's end
    first = np.flatnonzero(left >= size)
    inverses = _powers(pow(_WORD_BASE, -1, 1 << 64), n)
    return first, mix((sums[first + size] - sums[first]) * inverses[first])


def beginning_hashes(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and hash of the first ``size`` bytes of every word that has as many; A-Z count as a-z."""
    long = np.flatnonzero(words.ends - words.starts >= size)
    starts = words.starts[long]
    return long, _hash_words(words.data, starts, starts + size, _tables(SPACE_SEPARATED, True)[1])

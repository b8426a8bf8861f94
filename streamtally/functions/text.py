"""Column expressions for decoding and tokenizing text.

Every function here returns a `Column`, so it runs inside whole-stage codegen on the
JVM.  The tokenizers reproduce the splitting rules of five different word splitters
exactly, because those rules decide which words get counted:

=================  =============================================================
name               rule
=================  =============================================================
plain              cut at each U+0020 space, drop empty pieces, keep case
normalized         cut at spaces, trim each piece of chars <= U+0020, drop the
                   empty ones, lower-case the rest
lower              lower-case, cut at spaces; leading and inner empty pieces
                   are kept, the trailing run is dropped (``String.split``)
strip_newlines     delete CR and LF, cut at spaces with ``String.split`` rules
nonword            lower-case, cut at runs outside ``[A-Za-z0-9_]`` with
                   ``String.split`` rules
=================  =============================================================

``String.split`` semantics differ from Spark's ``split``: an empty input gives one
empty piece, and the trailing run of empty pieces is removed (an input made only of
separators gives no piece at all).  :func:`split_keep_leading` implements that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Java regex for one run of characters outside ASCII word characters.
NONWORD_RUN = "[^A-Za-z0-9_]+"
# Characters at or below U+0020, which Java's String.trim removes.
LOW_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode UTF-8 bytes to text, each invalid byte sequence becoming U+FFFD.

    Null stays null.  Spark's ``decode`` raises on malformed input, so the bytes are
    reinterpreted as a string and then repaired with ``make_valid_utf8``.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text to its UTF-8 bytes (null stays null)."""
    return _col(c).cast("binary")


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020, as Java's ``trim``.

    Spark's one-argument ``trim`` only strips spaces; this strips the whole set of
    characters up to U+0020 (tabs, CR and other controls included).
    """
    return F.btrim(_col(c), F.lit(LOW_CHARS))


def split_keep_leading(c: Column | str, sep_regex: str) -> Column:
    """Split with ``java.lang.String.split`` rules (limit 0).

    * empty input gives ``[""]``;
    * trailing empty pieces are dropped, so an input of separators only gives ``[]``;
    * leading and inner empty pieces are kept;
    * null gives null.
    """
    return without_trailing_empty(F.split(_col(c), sep_regex), _col(c))


def without_trailing_empty(pieces: Column, c: Column) -> Column:
    """The pieces of text ``c`` without the trailing run of empty ones (see :func:`split_keep_leading`)."""
    last_filled = F.array_max(F.transform(pieces, lambda piece, i: F.when(piece != "", i + 1).otherwise(0)))
    return (
        F.when((c == "") | (F.element_at(pieces, -1) != ""), pieces)
        .otherwise(F.slice(pieces, F.lit(1), last_filled))
    )


def split_nonempty(c: Column | str, sep_regex: str = SPACE) -> Column:
    """Split at each separator and drop every empty piece; null gives ``[]``."""
    return F.coalesce(F.array_remove(F.split(_col(c), sep_regex), ""), F.array().cast("array<string>"))


def plain_tokens(c: Column | str) -> Column:
    """Space-split tokens, empty pieces dropped, case and all other characters kept."""
    return split_nonempty(c, SPACE)


def normalized_tokens(c: Column | str) -> Column:
    """Space-split, Java-trimmed, non-empty, lower-cased tokens."""
    pieces = F.split(_col(c), SPACE)
    trimmed = F.transform(pieces, lambda p: F.lower(java_trim(p)))
    return F.coalesce(F.array_remove(trimmed, ""), F.array().cast("array<string>"))


def lower_tokens(c: Column | str) -> Column:
    """Lower-cased text split on spaces with ``String.split`` rules; null gives ``[]``."""
    return F.coalesce(split_keep_leading(F.lower(_col(c)), SPACE), F.array().cast("array<string>"))


def strip_newline_tokens(c: Column | str) -> Column:
    """CR and LF deleted (fusing words), then split on spaces with ``String.split`` rules."""
    fused = F.translate(_col(c), "\r\n", "")
    return F.coalesce(split_keep_leading(fused, SPACE), F.array().cast("array<string>"))


def nonword_tokens(c: Column | str) -> Column:
    """Lower-cased text split at runs outside ``[A-Za-z0-9_]`` with ``String.split`` rules."""
    return F.coalesce(split_keep_leading(F.lower(_col(c)), NONWORD_RUN), F.array().cast("array<string>"))


# Tokenizer name -> array-of-words expression builder.
TOKENIZERS = {
    "plain": plain_tokens,
    "normalized": normalized_tokens,
    "lower": lower_tokens,
    "strip_newlines": strip_newline_tokens,
    "nonword": nonword_tokens,
}


def tokenizer(name: str):
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; choose one of {sorted(TOKENIZERS)}") from None

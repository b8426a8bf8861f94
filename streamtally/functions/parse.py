"""Strict parsers for numbers and ids, as column expressions.

Raw input is never trusted: each parser validates the text with an anchored regex and
only then casts with ``try_cast``, so malformed values become null instead of failing
the job (ANSI mode raises on a bad ``cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import java_trim

# ASCII digits with an optional leading minus (what Integer.parseInt accepts, minus
# the leading plus and non-ASCII digits).
INT_PATTERN = r"\A-?[0-9]+\z"
# Optional sign, then digits with an optional fraction or a bare fraction, then an
# optional exponent.
PRICE_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Exactly 24 hexadecimal digits, either case.
HEX_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"

PRICE_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int32(c: Column | str) -> Column:
    """The text as a 32-bit integer (returned as bigint), or null if it is not one."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int").cast("bigint"))


def strict_int64(c: Column | str) -> Column:
    """The text as a 64-bit integer, or null if it is not ASCII digits with an optional minus."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """A price string as ``decimal(18,6)``, rounded half-up, or null when invalid.

    The text is trimmed of characters at or below U+0020, must match
    :data:`PRICE_PATTERN` and must fit the decimal type after rounding.  Non-finite
    values, Java suffixes such as ``3.0d`` and comma decimals are rejected.
    """
    t = java_trim(_col(c))
    exponent = F.regexp_extract(t, r"[eE][+-]?0*([0-9]*)\z", 1)
    size = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("bigint"), F.lit((1 << 63) - 1)))
    zero = F.lit(0).cast(PRICE_TYPE)
    # An exponent beyond the number of digits and the type's range leaves nothing to
    # compute; casting it would build a number of that many digits.
    with_exponent = (
        F.when(t.rlike(r"\A[+-]?[0.]+[eE]"), zero)
        .when(size > F.length(t) + 40, F.when(t.rlike("[eE]-"), zero))
        .otherwise(t.try_cast(PRICE_TYPE))
    )
    return F.when(t.rlike(PRICE_PATTERN), F.when(t.rlike("[eE]"), with_exponent).otherwise(t.try_cast(PRICE_TYPE)))


def is_hex_id(c: Column | str) -> Column:
    """True when the text is exactly 24 hex digits (either case); false for null."""
    return F.coalesce(_col(c).rlike(HEX_ID_PATTERN), F.lit(False))


def normalize_hex_id(c: Column | str) -> Column:
    """Lower-cased id when well-formed, else null (so it can never match)."""
    c = _col(c)
    return F.when(is_hex_id(c), F.lower(c))

"""UTC clock hours as numbers, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hour_number(timestamp: Column | str) -> Column:
    """The number of the full UTC hours before a timestamp, counted from 1970."""
    return F.floor(F.unix_micros(timestamp) / HOUR_MICROS)


def hour_start(number: Column | str) -> Column:
    """The timestamp at which the hour with this number starts."""
    return F.timestamp_micros((F.col(number) if isinstance(number, str) else number) * HOUR_MICROS)

"""Reading text files line by line, batch or streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def unescape(path: Column) -> Column:
    """A path with its ``%xx`` escapes decoded; unlike in a web form, a plus sign stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | Sequence[str], stream: bool = False) -> DataFrame:
    """``(path, line)``: every line of every text file under ``paths``, once.

    Lines end at LF; one trailing CR (a CRLF file) is removed and everything else,
    blank lines, tabs and inner CRs included, is kept.  ``path`` names the file the
    line came from, without the escapes of a URI.  A path that does not exist fails the read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.readStream if stream else spark.read
    raw = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths if not stream else paths[0])
    return raw.select(
        unescape(F.col("_metadata.file_path")).alias("path"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )

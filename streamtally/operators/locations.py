"""Where users were over time, from updates that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.time import hour_number, hour_start
from streamtally.operators.ordering import running


def hourly_headcount(updates: DataFrame) -> DataFrame:
    """``(hour, location, users)``: how many users are at each location at every full UTC hour.

    ``updates`` are ``(seq, userid, location, event_ts)``; rows that share a ``seq`` are copies.  At an
    hour, a user is where the latest update before it says (ties in time: the highest ``seq``), and
    nowhere if that is null.  The hours run up to the first one after the latest update.

    An update adds its user to a location at one hour, and the next update takes the user away at
    another.  Only these changes are summed, not every user at every hour.
    """
    rows = updates.dropDuplicates(["seq"]).select("userid", "location", "seq", F.unix_micros("event_ts").alias("at"), hour_number("event_ts").alias("hour"))
    # The nearest later update of a user is the last one before this row in reverse order.
    stays = running(rows.withColumns({"_at": -F.col("at"), "_seq": -F.col("seq")}), ["_at", "_seq"], -F.col("hour"), "max", "_next", ["userid"],
                    inclusive=False)
    end = rows.agg(F.max("hour")).first()[0]
    if end is None:
        return updates.sparkSession.createDataFrame([], f"hour timestamp, location {updates.schema['location'].dataType.simpleString()}, users long")
    spans = stays.select("location", (F.col("hour") + 1).alias("first"), (F.coalesce(-F.col("_next"), F.lit(end + 1)) + 1).alias("stop"))
    turns = spans.where("location is not null and first < stop").select("location", F.inline(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("hour"), F.lit(-1).alias("change")))))
    # From here on a location has one row for each hour at most.
    changes = turns.groupBy("location", "hour").agg(F.sum("change").alias("change")).where("change <> 0")
    by_hour = Window.partitionBy("location").orderBy("hour")
    counted = changes.select("location", "hour", F.sum("change").over(by_hour).alias("users"), F.lead("hour").over(by_hour).alias("until"))
    return counted.where("users > 0").select(F.explode(F.sequence("hour", F.col("until") - 1)).alias("_hour"), "location", "users").select(
        hour_start("_hour").alias("hour"), "location", "users")

"""The event that follows a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.functions.timeparse import utc_date


def next_event(requests: DataFrame, events: DataFrame, key: str, asked_at: str, happened_at: str, order: str, value: Column) -> DataFrame:
    """`requests` with `next`: the smallest (time, id, value) of the events with the same
    key at or after the request; NULL if there is none, or the key is NULL.

    `order` is the events' id, `value` what else to bring along; equal times go by id, and
    repeated rows don't matter.  A busy key may have a large part of all rows, so rows
    meet by key and day.  A request without a later event on its own day takes the first
    event of the key's next day with one.
    """
    event = F.struct(F.col(happened_at).alias("at"), F.col(order).alias("id"), value.alias("value"))
    follow = events.where(F.col(key).isNotNull() & F.col(happened_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(happened_at).alias("_at"), event.alias("_event")).distinct()
    asked = requests.withColumns({"_key": F.col(key), "_at": F.col(asked_at)})
    # From the latest row to the earliest, events before requests at equal times, the
    # smallest event so far is the next one.
    both = asked.withColumn("_asks", F.lit(True)).unionByName(follow.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("_day", utc_date("_at"))
    later = Window.partitionBy("_key", "_day").orderBy(F.desc("_at"), "_asks")
    same_day = both.withColumn("_same_day", F.min("_event").over(later)).where("_asks")
    days = both.groupBy("_key", "_day").agg(F.min("_event").alias("_first"))
    after = Window.partitionBy("_key").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    next_day = days.select("_key", "_day", F.min("_first").over(after).alias("_next_day"))
    return same_day.join(next_day, ["_key", "_day"], "left").select(*requests.columns, F.coalesce("_same_day", "_next_day").alias("next"))

"""Running totals over sorted rows, without a task that holds all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.operators.stages import materialize


def sorted_parts(counts: DataFrame, keys: Sequence[str], order: str = "value", n: str = "n", least: int | None = None) -> tuple[DataFrame, DataFrame]:
    """`counts` dealt by range into parts (`_part`), `least` or as many as Spark shuffles into,
    and per key and part `_start`, the sum of n in the key's earlier parts, `_sum`, that
    in this one, and `total`, that in all.  The parts per key are few."""
    dealt = counts.repartitionByRange(*([least] if least else []), *keys, order)
    parts = materialize(dealt.withColumn("_part", F.spark_partition_id()), "parts")
    sums = parts.groupBy(*keys, "_part").agg(F.sum(n).alias("_sum"))
    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts, sums.select(
        *keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), "_sum", F.sum("_sum").over(of_key).alias("total"))


def running_totals(counts: DataFrame, keys: Sequence[str], order: str = "value", n: str = "n") -> DataFrame:
    """`counts` with `upto`, the sum of n over the rows of the same keys up to and with each
    row, and `total`, that over all of them.

    Rows are dealt by range over all tasks.  Each part adds up its own rows, and the parts'
    sums, few per key, tell where it starts, so that no task needs all rows of a key."""
    parts, starts = sorted_parts(counts, keys, order, n)
    inside = Window.partitionBy(*keys, "_part").orderBy(order)
    return parts.withColumn("upto", F.sum(n).over(inside)).join(starts.drop("_sum"), [*keys, "_part"]).withColumn(
        "upto", F.col("upto") + F.col("_start")).drop("_part", "_start")

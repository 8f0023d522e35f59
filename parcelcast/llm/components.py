"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.sources.zones import new_run_dir


def _attach_minimum(directed: DataFrame) -> DataFrame:
    """(u, v, m): each directed edge with the smallest of u and its targets."""
    low = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return directed.join(low, "u")


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node
    that links reach.  An empty table gives an empty result.

    Edges are rehung in alternating steps onto the smallest neighbour known,
    first from larger neighbours and then from smaller ones, until every
    component is a star; the number of steps grows with the logarithm of the
    component size.  Each step is written to the shared folder, so a lost
    executor repeats one step at most.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    state, step = None, 0
    while True:
        path = os.path.join(folder, f"step-{step}")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                current.select("v", "v").distinct())
        state, step = now, step + 1
        both = current.union(current.select("v", "u"))
        large = _attach_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _attach_minimum(large)
        current = (
            hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(hung.select("u", "m")).distinct()
        )

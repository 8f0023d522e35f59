"""Exact quantiles by linear interpolation, distributed and memory-bounded.

Spark's exact `percentile` keeps every distinct value of a group in one
task's memory, which breaks on near-unique columns (ids, labels, delays) in
a large or hot group.  This operator counts how often each value occurs, so
that frequent values collapse before any shuffle, and deals the counts by
range over all tasks.  The parts' sums tell which part holds a needed rank,
and only such parts are sorted.

The result at position q*(n-1) (0-based) interpolates linearly between the two
neighbouring order statistics, as pandas and numpy do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.operators.stages import materialize
from parcelcast.operators.totals import sorted_parts
from parcelcast.sources.zones import shared_root


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    max_window: int = 1_000_000,
    aggregates: dict[str, Callable[[Column], Column]] | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Per group of `keys`: n (non-NULL, non-NaN values), any extra
    `aggregates` of those values (name -> function of the value column), and
    one column per prob.

    The values are written once (unless materialize_input is False, for an
    input that is already a plain scan), so the passes below do not
    recompute the input's plan.  A task sorts about `max_window` distinct
    values at most.  Groups without any value are absent.
    """
    names = list(names or [f"p{int(round(q * 100)):02d}" for q in probs])
    keys = list(keys)
    aggregates = aggregates or {}
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    # Groups are joined on a never-NULL text form of their keys, so a group
    # whose key is NULL joins like any other.
    gkey = F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("")
    base = df.select(gkey.alias("_k"), *[F.col(k) for k in keys], x.alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    if materialize_input:
        base = materialize(base, "quantile_values")
    keys_j = ["_k"]

    stats = base.groupBy("_k").agg(
        *[F.first(k).alias(k) for k in keys],
        F.count(F.lit(1)).alias("_n"),
        *[fn(F.col("_x")).alias(name) for name, fn in aggregates.items()],
    )
    base = base.select("_k", "_x")
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    # One row per group: small, and reused by every step below.
    stats = stats.checkpoint(eager=True)
    q_arr = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
    # One target per (group, needed order statistic).
    targets = (
        stats.select(*keys_j, "_n", F.explode(q_arr).alias("_qs"))
        .withColumn("_pos", F.col("_qs.q") * (F.col("_n") - 1))
        .select(*keys_j, F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_r"))
        .distinct()
    )
    counts = materialize(base.groupBy("_k", "_x").agg(F.count(F.lit(1)).alias("_times")), "value_counts")
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-counts.count() // max_window))
    parts, starts = sorted_parts(counts, keys_j, "_x", "_times", tasks)
    place = [*keys_j, "_part"]
    # A few rows per group: where each target lies, as a rank in its part.
    wanted = targets.join(starts, keys_j).where((F.col("_start") <= F.col("_r")) & (F.col("_r") < F.col("_start") + F.col("_sum")))
    wanted = wanted.select(*place, "_r", (F.col("_r") - F.col("_start")).alias("_rank")).checkpoint(eager=True)
    inside = Window.partitionBy(*place).orderBy("_x")
    ranked = parts.join(F.broadcast(wanted.select(*place).distinct()), place).withColumn("_upto", F.sum("_times").over(inside))
    picked = ranked.join(F.broadcast(wanted), place).where(
        (F.col("_upto") - F.col("_times") <= F.col("_rank")) & (F.col("_rank") < F.col("_upto"))).select(*keys_j, "_r", F.col("_x").alias("_v"))
    # Interpolate each quantile between its two neighbouring order statistics.
    per_q = stats.select(*keys_j, "_n", F.explode(q_arr).alias("_qs")).select(
        *keys_j, "_n", "_qs.qi", (F.col("_qs.q") * (F.col("_n") - 1)).alias("_pos")
    )
    lo_v = picked.select(*keys_j, F.col("_r").alias("_r0"), F.col("_v").alias("_v0"))
    hi_v = picked.select(*keys_j, F.col("_r").alias("_r1"), F.col("_v").alias("_v1"))
    joined = (
        per_q.withColumn("_r0", F.floor("_pos").cast("long"))
        .withColumn("_r1", F.ceil("_pos").cast("long"))
        .join(lo_v, [*keys_j, "_r0"])
        .join(hi_v, [*keys_j, "_r1"])
        .withColumn(
            "_val",
            F.when(F.col("_r0") == F.col("_r1"), F.col("_v0")).otherwise(
                F.col("_v0") + (F.col("_pos") - F.col("_r0")) * (F.col("_v1") - F.col("_v0"))
            ),
        )
    )
    quant = joined.groupBy(*keys_j).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("_val"))).alias(nm) for i, nm in enumerate(names)]
    )
    return stats.join(quant, keys_j).select(*keys, F.col("_n").alias("n"), *aggregates, *names)

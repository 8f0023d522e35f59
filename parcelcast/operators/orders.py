"""Per-order views: summary, busiest orders, latest known event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.functions.timeparse import parse_event_time


def order_event_summary(raw: DataFrame) -> DataFrame:
    """Per non-NULL order: rows, distinct events, warehouses, weight over
    distinct events and first / last event time.

    Rows first collapse per (order, event), so copies count once; copies of
    an event are identical, so its warehouse and weight ride along.  Both
    aggregations combine map-side, so the hot order is reduced within each
    task before it is shuffled, and the raw zone is scanned once.
    """
    per_event = (
        raw.where(F.col("order_id").isNotNull())
        .withColumn("event_ts", parse_event_time("event_time"))
        .groupBy("order_id", "event_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.when(~F.isnan("weight_kg"), F.col("weight_kg"))).alias("w"),
            F.max("warehouse").alias("warehouse"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return per_event.groupBy("order_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("warehouse").alias("n_warehouses"),
        F.sum("w").alias("total_weight_kg"),
        F.min("first_ts").alias("first_event_ts"),
        F.max("last_ts").alias("last_event_ts"),
    )


def top_orders(raw: DataFrame, n: int = 20) -> DataFrame:
    """The n orders with the most distinct events, ties by order id (byte order)."""
    per_order = (
        raw.where(F.col("order_id").isNotNull())
        .select("order_id", "event_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    top = per_order.orderBy(F.desc("n_events"), F.asc("order_id")).limit(n)
    # The window runs over the n rows kept by the top-k.
    w = Window.orderBy(F.desc("n_events"), F.asc("order_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_id", "n_events")


LATEST_COLUMNS = ("order_id", "event_id", "warehouse", "customer_zip", "weight_kg", "carrier", "event_ts", "landed_at")


def latest_key() -> F.Column:
    # Latest event_ts wins; events without a time count only when nothing else
    # exists; ties go to the later landing, then the larger event id.
    return F.struct(
        F.col("event_ts").isNotNull().alias("has_ts"),
        F.col("event_ts").alias("event_ts"),
        F.col("landed_at").alias("landed_at"),
        F.col("event_id").alias("event_id"),
        F.col("warehouse").alias("warehouse"),
        F.col("customer_zip").alias("customer_zip"),
        F.col("weight_kg").alias("weight_kg"),
        F.col("carrier").alias("carrier"),
    )


def latest_candidates(raw: DataFrame) -> DataFrame:
    """Events in the state-table shape: order_id plus the columns kept."""
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "event_id", "warehouse", "customer_zip", "weight_kg", "carrier",
        parse_event_time("event_time").alias("event_ts"), "landed_at",
    )


def reduce_latest(candidates: DataFrame) -> DataFrame:
    """One row per order: its latest event.  max() over the ordering struct is
    associative, so merging batches in any split gives the same state."""
    return (
        candidates.groupBy("order_id")
        .agg(F.max(latest_key()).alias("_m"))
        .select("order_id", *[F.col(f"_m.{c}").alias(c) for c in LATEST_COLUMNS if c != "order_id"])
        .select(*LATEST_COLUMNS)
    )


def merge_latest(state: DataFrame | None, batch_candidates: DataFrame) -> DataFrame:
    """New state table: the previous state merged with a batch of events."""
    merged = batch_candidates if state is None else state.select(*LATEST_COLUMNS).unionByName(batch_candidates)
    return reduce_latest(merged)

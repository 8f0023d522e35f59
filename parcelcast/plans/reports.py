"""Report jobs over the zones derived from the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators import orders, profiling, quality, volume
from parcelcast.operators.labels import label_terms as compute_label_terms
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.training import one_feature_fit
from parcelcast.plans.inputs import analytics_events, labeled_events, processed_events, raw_events


def delivery_days_by_carrier_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean synthetic delivery days and counts per carrier and weight bucket,
    from raw events through cleaning, features and labels in one plan."""
    return volume.delivery_days_by_carrier_bucket(labeled_events(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, weight and heavy parcels per event date and warehouse."""
    return volume.daily_volume(analytics_events(spark, data_dir))


def hour_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by weekday and hour of day (UTC) and their share."""
    return volume.hour_weekday_volume(analytics_events(spark, data_dir))


def zip_prefix_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per destination ZIP prefix and warehouse."""
    return volume.zip_prefix_volume(analytics_events(spark, data_dir))


def carrier_mix_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier shares within each warehouse."""
    return volume.carrier_mix_by_warehouse(processed_events(spark, data_dir))


def label_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label per 500-unit distance band and slow-day flag."""
    return volume.label_by_distance_band(labeled_events(spark, data_dir))


# --- profiling of the zones -------------------------------------------------

NUMERIC_FEATURES = ("weight_kg", "distance_proxy", "event_hour", "event_dayofweek", "carrier_encoded", "warehouse_encoded")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the analytics zone."""
    return profiling.table_shape(analytics_events(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present values of each analytics column."""
    return profiling.column_info(analytics_events(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) values per column of the model zone."""
    return profiling.null_counts(labeled_events(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric analytics features."""
    return profiling.describe_numeric(analytics_events(spark, data_dir), NUMERIC_FEATURES)


def describe_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every analytics column."""
    return profiling.describe_all(analytics_events(spark, data_dir))


def describe_label_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of delivery_days / 1440."""
    return profiling.describe_rescaled(labeled_events(spark, data_dir), "delivery_days", 1440.0)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weight buckets and encoded categories, NULL included."""
    return profiling.distinct_values(analytics_events(spark, data_dir), ("weight_bucket", "carrier_encoded", "warehouse_encoded"))


def encoding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category / hash code pairs of carrier and warehouse."""
    return profiling.encoding_pairs(
        analytics_events(spark, data_dir),
        (("carrier", "carrier", "carrier_encoded"), ("warehouse", "warehouse", "warehouse_encoded")),
    )


def weight_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight bucket frequencies with their rank."""
    return profiling.ranked_value_counts(analytics_events(spark, data_dir), "weight_bucket").select("value", "n", "rank")


def label_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each exact label value, in value order."""
    return profiling.value_distribution(labeled_events(spark, data_dir), "delivery_days")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten processed rows with the smallest event ids."""
    top = profiling.preview(processed_events(spark, data_dir), ["event_id"], 10)
    return top.select("rank", "event_id", "order_id", "warehouse", "customer_zip", "weight_kg", "carrier", "event_time")


def label_distance_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-feature least squares of delivery_days on distance_proxy."""
    return one_feature_fit(labeled_events(spark, data_dir), "distance_proxy", "delivery_days")


def label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label's separate terms per event, for auditing."""
    return compute_label_terms(labeled_events(spark, data_dir))


def approx_label_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate label percentiles per carrier from a bounded-size sketch."""
    labeled = labeled_events(spark, data_dir).where(F.col("delivery_days").isNotNull())
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    names = ["p01", "p25", "p50", "p75", "p99"]
    agg = labeled.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("delivery_days", probs, accuracy).alias("_q")
    )
    return agg.select("carrier", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct_orders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per warehouse and event date (HyperLogLog++)."""
    a = analytics_events(spark, data_dir).groupBy("warehouse", "event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("order_id", rsd).alias("_a")
    )
    return a.select("warehouse", "event_date", "n_rows", F.least("_a", "n_rows").alias("approx_orders"))


def weight_profile_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight count, missing, mean, quartiles and extremes per carrier."""
    processed = processed_events(spark, data_dir)
    w = F.when(~F.isnan("weight_kg"), F.col("weight_kg"))
    rows = processed.groupBy("carrier").agg(F.count_if(w.isNull()).alias("n_missing"))
    qs = exact_quantiles(
        processed, "weight_kg", [0.25, 0.5, 0.75], keys=["carrier"], names=["p25", "p50", "p75"],
        aggregates={"mean": F.avg, "min": F.min, "max": F.max},
    )
    return rows.join(qs, "carrier", "left").select(
        "carrier", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "n_missing",
        "mean", "min", "p25", "p50", "p75", "max",
    )


# --- raw-zone quality and per-order views -----------------------------------


def fill_default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values cleaning fills, per event date and column."""
    return quality.fill_default_counts(raw_events(spark, data_dir))


def bad_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each readability or domain check."""
    return quality.bad_value_counts(raw_events(spark, data_dir))


def event_time_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per textual form of event_time."""
    return quality.event_time_format_counts(raw_events(spark, data_dir))


def unknown_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-list warehouse and carrier spellings."""
    return quality.unknown_category_counts(raw_events(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing delay profile per landing date."""
    return quality.event_lateness_profile(raw_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once."""
    return quality.duplicate_event_report(raw_events(spark, data_dir))


def order_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order counts, weight and time span."""
    return orders.order_event_summary(raw_events(spark, data_dir))


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 orders with the most distinct events."""
    return orders.top_orders(raw_events(spark, data_dir), 20)

"""Zone jobs: each replaces its zone with Parquet and returns the written table.

The steps before a zone are part of its own plan, so each job writes one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators import cleaning, lines
from parcelcast.plans import inputs
from parcelcast.sources.zones import new_run_dir, read_zone, write_zone


def clean_events(spark: SparkSession, data_dir: str, zone_root: str | None = None) -> DataFrame:
    """Raw zone to processed zone: event id and the six fields, categories and
    ZIP filled, every row kept."""
    root = zone_root or new_run_dir(spark, "clean_events")
    write_zone(inputs.processed_events(spark, data_dir), root, "processed")
    return read_zone(spark, root, "processed")


def build_training_features(spark: SparkSession, data_dir: str, zone_root: str | None = None) -> DataFrame:
    """Raw events, cleaned, to the analytics zone with the training feature set."""
    root = zone_root or new_run_dir(spark, "build_training_features")
    write_zone(inputs.analytics_events(spark, data_dir), root, "analytics")
    return read_zone(spark, root, "analytics")


def build_labeled_dataset(spark: SparkSession, data_dir: str, zone_root: str | None = None) -> DataFrame:
    """Raw events, cleaned and with features, to the model zone with the synthetic
    delivery_days label."""
    root = zone_root or new_run_dir(spark, "build_labeled_dataset")
    write_zone(inputs.labeled_events(spark, data_dir), root, "model")
    return read_zone(spark, root, "model")


def complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events whose six fields are all present and readable."""
    return cleaning.complete_events(inputs.raw_events(spark, data_dir))


def dedupe_shipment_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per event id from the at-least-once raw zone, written as a table."""
    out = out_dir or os.path.join(new_run_dir(spark, "dedupe_shipment_events"), "events")
    cleaning.dedupe_events(inputs.raw_events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def clean_landed_lines(spark: SparkSession, data_dir: str, zone_root: str | None = None) -> DataFrame:
    """Landed JSON lines read with the declared event schema, filled, written
    as the processed zone."""
    root = zone_root or new_run_dir(spark, "clean_landed_lines")
    write_zone(lines.clean_landed_lines(inputs.event_lines(spark, data_dir)), root, "processed")
    return read_zone(spark, root, "processed")


def curate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated events, one row each, written in one pass: usable ones under
    status=accepted, the others with their reason and the values as sent under
    status=quarantine."""
    out = out_dir or os.path.join(new_run_dir(spark, "curate_events"), "events")
    curated = cleaning.curate_events(inputs.raw_events(spark, data_dir))
    accepted = F.col("reject_reason").isNull()
    (
        curated.withColumn("sent", F.when(~accepted, F.col("sent")))
        .withColumn("status", F.when(accepted, "accepted").otherwise("quarantine"))
        .write.partitionBy("status").parquet(out)
    )
    return spark.read.parquet(out).drop("sent", "status")

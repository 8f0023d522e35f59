"""Shared lazy inputs of the jobs: raw events through each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators.cleaning import clean_events
from parcelcast.operators.features import build_training_features
from parcelcast.operators.labels import build_labeled_dataset
from parcelcast.sources.schemas import EVENT_LINES_SCHEMA, SCORE_REQUESTS_SCHEMA, SHIPMENT_EVENTS_SCHEMA
from parcelcast.sources.tables import read_table


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone: shipment events with the declared event schema."""
    return _typed(read_table(spark, data_dir, "shipment_events"), SHIPMENT_EVENTS_SCHEMA)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "event_lines"), EVENT_LINES_SCHEMA)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "score_requests"), SCORE_REQUESTS_SCHEMA)


def processed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(raw_events(spark, data_dir))


def analytics_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_features(processed_events(spark, data_dir))


def labeled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labeled_dataset(analytics_events(spark, data_dir))

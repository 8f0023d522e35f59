"""Zones, landed tables and the order state while jobs fail, restart and rewrite them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from parcelcast.sources.schemas import EVENT_LINES_SCHEMA
from parcelcast.sources.zones import read_zone, write_zone

NOW = {"availableNow": True}
T0 = dt.datetime(2025, 11, 1)


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_a_zone_is_replaced_only_when_the_new_one_is_whole(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_zone(spark, scratch, "processed")
    write_zone(spark.range(5), scratch, "processed")
    old = read_zone(spark, scratch, "processed")
    failing = spark.range(5, 100, numPartitions=4).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        write_zone(failing, scratch, "processed")
    assert ids(read_zone(spark, scratch, "processed")) == [0, 1, 2, 3, 4]
    # A zone rebuilt from itself, while an earlier reader goes on.
    write_zone(read_zone(spark, scratch, "processed").where("id > 2"), scratch, "processed")
    assert ids(read_zone(spark, scratch, "processed")) == [3, 4] and ids(old) == [0, 1, 2, 3, 4]


def _lines(spark, landing, first_id, lines):
    rows = [(first_id + i, f"f{first_id}", i + 1, T0, s) for i, s in enumerate(lines)]
    spark.createDataFrame(rows, EVENT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

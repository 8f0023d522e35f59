"""Carriers compared, predictions explained and events curated."""

import math

import pytest
from pyspark.sql import functions as F
from parcelcast.operators import training
from parcelcast.operators.cleaning import curate_events
from parcelcast.plans import zones
from parcelcast.plans.inputs import labeled_events, raw_events


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    """Training rows of complete events, so that no far outlier hides the small terms."""
    rows = training.model_input_matrix(labeled_events(spark, sf_small)).where("distance_proxy < 5000").cache()
    return training.fit_linear(rows), rows


def test_curated_values(spark):
    # Made-up events, most with one odd value.
    good = ("MIAMI", "93612", 2.0, "UPS", "2025-11-21T10:00:00")
    change = lambda **new: tuple(new.get(n, v) for n, v in zip(("warehouse", "zip", "weight", "carrier", "time"), good))
    cases = [
        (change(warehouse=" san jose ", carrier="fedex"), ("SAN_JOSE", "93612", 2.0, "FEDEX", None)), (change(zip=" 93612-0417 "), ("MIAMI", "93612", 2.0, "UPS", None)),
        (change(warehouse="SAN_JOSÉ", zip=None), (None, None, 2.0, "UPS", "warehouse")), (change(carrier="UNKNOWN"), ("MIAMI", "93612", 2.0, None, "carrier")),
        (change(zip="00000"), ("MIAMI", None, 2.0, "UPS", "customer_zip")), (change(zip="936120"), ("MIAMI", None, 2.0, "UPS", "customer_zip")),
        (change(weight=float("nan"), time="x"), ("MIAMI", "93612", None, "UPS", "weight_kg")), (change(weight=float("inf")), ("MIAMI", "93612", None, "UPS", "weight_kg")),
        (change(time="yesterday"), ("MIAMI", "93612", 2.0, "UPS", "event_ts")),
    ]
    schema = "event_id long, warehouse string, customer_zip string, weight_kg double, carrier string, event_time string"
    df = spark.createDataFrame([(i, *sent) for i, (sent, _) in enumerate(cases)] * 2, schema).withColumns({"order_id": F.lit(None).cast("string"), "landed_at": F.lit(None).cast("timestamp")})
    found = curate_events(df).orderBy("event_id").select("warehouse", "customer_zip", "weight_kg", "carrier", "reject_reason").collect()
    assert [tuple(r) for r in found] == [expected for _, expected in cases]


def test_curating_again_changes_nothing(spark, sf_small, scratch):
    curated = zones.curate_events(spark, sf_small, f"{scratch}/events")
    assert curated.count() == raw_events(spark, sf_small).select("event_id").distinct().count()
    again = curate_events(curated.withColumn("event_time", F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))).select(curated.columns)
    assert sorted(again.collect(), key=str) == sorted(curated.collect(), key=str)
    stored = spark.read.parquet(f"{scratch}/events")
    assert stored.where("(status = 'accepted') != (reject_reason IS NULL) OR (status = 'quarantine') != (sent IS NOT NULL)").count() == 0

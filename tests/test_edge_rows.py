"""The twelve edge rows: every weight threshold, every weekday, NULLs,
unparsable values, offsets, and the documented sample requests."""

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.cleaning import clean_events
from parcelcast.operators.features import build_training_features
from parcelcast.operators.labels import build_labeled_dataset, label_terms

EDGE_ROWS = [
    (1, "NEW_YORK", "95123", 3.5, "UPS", "2025-11-21T11:30:00"),
    (2, "NEW_YORK", "91345", 4.8, "UPS", "2025-11-18T13:00:00"),
    (3, "NEW_YORK", "95123", 3.4, "UPS", "2025-11-20T09:15:54"),
    (4, "SAN_JOSE", "95000", 0.0, "FEDEX", "2025-11-22T00:00:00"),
    (5, "MIAMI", "90000", 1.0, "DHL", "2025-11-23T23:59:59.999999"),
    (6, "DALLAS", "99999", 2.0, "USPS", "2025-11-17T08:00:00"),
    (7, "LOS_ANGELES", "94085", 5.0, "UPS", "2025-11-18T13:00:00Z"),
    (8, "MIAMI", "95010", 7.0, "FEDEX", "2025-11-22T23:30:00-05:00"),
    (9, "SAN_JOSE", "94990", 8.0, "DHL", "2025-11-19T12:00:00"),
    (10, None, None, 10.0, None, "2025-11-20T12:00:00"),
    (11, "MIAMI", "95001", None, "ups", "not-a-time"),
    (12, "MIAMI", "95123-4567", 10.5, "UPS", "2025-11-21T11:30:00"),
]

# row: weight_bucket, distance_proxy, is_heavy, is_east_coast, event_hour, event_dayofweek, base
TRAINING = {
    1: ("light", 123, False, True, 11, 6, 164.4),
    2: ("light", 3655, False, True, 13, 3, 4755.6),
    3: ("light", 123, False, True, 9, 5, 164.4),
    4: ("very_light", 0, False, False, 0, 7, 3.4),
    5: ("light", 5000, False, True, 23, 1, 6503.8),
    6: ("light", 4999, False, False, 8, 2, 6502.9),
    7: ("medium", 915, False, False, 13, 3, 1194.1),
    8: ("medium", 10, False, True, 4, 1, 17.4),
    9: ("medium", 10, True, False, 12, 4, 18.3),
    10: ("heavy", 95000, True, False, 12, 5, 123505.6),
    11: ("heavy", 1, None, True, None, None, 6.5),
    12: ("heavy", None, True, True, 11, 6, None),
}

# row: weight_bucket, distance, is_heavy, is_east_coast, carrier_code, warehouse_code, hour, weekday
SERVING = {
    1: ("medium", 23, 0, 1, 0, 0, 11, 4),
    2: ("medium", 45, 0, 1, 0, 0, 13, 1),
    3: ("medium", 23, 0, 1, 0, 0, 9, 3),
    4: ("light", 0, 0, 0, 1, 3, 0, 5),
    5: ("light", 0, 0, 1, 2, 2, 23, 6),
    6: ("light", 99, 0, 0, None, None, 8, 0),
    7: ("medium", 85, 0, 0, 0, 1, 13, 1),
    8: ("heavy", 10, 1, 1, 1, 2, 23, 5),
    9: ("heavy", 90, 1, 0, 2, 3, 12, 2),
}


@pytest.fixture(scope="module")
def raw(spark):
    schema = "event_id bigint, warehouse string, customer_zip string, weight_kg double, carrier string, event_time string"
    df = spark.createDataFrame(EDGE_ROWS, schema)
    return df.withColumn("order_id", F.concat(F.lit("E"), F.col("event_id").cast("string")))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_training_features_and_label(spark, raw, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        labeled = build_labeled_dataset(build_training_features(clean_events(raw)))
        terms = {r.event_id: r for r in label_terms(labeled).collect()}
        got = {r.event_id: r for r in labeled.collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for row, (bucket, dist, heavy, east, hour, dow, base) in TRAINING.items():
        r = got[row]
        assert (r.weight_bucket, r.distance_proxy, r.is_heavy, r.is_east_coast, r.event_hour, r.event_dayofweek) == (
            bucket, dist, heavy, east, hour, dow), row
        if base is None:
            assert r.delivery_days is None
        else:
            assert base - 1e-9 <= r.delivery_days < base + 0.7 + 1e-9, row
            assert abs(terms[row].base - base) < 1e-9
    assert got[10].warehouse == "UNKNOWN" and got[10].carrier == "UNKNOWN" and got[10].customer_zip == "00000"
    assert got[1].carrier_encoded == 1706285187 and got[1].warehouse_encoded == 1931924830


def test_build_features_dispatch(spark, raw):
    from parcelcast.operators.features import build_features

    schema = "request_id bigint, order_id string, warehouse string, customer_zip string, weight_kg string, carrier string, event_time string"
    rows = [(i, f"E{i}", wh, z, None if w is None else str(w), c, t) for i, wh, z, w, c, t in EDGE_ROWS]
    served = {r.request_id: r for r in build_features(spark.createDataFrame(rows, schema), "serving").collect()}
    for row, exp in SERVING.items():
        r = served[row]
        assert (r.weight_bucket, r.distance_proxy, r.carrier_encoded, r.event_dayofweek) == (exp[0], exp[1], exp[4], exp[7])
    assert served[1].weight_kg == 3.5
    trained = build_features(clean_events(raw), "training").columns
    assert trained[-10:] == ["event_ts", "event_date", "event_hour", "event_dayofweek", "weight_bucket",
                             "distance_proxy", "is_heavy", "is_east_coast", "carrier_encoded", "warehouse_encoded"]

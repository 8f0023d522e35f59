"""Column functions on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F
from parcelcast.functions.labels import keyed_uniform
from parcelcast.functions.timeparse import parse_event_time, time_form, utc_text
from parcelcast.functions.features import distance_proxy


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_event_time_grammar(spark):
    cases = {
        "2025-11-18T10:00:00": dt.datetime(2025, 11, 18, 10),
        "2025-11-18T10:00": dt.datetime(2025, 11, 18, 10),
        "2025-11-18 10:00:00.123456": dt.datetime(2025, 11, 18, 10, 0, 0, 123456),
        "2025-11-18": dt.datetime(2025, 11, 18),
        "2025-11-18T10:00Z": dt.datetime(2025, 11, 18, 10),
        "2025-11-18T10:00:00-05:00": dt.datetime(2025, 11, 18, 15),
        "2025-11-18T10:00:00+01:00": dt.datetime(2025, 11, 18, 9),
        "2025-11-18T10:00:00.1234567": None,
        "2025-11-31T08:00:00": None,
        "2025-13-01T10:00:00": None,
        "2025-02-29": None,
        "2025-11-18T24:00:00": None,
        " 2025-11-18T10:00:00": None,
        "2025-11-18T10": None,
        "2025": None,
        "2025-1-8": None,
        "2025/11/18 10:00": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    got = _one(spark, list(cases), parse_event_time)
    assert got == list(cases.values())


def test_time_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-11-18T23:30:00",)], "v string")
        r = df.select(utc_text(parse_event_time(F.col("v"))).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.t == "2025-11-18 23:30:00"


def test_time_forms(spark):
    cases = {
        None: "null", "2025-11-18": "date_only", "2025-11-18T10:00:00.5Z": "utc_z", "2025-11-18T10:00:00+01:00": "offset",
        "2025-11-18 10:00:00": "space_separated", "2025-11-18T10:00:00.123": "fraction",
        "2025-11-18T10:00:00": "seconds", "2025-11-18T10:00": "other", "junk": "other",
    }
    assert _one(spark, list(cases), time_form) == list(cases.values())


def test_keyed_uniform_matches_md5_formula(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"))
    a = df.select(keyed_uniform("k", "noise:42").alias("u"),
                  (F.conv(F.substring(F.md5(F.concat(F.lit("noise:42:"), F.col("k").cast("string"))), 1, 8), 16, 10)
                   .cast("double") / 4294967296).alias("ref"))
    rows = a.collect()
    assert all(r.u == r.ref and 0 <= r.u < 1 for r in rows)
    again = df.repartition(7).select(keyed_uniform("k", "noise:42").alias("u")).agg(F.sum("u")).first()[0]
    assert abs(again - sum(r.u for r in rows)) < 1e-9


def test_schema_inference_on_lines(spark, scratch):
    from parcelcast.sources.tables import read_events_json

    # JSON lines made up for the test: a quoted weight turns the inferred
    # weight column into text, and a cut-off line lands in _corrupt_record.
    path = f"{scratch}/lines"
    spark.createDataFrame(
        [('{"order_id": "O1", "weight_kg": 1.5, "dims_cm": [1, 2]}',), ('{"order_id": "O2", "weight_kg": "2.5"}',), ('{"order_id": "O3"',)],
        "line string",
    ).coalesce(1).write.text(path)
    inferred = read_events_json(spark, path, schema=None)
    types = dict(inferred.dtypes)
    assert types["weight_kg"] == "string" and types["dims_cm"] == "array<bigint>" and "_corrupt_record" in types
    declared = read_events_json(spark, path).orderBy("order_id").collect()
    assert [r.weight_kg for r in declared] == [None, 1.5, None]


def test_text_with_a_final_newline_is_no_time(spark):
    row = spark.createDataFrame([("2025-11-01T10:00:00\n",)], "t string").select(parse_event_time("t").alias("t"), time_form("t").alias("form")).first()
    assert row["t"] is None and row["form"] not in ("seconds", "fraction")

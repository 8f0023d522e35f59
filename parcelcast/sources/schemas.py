"""Declared schemas of the raw inputs and the zones."""

from __future__ import annotations

from pyspark.sql import types as T

# One JSON event as the sender writes it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("customer_zip", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Raw zone: events with the sender's id and the landing time.
SHIPMENT_EVENTS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType())]
    + list(EVENT_SCHEMA.fields)
    + [T.StructField("landed_at", T.TimestampType())]
)

# Landed line stream: one row per text line of a landing file.
EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Requests to predict delivery days, weight as typed by the client.
SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("customer_zip", T.StringType()),
        T.StructField("weight_kg", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# State table of each order's latest event.
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("customer_zip", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

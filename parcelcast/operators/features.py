"""Feature sets: training (analytics zone) and serving (request path)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.config import ServingFeatureParams, TrainingFeatureParams
from parcelcast.functions import features as tf
from parcelcast.functions import serving as sv
from parcelcast.functions.timeparse import calendar_parts, offset_suffix, parse_event_time, wall_clock_parts
from parcelcast.functions.validation import parse_weight_text

def training_feature_columns(
    weight="weight_kg", zip_text="customer_zip", warehouse="warehouse", carrier="carrier", event_time="event_time",
    p: TrainingFeatureParams = TrainingFeatureParams(), ts=None,
) -> dict:
    """The ten training feature expressions, in analytics-zone order.

    `ts` may name an already computed event_ts column.
    """
    ts = parse_event_time(event_time) if ts is None else ts
    cal = calendar_parts(ts)
    return {
        "event_ts": ts,
        "event_date": cal["event_date"],
        "event_hour": cal["event_hour"],
        "event_dayofweek": cal["event_dayofweek"],
        "weight_bucket": tf.weight_bucket(weight, p),
        "distance_proxy": tf.distance_proxy(zip_text, p),
        "is_heavy": tf.heavy_flag(weight, p),
        "is_east_coast": tf.east_coast_flag(warehouse, p),
        "carrier_encoded": tf.hash_encode(carrier),
        "warehouse_encoded": tf.hash_encode(warehouse),
    }


def build_training_features(events: DataFrame, p: TrainingFeatureParams = TrainingFeatureParams()) -> DataFrame:
    """Analytics zone: processed events plus the training feature set.

    Narrow projections only; never fails on an unparsable time or ZIP.  The
    offset suffix and then event_ts are computed as their own columns, so the
    regular expressions run once per row; Catalyst keeps these projections
    apart because inlining them would repeat non-trivial work.
    """
    staged = events.withColumn("_tz", offset_suffix("event_time"))
    staged = staged.withColumn("_ts", parse_event_time("event_time", F.col("_tz")))
    cols = training_feature_columns(p=p, ts=F.col("_ts"))
    return staged.select(*events.columns, *[c.alias(n) for n, c in cols.items()])


def serving_feature_columns(
    weight_text="weight_kg", zip_text="customer_zip", warehouse="warehouse", carrier="carrier", event_time="event_time",
    p: ServingFeatureParams = ServingFeatureParams(),
) -> dict:
    """The serving feature expressions from request text fields."""
    w = parse_weight_text(F.col(weight_text) if isinstance(weight_text, str) else weight_text)
    wall = wall_clock_parts(event_time)
    return {
        "weight_kg": w,
        "distance_proxy": sv.serving_distance_proxy(zip_text, p),
        "is_heavy": sv.serving_heavy_flag(w, p),
        "is_east_coast": sv.serving_east_coast_flag(warehouse, p),
        "carrier_encoded": sv.dictionary_encode(carrier, p.carrier_codes),
        "warehouse_encoded": sv.dictionary_encode(warehouse, p.warehouse_codes),
        "event_hour": wall["event_hour"],
        "event_dayofweek": wall["event_dayofweek"],
        "weight_bucket": sv.serving_weight_bucket(w, p),
    }


def build_serving_feature_frame(requests: DataFrame, p: ServingFeatureParams = ServingFeatureParams()) -> DataFrame:
    """Request rows with the serving feature set; weight_kg becomes the number
    read from the client's text (NULL when it is not a finite number)."""
    cols = serving_feature_columns(p=p)
    others = [c for c in requests.columns if c not in cols]
    return requests.select(*others, *[c.alias(n) for n, c in cols.items()])


def build_features(events: DataFrame, feature_set: str = "training") -> DataFrame:
    """Add the named feature set: 'training' (analytics zone definitions) or
    'serving' (the request path's definitions)."""
    if feature_set == "training":
        return build_training_features(events)
    if feature_set == "serving":
        return build_serving_feature_frame(events)
    raise ValueError("feature_set must be 'training' or 'serving'")

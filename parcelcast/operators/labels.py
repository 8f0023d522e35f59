"""Model zone: the synthetic delivery_days label and its audit terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.config import LabelParams
from parcelcast.functions import labels as lb


def build_labeled_dataset(features: DataFrame, key: str = "event_id", p: LabelParams = LabelParams()) -> DataFrame:
    """Analytics rows plus delivery_days; the separate terms are not kept.

    The noise is a function of `key` alone, so copies of an event share a
    label and the label is identical on every rerun and partitioning.
    """
    return features.withColumn("delivery_days", lb.delivery_days(key, p=p))


def label_terms(labeled: DataFrame, key: str = "event_id", p: LabelParams = LabelParams()) -> DataFrame:
    """Per row: the four effects, the noise-free base and the noise."""
    w = lb.weight_effect("weight_kg", p)
    c = lb.carrier_effect("carrier", p)
    d = lb.distance_effect("distance_proxy", p)
    dow = lb.weekday_effect("event_dayofweek", p)
    base = F.lit(p.base) + w + c + d + dow
    return labeled.select(
        key,
        w.alias("w_effect"),
        c.alias("c_effect"),
        d.alias("d_effect"),
        dow.alias("dow_effect"),
        base.alias("base"),
        (F.col("delivery_days") - base).alias("noise"),
    )

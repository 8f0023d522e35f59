"""Terms of the synthetic delivery_days label and keyed uniforms.

The label noise and the holdout split must not change with partitioning,
reruns or cluster size, so both are uniforms derived from a hash of the event
id with a salt of their own (different salts keep the holdout independent of
the noise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.config import LabelParams


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(key: Column | str, salt: str) -> Column:
    """Uniform double on [0, 1) that depends only on (salt, key).

    The first 32 bits of md5('<salt>:<key>') divided by 2^32.  Any SQL engine
    with md5 can reproduce the value, so labels and splits can be audited
    outside Spark.
    """
    text = F.concat(F.lit(salt + ":"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def weight_effect(weight: Column | str, p: LabelParams = LabelParams()) -> Column:
    w = _col(weight)
    (e1, e2, e3), (v1, v2, v3, v4) = p.weight_edges, p.weight_effects
    return F.when(w < e1, v1).when(w < e2, v2).when(w < e3, v3).otherwise(v4)


def carrier_effect(carrier: Column | str, p: LabelParams = LabelParams()) -> Column:
    c = _col(carrier)
    out = None
    for name, value in p.carrier_effects:
        out = F.when(c == name, F.lit(value)) if out is None else out.when(c == name, F.lit(value))
    return out.otherwise(F.lit(p.carrier_default))


def distance_effect(distance: Column | str, p: LabelParams = LabelParams()) -> Column:
    """Distance times the rate; the only term that can be NULL."""
    return _col(distance) * F.lit(p.distance_rate)


def weekday_effect(dayofweek: Column | str, p: LabelParams = LabelParams()) -> Column:
    return F.when(_col(dayofweek).isin(*p.slow_days), F.lit(p.slow_effect)).otherwise(F.lit(p.normal_effect))


def label_noise(key: Column | str, p: LabelParams = LabelParams()) -> Column:
    """Uniform noise on [0, noise_scale), a function of the key alone."""
    return keyed_uniform(key, p.noise_salt) * F.lit(p.noise_scale)


def label_base(
    weight: Column | str,
    carrier: Column | str,
    distance: Column | str,
    dayofweek: Column | str,
    p: LabelParams = LabelParams(),
) -> Column:
    """Noise-free label, the terms added left to right."""
    return (
        F.lit(p.base)
        + weight_effect(weight, p)
        + carrier_effect(carrier, p)
        + distance_effect(distance, p)
        + weekday_effect(dayofweek, p)
    )


def delivery_days(
    key: Column | str,
    weight: Column | str = "weight_kg",
    carrier: Column | str = "carrier",
    distance: Column | str = "distance_proxy",
    dayofweek: Column | str = "event_dayofweek",
    p: LabelParams = LabelParams(),
) -> Column:
    """The label: base + weight + carrier + distance + weekday effects + noise."""
    return label_base(weight, carrier, distance, dayofweek, p) + label_noise(key, p)

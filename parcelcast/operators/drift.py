"""How far requests have moved from the data that a model was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES
from parcelcast.operators.totals import running_totals

#: Inputs whose values are codes without an order.
CODE_FEATURES = ("carrier_encoded", "warehouse_encoded")


def long_form(rows: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """How often each value of each input occurs: *keys, feature, value, n."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def drift_by_group(training: DataFrame, rows: DataFrame, key: str, codes: Sequence[str] = CODE_FEATURES) -> DataFrame:
    """Per group of `rows` and model input: n_requests, and drift, the distance between the
    input's distributions in the group and in `training`.

    For codes, it is half the summed difference of the codes' shares; for numbers, the
    largest difference between the shares of rows up to any value.  Between two values of a
    group its own share doesn't change, and that of the training rows only grows.  The
    largest difference thus lies at one of the group's values or just below it, and
    only these are looked up.  Drift is NULL without training rows.
    """
    wanted = long_form(rows, [key])
    learned = long_form(training)
    # Values that only requests have get a count of 0, and so a place among the others.
    values = learned.unionByName(wanted.select("feature", "value", F.lit(0).cast("long").alias("n")).distinct())
    known = running_totals(values.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"]).select(
        "feature", "value", F.col("n").alias("t_n"), F.col("upto").alias("t_upto"), F.col("total").alias("t_total"))
    both = running_totals(wanted, [key, "feature"]).join(known, ["feature", "value"])
    share = F.col("n") / F.col("total")
    learned_share = F.when(F.col("t_total") > 0, F.col("t_n") / F.col("t_total"))
    at = F.abs(F.col("upto") / F.col("total") - F.col("t_upto") / F.col("t_total"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("total") - (F.col("t_upto") - F.col("t_n")) / F.col("t_total"))
    return both.groupBy(key, "feature").agg(
        F.max("total").alias("n_requests"),
        F.max(F.when(F.col("t_total") > 0, F.greatest(at, below))).alias("_gap"),
        # Codes that the group lacks count with their whole share.
        ((F.sum(F.abs(share - learned_share)) + 1 - F.sum(learned_share)) / 2).alias("_difference"),
    ).select(key, "feature", "n_requests", F.when(F.col("feature").isin(*codes), F.col("_difference")).otherwise(F.col("_gap")).alias("drift"))

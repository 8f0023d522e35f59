"""Exact distributed quantiles against numpy, with and without window refinement."""

import numpy as np
import pandas as pd
import pytest

from parcelcast.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("max_window", [1_000_000, 300, 40])
def test_matches_numpy(spark, max_window):
    rng = np.random.default_rng(7)
    n = 6000
    # One hot group holding a third of the rows, heavy ties, NaN and NULL values.
    g = np.where(rng.random(n) < 1 / 3, "hot", rng.choice(["a", "b", "c", "d"], n))
    x = np.round(rng.standard_t(2, n), 1)
    pdf = pd.DataFrame({"g": g, "x": x})
    pdf.loc[::11, "x"] = np.nan
    df = spark.createDataFrame(pdf).union(spark.createDataFrame([("a", None)], "g string, x double"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, ["g"], names, max_window=max_window).collect()}
    for key, sub in pdf.dropna().groupby("g"):
        exp = np.quantile(sub.x.to_numpy(), probs)
        assert got[key].n == len(sub)
        assert np.allclose([got[key][nm] for nm in names], exp, rtol=1e-12, atol=1e-12), key


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", None)], "g string, x double")
    rows = {r.g: r for r in exact_quantiles(df, "x", [0.5], ["g"]).collect()}
    assert rows["a"].p50 == 5.0 and rows["a"].n == 1
    assert "b" not in rows


def test_null_group_key_is_a_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, x double")
    rows = {r.g: r for r in exact_quantiles(df, "x", [0.5], ["g"], max_window=1).collect()}
    assert rows[None].p50 == 2.0 and rows[None].n == 2 and rows["a"].p50 == 2.0


def test_frequent_value_with_close_neighbours_is_isolated(spark):
    # 19,900 equal values among 100 others.  Refinement ends only when every window holds one
    # value or at most max_window rows, so an answer means that the value got a window of its own.
    values = [5.0] * 19_900 + [5 + (i - 50) / 1e6 for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.001, 0.5, 0.999]
    out = exact_quantiles(df, "x", probs, max_window=500)
    row = out.first()
    assert np.allclose([row[1], row[2], row[3]], np.quantile(values, probs), rtol=0, atol=1e-12)


def test_more_values_than_a_task_sorts_need_no_more_passes(spark):
    df = spark.createDataFrame([(float(i * i),) for i in range(3000)], "x double")
    jobs = []
    for max_window in (1_000_000, 20):
        group = f"quantiles-{max_window}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert exact_quantiles(df, "x", [0.5], max_window=max_window).first().p50 == (1499**2 + 1500**2) / 2
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    assert jobs[1] <= jobs[0] + 2

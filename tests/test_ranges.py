"""Delivery ranges from quantile functions."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET
from parcelcast.operators.ranges import fit_quantiles, predict_range
from parcelcast.operators.training import holdout_split, model_input_matrix
from parcelcast.plans.inputs import labeled_events, score_requests


def cost(y, predicted, q):
    return np.maximum(q * (y - predicted), (q - 1) * (y - predicted)).sum()


@pytest.mark.parametrize("seed", [1, 2])
def test_cost_is_near_the_least(spark, seed):
    """Some best function passes through as many rows as it has numbers, so trying all
    triples of rows finds the least cost."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=40), 1e9 * rng.integers(0, 3, 40)])
    y = 3 * x[:, 0] + 2e-9 * x[:, 1] + rng.exponential(size=40) * (1 + abs(x[:, 0]))
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")
    full = np.column_stack([np.ones(40), x[:, 0], x[:, 1] / 1e9])
    for q, fit in zip((0.05, 0.95), fit_quantiles(rows, (0.05, 0.95), ("a", "b"), "y")):
        lines = (np.linalg.solve(full[list(t)], y[list(t)]) for t in itertools.combinations(range(40), 3) if abs(np.linalg.det(full[list(t)])) > 1e-9)
        least = min(cost(y, full @ line, q) for line in lines)
        found = fit.mean_label + (x - np.array(fit.means)) @ np.array(fit.coefficients)
        assert least * (1 - 1e-9) <= cost(y, found, q) <= 1.01 * least


def test_ranges_hold_for_nine_in_ten(spark, sf_small):
    rows = holdout_split(model_input_matrix(labeled_events(spark, sf_small))).where("split = 'train'").select(*MODEL_FEATURES, TARGET).cache()
    low, high = fit_quantiles(rows, (0.05, 0.95))
    inside = F.col(TARGET).between(F.least(low.prediction(), high.prediction()), F.greatest(low.prediction(), high.prediction()))
    assert 0.85 <= rows.agg(F.avg(inside.cast("int"))).first()[0] <= 0.95
    found = predict_range(score_requests(spark, sf_small), (low, high))
    assert found.where("earliest_days <= latest_days").count() == found.count() > 300


def test_no_rows_and_equal_labels(spark, sf_small):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (2.0, 5.0)], "a double, y double")
    assert fit_quantiles(rows.where("a > 9"), (0.05, 0.95), ("a",), "y") is None
    assert [f.mean_label for f in fit_quantiles(rows, (0.05, 0.95), ("a",), "y")] == [5.0, 5.0]
    assert predict_range(score_requests(spark, sf_small), None).where("earliest_days IS NOT NULL").count() == 0


def test_the_input_is_read_a_few_times_however_many_passes_a_fit_takes(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(500).selectExpr("cast(id % 17 AS double) AS a", "id % 17 * 3 + pow(id % 29, 2) AS y").mapInArrow(counted, "a double, y double")
    assert len(fit_quantiles(rows, (0.05, 0.95), ("a",), "y")) == 2
    assert 500 <= read.value <= 5 * 500

"""Weekly models, drift and follow-up against direct computations."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET
from parcelcast.operators.drift import CODE_FEATURES, drift_by_group
from parcelcast.operators.followup import next_event
from parcelcast.operators.least_squares import grouped_moments
from parcelcast.operators.totals import running_totals
from parcelcast.plans import retraining

T0 = dt.datetime(2025, 11, 3)


@pytest.fixture(scope="module")
def weekly(spark, sf_small):
    return retraining.rows_by_landing_week(spark, sf_small).cache()


def direct_fit(rows):
    """Coefficients of a fit on centred and scaled inputs, by singular values."""
    x, y = rows[:, :-1], rows[:, -1]
    centre, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    coefficients = np.linalg.lstsq((x - centre) / scale, y - y.mean(), rcond=1e-9)[0] / scale
    return lambda z: y.mean() + (z - centre) @ coefficients


def test_weekly_retraining_equals_direct_fits(spark, weekly, scratch):
    found = list(retraining.retrain_by_week(weekly, os.path.join(scratch, "all")))
    rows = defaultdict(list)
    for r in weekly.select("week", *MODEL_FEATURES, TARGET).collect():
        rows[r[0]].append(r[1:])
    weeks, champion = sorted(rows), None
    promoted = []
    for i, (week, n_train, n_test, new, old, better) in enumerate(found, 1):
        earlier, test = np.array([r for w in weeks[:i] for r in rows[w]]), np.array(rows[week])
        assert (week, n_train, n_test) == (weeks[i], len(earlier), len(test))
        challenger = direct_fit(earlier)
        error = lambda fit: np.abs(fit(test[:, :-1]) - test[:, -1]).mean()
        assert math.isclose(new, error(challenger), rel_tol=1e-5)
        assert old is None if champion is None else math.isclose(old, error(champion), rel_tol=1e-5)
        assert better == (old is None or new < old)
        if better:
            champion = challenger
            promoted.append(week)
    assert len(found) == len(weeks) - 1 and list(retraining.load_weekly_models(spark, os.path.join(scratch, "all", "models"))) == promoted
    # Events that land later change no earlier row.
    part = list(retraining.retrain_by_week(weekly.where(F.col("week") <= F.lit(weeks[3])), os.path.join(scratch, "part")))
    assert [r[:3] + r[5:] for r in part] == [r[:3] + r[5:] for r in found[:3]]


def test_merged_moments_equal_those_of_all_rows(weekly):
    parts = list(grouped_moments(weekly, "week").values())
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.merge(part)
    whole, = grouped_moments(weekly.withColumn("all", F.lit(1)), "all").values()
    assert merged.n == whole.n and np.allclose(merged.means, whole.means, rtol=1e-9)
    scale = np.sqrt(np.outer(np.diag(whole.products), np.diag(whole.products)))
    assert np.abs((merged.products - whole.products) / scale).max() < 1e-9


def test_running_totals(spark):
    rng = random.Random(3)
    rows = {(rng.choice("ab"), float(v)): rng.randrange(5) for v in range(300)}
    df = spark.createDataFrame([(*k, n) for k, n in rows.items()], "k string, value double, n long").repartition(4)
    for r in running_totals(df, ["k"]).collect():
        assert r["upto"] == sum(n for (k, v), n in rows.items() if k == r["k"] and v <= r["value"])
        assert r["total"] == sum(n for (k, _), n in rows.items() if k == r["k"])


def test_drift_equals_plain_python(spark):
    rng = random.Random(4)
    row = lambda shift: tuple(float(rng.choice([0, 0, 1, 2, 5]) + shift * rng.randrange(3)) for _ in MODEL_FEATURES)
    training, rows = [row(0) for _ in range(200)], [(g, *row(g)) for g in range(3) for _ in range(30 + g)]
    schema = ", ".join(f"{f} double" for f in MODEL_FEATURES)
    frame = spark.createDataFrame(training, schema)
    asked = spark.createDataFrame(rows + [(9, *training[0])] , f"g int, {schema}").union(frame.select(F.lit(7), "*"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in drift_by_group(frame, asked, "g").collect()}
    groups = defaultdict(list)
    for g, *values in [*rows, (9, *training[0]), *((7, *t) for t in training)]:
        groups[g].append(values)
    assert len(found) == 8 * len(groups)
    for g, some in groups.items():
        for i, feature in enumerate(MODEL_FEATURES):
            a, b = Counter(r[i] for r in some), Counter(t[i] for t in training)
            share = lambda c, v: sum(n for x, n in c.items() if x <= v) / c.total()
            if feature in CODE_FEATURES:
                expected = sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2
            else:
                expected = max(abs(share(a, v) - share(b, v)) for v in a | b)
            n, drift = found[g, feature]
            assert n == len(some) and math.isclose(drift, expected, abs_tol=1e-12)
            assert g != 7 or drift == 0
    assert {r["drift"] for r in drift_by_group(frame.limit(0), asked, "g").collect()} == {None}


def test_next_event_equals_plain_python(spark):
    rng = random.Random(6)
    at = lambda: T0 + dt.timedelta(hours=6 * rng.randrange(60))
    requests = [(i, rng.choice(["a", "b", "c", None]), at()) for i in range(200)]
    events = [(rng.randrange(40), rng.choice(["a", "a", "b", None]), at()) for _ in range(60)]
    events = [(i, k, t, float(i)) for i, k, t in events] + [(99, "a", None, 0.0)]
    asked = spark.createDataFrame(requests, "request_id int, k string, asked timestamp")
    shipped = spark.createDataFrame(events + events[:20], "id int, k string, at timestamp, days double")
    found = {r["request_id"]: r["next"] and tuple(r["next"]) for r in next_event(asked, shipped, "k", "asked", "at", "id", F.col("days")).collect()}
    assert found == {
        i: min(((t, e, d) for e, key, t, d in events if k is not None and key == k and t and t >= asked_at), default=None) for i, k, asked_at in requests}


def test_models_serve_from_the_week_after_their_promotion(spark, weekly):
    fit = grouped_moments(weekly.withColumn("all", F.lit(1)), "all")[1].fit()
    rows = weekly.limit(1).crossJoin(spark.range(5)).withColumn("received_at", F.lit(T0) + F.make_interval(days=F.col("id").cast("int") * 7))
    models = {dt.date(2025, 11, 3): fit, dt.date(2025, 11, 17): fit}
    served = retraining.predict_in_service(rows, models).orderBy("received_at").select("model_week", "predicted", fit.prediction().alias("p")).collect()
    assert [r[0] for r in served] == [None, dt.date(2025, 11, 3), dt.date(2025, 11, 3), dt.date(2025, 11, 17), dt.date(2025, 11, 17)]
    assert served[0]["predicted"] is None and all(math.isclose(r["predicted"], r["p"]) for r in served[1:])
    assert retraining.predict_in_service(rows, {}).where("predicted IS NOT NULL OR model_week IS NOT NULL").count() == 0

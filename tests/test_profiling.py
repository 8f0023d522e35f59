"""Profiles on small frames with empty, all-NULL, NaN and tied columns, against pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from parcelcast.operators import profiling


def _frame(spark):
    rows = [
        (1, 1.5, None, "b", True, dt.date(2025, 11, 1), dt.datetime(2025, 11, 1, 3, 4, 5, 600000)),
        (2, float("nan"), None, "a", False, dt.date(2025, 11, 1), dt.datetime(2025, 11, 1, 3, 4, 5)),
        (3, 2.5, None, "a", None, None, None),
        (4, None, None, "b", True, dt.date(2025, 11, 2), dt.datetime(2025, 11, 1, 3, 4, 5)),
        (5, 10.0, None, None, True, dt.date(2025, 11, 2), None),
    ]
    schema = "id bigint, w double, empty double, s string, flag boolean, d date, ts timestamp"
    return spark.createDataFrame(rows, schema), rows


def test_describe_numeric_matches_pandas(spark):
    df, rows = _frame(spark)
    got = {r.column: r for r in profiling.describe_numeric(df, ["id", "w", "empty"]).collect()}
    for col, values in (("id", [1, 2, 3, 4, 5]), ("w", [1.5, 2.5, 10.0])):
        s = pd.Series(values, dtype="float64")
        r = got[col]
        assert r["count"] == len(s) and math.isclose(r.mean, s.mean()) and math.isclose(r.std, s.std())
        assert [r.min, r.p25, r.p50, r.p75, r.max] == list(np.quantile(s, [0, 0.25, 0.5, 0.75, 1]))
    e = got["empty"]
    assert e["count"] == 0 and all(getattr(e, k) is None for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def test_describe_all_categorical_columns(spark):
    df, _ = _frame(spark)
    got = {r.column: r for r in profiling.describe_all(df).collect()}
    assert list(got) == ["id", "w", "empty", "s", "flag", "d", "ts"]
    assert (got["s"]["count"], got["s"].unique, got["s"].top, got["s"].freq) == (4, 2, "a", 2)  # tie goes to the smaller value
    assert (got["flag"].top, got["flag"].freq, got["flag"].unique) == ("true", 3, 2)
    assert (got["d"].top, got["d"].freq) == ("2025-11-01", 2)
    assert (got["ts"].top, got["ts"].freq, got["ts"]["count"]) == ("2025-11-01 03:04:05", 2, 3)
    assert got["w"]["count"] == 3 and got["w"].top is None


def test_shape_presence_and_missing(spark):
    df, _ = _frame(spark)
    assert profiling.table_shape(df).first().asDict() == {"n_rows": 5, "n_columns": 7}
    present = {r.name: r.n_present for r in profiling.column_info(df).collect()}
    assert present == {"id": 5, "w": 3, "empty": 0, "s": 4, "flag": 4, "d": 4, "ts": 3}
    missing = {r.column: r.n_missing for r in profiling.null_counts(df).collect()}
    assert missing == {"id": 0, "w": 2, "empty": 5, "s": 1, "flag": 1, "d": 1, "ts": 2}


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string")
    num = profiling.describe_numeric(df, ["x"]).first()
    assert num["count"] == 0 and num.p50 is None
    cat = {r.column: r for r in profiling.describe_all(df).collect()}
    assert cat["s"]["count"] == 0 and cat["s"].unique == 0 and cat["s"].top is None

"""Trees grown from histograms, against plain searches."""

import numpy as np
import pandas as pd
import pytest

from parcelcast.operators import forest


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(5)
    table = pd.DataFrame({"a": draw.integers(0, 40, 3000) / 4, "b": draw.normal(size=3000), "c": draw.integers(0, 2, 3000) * 1.0})
    table["y"] = 3 * table.a + (table.b > 0.4) * 20 + table.c + draw.uniform(size=3000) + 1000
    return table, spark.createDataFrame(table).repartition(3)


def _error(values):
    return float(((values - values.mean()) ** 2).sum()) if len(values) else 0.0


def test_every_split_lowers_the_error_most(rows):
    table, df = rows
    nodes = forest.grow(df, "abc", "y", n_trees=1, max_depth=3, max_bins=64).set_index("id")
    cuts = forest.bin_thresholds(df, "abc", 64, len(table))
    assert [len(c) for c in cuts] == [39, 63, 1]

    def follow(i, held):
        node = nodes.loc[i]
        assert node.n == len(held) and node.prediction == pytest.approx(held.y.mean()) and node.impurity == pytest.approx(held.y.var(ddof=0))
        if node.left < 0:
            return 1
        least = min(_error(held.y[held[c] <= t]) + _error(held.y[held[c] > t]) for c, at in zip("abc", cuts) for t in at)
        left = held["abc"[int(node.feature)]] <= node.threshold
        assert _error(held.y[left]) + _error(held.y[~left]) == pytest.approx(least)
        assert node.gain == pytest.approx((_error(held.y) - least) / len(held))
        return 1 + follow(int(node.left), held[left]) + follow(int(node.right), held[~left])

    assert follow(0, table) == len(nodes) == 15


def test_a_tree_is_the_same_however_its_rows_are_dealt(rows, monkeypatch):
    _, df = rows
    whole = forest.grow(df, "abc", "y", n_trees=1, max_depth=4, max_bins=64)
    monkeypatch.setattr(forest, "PART_ROWS", 100)
    dealt = forest.grow(df, "abc", "y", n_trees=1, max_depth=4, max_bins=64)
    pd.testing.assert_frame_equal(whole, dealt, rtol=1e-9)


def test_samples_differ_by_tree_and_are_as_large_as_the_table(rows):
    _, df = rows
    nodes = forest.grow(df, "abc", "y", n_trees=40, max_depth=1, max_bins=64, seed=7)
    sizes = nodes[nodes.id == 0].n
    assert len(sizes) == 40 and sizes.nunique() > 20 and abs(sizes.mean() - 3000) < 50


def test_a_constant_label_gives_one_leaf(spark):
    df = spark.createDataFrame([(float(i), 0.1) for i in range(50)], "a double, y double")
    nodes = forest.grow(df, ["a"], "y", n_trees=2, max_depth=3, max_bins=16, seed=1)
    assert list(nodes.id) == [0, 0] and np.allclose(nodes.prediction, 0.1)


def test_rare_values_after_a_frequent_one_have_bins_of_their_own():
    values = np.arange(100.0)
    counts = np.where(values == 50, 10_000, 1)
    assert list(forest._cuts(values, counts, 40)[-39:]) == [v + 0.5 for v in range(49, 88)]


def test_rows_are_sorted_by_label_and_keep_their_draws(rows):
    table, df = rows
    cuts = forest.bin_thresholds(df, "abc", 64, len(table))
    columns = forest._Columns([len(c) + 1 for c in cuts])
    held = forest._binned(df, "abc", "y", cuts, 1000.0, columns, parts=1, groups=2).toPandas()
    first, second = (forest._Part([block], columns) for _, block in held.groupby("trees"))
    assert np.array_equal(first.labels, np.sort(table.y - 1000)) and np.array_equal(first.labels, second.labels)
    assert np.array_equal(np.sort(first.place), np.arange(len(table)))


def test_rows_reach_the_node_that_the_splits_lead_to(rows):
    table, df = rows
    draw = np.random.default_rng(3)
    cuts = forest.bin_thresholds(df, "abc", 64, len(table))
    columns = forest._Columns([len(c) + 1 for c in cuts])
    held = forest._binned(df, "abc", "y", cuts, 0.0, columns, parts=1, groups=1).toPandas()
    feature = draw.integers(0, 3, (1, 2**7 - 1))
    cut = np.array([[draw.integers(0, len(cuts[f])) for f in feature[0]]], np.uint16)
    reached = np.concatenate([node for _, node, _, _ in forest._Part([held], columns).followed(0, None, forest._copies(), feature[0], cut[0], 7)])
    expected = []
    for row in table.sort_values("y").itertuples():
        node = 0
        for level in range(7):
            at = 2**level - 1 + node
            f = feature[0, at]
            node = 2 * node + (getattr(row, "abc"[f]) > cuts[f][cut[0, at]])
        expected.append(node)
    assert list(reached) == expected

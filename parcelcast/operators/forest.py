"""Regression trees and forests grown level by level from histograms.

Every tree grows at once.  In one pass over the rows, each task sums its rows by tree, node
and bin; the sums of all tasks are added per node, and the split that lowers the squared
error most is chosen there.  Only chosen splits and sums per node reach the driver.

A tree's bootstrap sample is drawn again from its seed in every pass, and a row's node is
found again from the splits so far, so nothing is stored per row and tree.  The result is an
ordinary MLlib model.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.sources.zones import new_run_dir

#: Rows that one task holds at most, at about 24 bytes each.
PART_ROWS = 4_000_000
#: Nodes whose sums travel together.
CHUNK = 16
#: Rows that are followed down a tree together, few enough for the processor's cache.
STRIDE = 16_384
#: Levels that a row descends in one step: their nodes are the bits of a 32-bit number.
LEVELS = 5
#: Means of two branches that differ by a smaller share are equal but for rounding.
ROUNDING = 1e-12


def bin_thresholds(rows: DataFrame, features: Sequence[str], max_bins: int, n_rows: int) -> list[np.ndarray]:
    """Per feature, the values at which a split may cut: bin b holds what is above
    threshold b - 1 and not above threshold b.

    As in MLlib, they come from the counts of values in about max_bins ** 2 rows, or in all
    rows of a smaller table."""
    wanted = max(max_bins**2, 10_000)
    seen = rows if n_rows <= wanted else rows.sample(wanted / n_rows, seed=1)
    pairs = seen.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("feature", "value"))
    counts = pairs.groupBy("feature", "value").count().toArrow().to_pandas().sort_values(["feature", "value"])
    by_feature = dict(list(counts.groupby("feature")))
    return [_cuts(by_feature[i]["value"].to_numpy(), by_feature[i]["count"].to_numpy(), max_bins) for i in range(len(features))]


def _cuts(values: np.ndarray, counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Cuts between neighbouring values: all, or at most max_bins - 1 that share out the rows.

    A value with more than its share leaves bins over, which the values after it get."""
    middle = (values[:-1] + values[1:]) / 2
    middle = np.where(np.isfinite(middle), middle, values[:-1])
    if len(middle) < max_bins:
        return middle
    share = counts.sum() / max_bins
    chosen, target = [], share
    below = counts.cumsum().tolist()
    for i in range(len(middle)):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(i)
            target += share
    return middle[chosen[:max_bins - 1]]


class _Columns:
    """Where each feature's bins are kept.

    Features with few bins share one column of codes: one sum then serves all of them."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes, self.starts = sizes, np.concatenate([[0], np.cumsum(sizes)])
        self.features = _packed(sizes, max(sizes))
        self.shapes = [[sizes[f] for f in group] for group in self.features]
        self.widths = [math.prod(shape) for shape in self.shapes]
        #: Per feature, its column and the bin that each code of the column stands for.
        self.bins = {
            f: (column, bins) for column, (group, shape) in enumerate(zip(self.features, self.shapes))
            for f, bins in zip(group, np.indices(shape).reshape(len(group), -1))}

    def codes(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """One line of codes per column, from the bins of each feature."""
        return np.stack([np.ravel_multi_index([bins[f] for f in group], shape) for group, shape in zip(self.features, self.shapes)]).astype(np.uint16)


def _binned(rows: DataFrame, features: Sequence[str], label: str, thresholds: list[np.ndarray], centre: float, columns: _Columns, parts: int, groups: int) -> DataFrame:
    """Blocks of rows as codes and centred labels, dealt to `parts` parts, each once per group of trees.

    A part's rows are sorted by label: neighbours then mostly lie in the same few nodes, whose
    sums stay in the processor's cache.  `place` is a row's place before that."""
    features = list(features)

    def pack(batches):
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            codes = columns.codes([np.searchsorted(t, batch[c].to_numpy()) for c, t in zip(features, thresholds)])
            labels = batch[label].to_numpy() - centre
            yield pd.DataFrame({
                "part": [(task + i) % parts], "block": [(task << 32) + i], "codes": [codes.tobytes()], "labels": [labels.tobytes()]})

    def arrange(batches):
        taken = [block for b in batches for block in zip(b["part"], b["trees"], b["codes"], b["labels"])]
        if not taken:
            return
        codes = np.concatenate([np.frombuffer(t[2], np.uint16).reshape(len(columns.widths), -1) for t in taken], axis=1)
        labels = np.frombuffer(b"".join(t[3] for t in taken), np.float64)
        order = np.argsort(labels, kind="stable").astype(np.uint32)
        for start in range(0, len(order), STRIDE):
            at = order[start:start + STRIDE]
            yield pd.DataFrame({
                "part": [taken[0][0]], "trees": [taken[0][1]], "codes": [codes[:, at].tobytes()], "labels": [labels[at].tobytes()], "place": [at.tobytes()]})

    blocks = rows.select(*features, label).mapInPandas(pack, "part int, block long, codes binary, labels binary")
    dealt = blocks.withColumn("trees", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # The order fixes which row gets which draw.
    held = dealt.repartitionById(parts * groups, F.col("part") * groups + F.col("trees")).sortWithinPartitions("block")
    return held.mapInPandas(arrange, "part int, trees int, codes binary, labels binary, place binary")


def _copies() -> np.ndarray:
    """How often a bootstrap sample holds a row (Poisson with mean 1), for each 16-bit draw."""
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(below, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


def _routes(columns: _Columns, feature: np.ndarray, cut: np.ndarray, level: int) -> list[tuple[int, list[np.ndarray]]]:
    """Tables that lead a row to its node on a level, several levels at a time.

    For a node that a row has reached and a code of the row, a table has one bit for each node
    some levels below that the code allows.  All columns together leave one bit."""
    stages = []
    for top in range(0, level, LEVELS):
        depth = min(LEVELS, level - top)
        allowed = [np.full((2**top, width), 2**2**depth - 1, np.uint32) for width in columns.widths]
        for below in range(depth):
            half = 2 ** (depth - below - 1)
            for i in range(2 ** (top + below)):
                root, inner = divmod(i, 2**below)
                node = 2 ** (top + below) - 1 + i
                left = (2**half - 1) << (2 * half * inner)
                column, bins = columns.bins[feature[node]]
                allowed[column][root] &= np.where(bins > cut[node], ~np.uint32(left), ~np.uint32(left << half))
        stages.append((depth, [table.ravel() for table in allowed]))
    return stages


class _Part:
    """One task's rows and, tree by tree, each sampled row's weight and node."""

    def __init__(self, batches, columns: _Columns):
        taken = [block for b in batches for block in zip(b["part"], b["trees"], b["codes"], b["labels"], b["place"])]
        self.columns = columns
        self.part, self.group = taken[0][:2] if taken else (0, 0)
        blocks = [np.frombuffer(t[2], np.uint16).reshape(len(columns.widths), -1) for t in taken]
        self.codes = [np.concatenate([b[i] for b in blocks]) for i in range(len(columns.widths))] if taken else []
        self.labels = np.frombuffer(b"".join(t[3] for t in taken), np.float64)
        self.place = np.frombuffer(b"".join(t[4] for t in taken), np.uint32).astype(np.int64)

    def sample(self, tree: int, seed: int | None, copies: np.ndarray) -> np.ndarray:
        """How often a tree's sample holds each row; without a seed, once."""
        n = len(self.labels)
        if seed is None:
            return np.ones(n, np.uint8)
        draws = np.random.default_rng([seed, tree, self.part]).integers(0, 65_536, n, np.uint16)
        return copies.take(draws, mode="clip").take(self.place, mode="clip")

    def followed(self, tree: int, seed: int | None, copies: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int):
        """The rows of a tree's sample, some at a time: codes, node on the level, weight and label."""
        held, stages = self.sample(tree, seed, copies), _routes(self.columns, feature, cut, level)
        rows = np.flatnonzero(held != 0)
        for start in range(0, len(rows), STRIDE):
            at = rows[start:start + STRIDE]
            codes = [c.take(at, mode="clip").astype(np.int64) for c in self.codes]
            node = np.zeros(len(at), np.int64)
            for depth, tables in stages:
                left = np.full(len(at), 2**32 - 1, np.uint32)
                for code, width, table in zip(codes, self.columns.widths, tables):
                    left &= table.take(node * width + code, mode="clip")
                # A power of two as a float: its exponent is the number of the bit.
                bit = (left.astype(np.float32).view(np.int32) >> 23) - 127
                node = (node << depth) + bit
            yield codes, node, held.take(at, mode="clip").astype(np.float64), self.labels.take(at, mode="clip")


def _packed(sizes: Sequence[int], room: int) -> list[list[int]]:
    """Features grouped so that the bins of a group, multiplied, stay within `room` where possible."""
    groups: list[list[int]] = []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fitting = next((g for g in groups if math.prod(sizes[i] for i in g) * sizes[f] <= room), None)
        if fitting is None:
            groups.append([f])
        else:
            fitting.append(f)
    return groups


def _sums(columns: _Columns, level: int, feature: np.ndarray, cut: np.ndarray, open_nodes: np.ndarray, groups: int, seed: int | None):
    """Per tree and chunk of open nodes: the bins that hold rows, their weights and label sums."""
    starts, n_nodes, copies = columns.starts, 2**level, _copies()

    def run(batches):
        part = _Part(batches, columns)
        for tree in range(part.group, len(feature), groups) if len(part.labels) else ():
            if not open_nodes[tree].any():
                continue
            # Weights are the real parts and label sums the imaginary ones: one addition serves both.
            cells = [np.zeros(n_nodes * width, np.complex128) for width in columns.widths]
            for codes, node, weight, label in part.followed(tree, seed, copies, feature[tree], cut[tree], level):
                both = np.empty(len(node), np.complex128)
                both.real, both.imag = weight, weight * label
                for cell, code, width in zip(cells, codes, columns.widths):
                    np.add.at(cell, node * width + code, both)
            total = np.zeros((n_nodes, starts[-1]), np.complex128)
            for cell, group, shape in zip(cells, columns.features, columns.shapes):
                cell = cell.reshape(n_nodes, *shape)
                for axis, f in enumerate(group, 1):
                    others = tuple(a for a in range(1, len(group) + 1) if a != axis)
                    total[:, starts[f]:starts[f + 1]] = cell.sum(axis=others) if others else cell
            total[~open_nodes[tree]] = 0
            out = []
            for chunk in range(0, n_nodes, CHUNK):
                held = total[chunk:chunk + CHUNK]
                at_node, at_bin = np.nonzero(held.real)
                if len(at_node):
                    found = held[at_node, at_bin]
                    out.append((
                        tree, chunk, np.bincount(at_node, minlength=CHUNK).astype(np.uint32).tobytes(), at_bin.astype(np.uint32).tobytes(),
                        found.real.astype(np.uint32).tobytes(), found.imag.tobytes()))
            if out:
                yield pd.DataFrame(out, columns=["tree", "chunk", "lengths", "bins", "weights", "sums"])

    return run


def _best_splits(sizes: Sequence[int]):
    """For each node of a chunk, the feature and bin after which to cut; none where no cut lowers the error."""
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        weights, sums = (np.zeros((CHUNK, starts[-1])) for _ in range(2))
        for lengths, bins, weight, value in zip(sent["lengths"], sent["bins"], sent["weights"], sent["sums"]):
            at = np.repeat(np.arange(CHUNK), np.frombuffer(lengths, np.uint32)), np.frombuffer(bins, np.uint32)
            weights[at] += np.frombuffer(weight, np.uint32)
            sums[at] += np.frombuffer(value, np.float64)
        n, total = weights[:, :starts[1]].sum(axis=1), sums[:, :starts[1]].sum(axis=1)
        rounding = ROUNDING**2 * total**2 / np.maximum(n, 1)
        best, feature, cut = np.zeros(CHUNK), np.full(CHUNK, -1), np.zeros(CHUNK, int)
        for f in range(len(sizes)):
            if sizes[f] < 2:
                continue
            left_n = weights[:, starts[f]:starts[f + 1] - 1].cumsum(axis=1)
            left = sums[:, starts[f]:starts[f + 1] - 1].cumsum(axis=1)
            right_n = n[:, None] - left_n
            # From the distance of the means: it stays exact where all labels are far from zero.
            apart = left / np.maximum(left_n, 1) - (total[:, None] - left) / np.maximum(right_n, 1)
            gain = left_n * right_n / np.maximum(n, 1)[:, None] * apart**2
            gain[(left_n == 0) | (right_n == 0)] = 0
            at = gain.argmax(axis=1)
            most = gain[np.arange(CHUNK), at]
            better = (most > best) & (most > rounding)
            best[better], feature[better], cut[better] = most[better], f, at[better]
        found = np.flatnonzero(feature >= 0)
        return pd.DataFrame({"tree": sent["tree"].iloc[0], "node": sent["chunk"].iloc[0] + found, "feature": feature[found], "cut": cut[found]})

    return run


def _leaf_sums(columns: _Columns, depth: int, feature: np.ndarray, cut: np.ndarray, groups: int, seed: int | None):
    """Per tree and node of the last level: weight, sum and squared sum of the labels."""
    copies = _copies()

    def run(batches):
        part = _Part(batches, columns)
        for tree in range(part.group, len(feature), groups) if len(part.labels) else ():
            sums = np.zeros((3, 2**depth))
            for _, node, weight, label in part.followed(tree, seed, copies, feature[tree], cut[tree], depth):
                for total, added in zip(sums, (weight, weight * label, weight * label * label)):
                    total += np.bincount(node, added, 2**depth)
            held = np.flatnonzero(sums[0])
            yield pd.DataFrame({"tree": tree, "node": held, "n": sums[0][held], "s": sums[1][held], "q": sums[2][held]})

    return run


def grow(
    rows: DataFrame, features: Sequence[str], label: str, n_trees: int, max_depth: int, max_bins: int, seed: int | None = None
) -> pd.DataFrame:
    """The nodes of `n_trees` squared-error trees, each on a bootstrap sample of its own.

    Without a seed, trees see every row once.  Every split considers all features."""
    n_rows, centre = rows.agg(F.count(F.lit(1)), F.avg(label)).first()
    if not n_rows:
        raise ValueError("there are no rows to grow a tree on")
    thresholds = bin_thresholds(rows, features, max_bins, n_rows)
    columns = _Columns([len(t) + 1 for t in thresholds])
    # Tasks share out rows or trees, whichever gives work to all cores with the fewest sums.
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    parts = math.ceil(n_rows / PART_ROWS)
    groups = min(n_trees, math.ceil(tasks / parts))
    parts = max(parts, math.ceil(tasks / groups))
    feature = np.zeros((n_trees, 2**max_depth - 1), np.int64)
    cut = np.full(feature.shape, 65_535, np.uint16)  # where a node is not split, its rows stay on the left
    split = np.zeros(feature.shape, bool)
    held = _binned(rows, features, label, thresholds, centre, columns, parts, groups).persist(StorageLevel.DISK_ONLY)
    try:
        open_nodes = np.ones((n_trees, 1), bool)
        for level in range(max_depth):
            sums = held.mapInPandas(
                _sums(columns, level, feature, cut, open_nodes, groups, seed),
                "tree int, chunk int, lengths binary, bins binary, weights binary, sums binary")
            best = sums.groupBy("tree", "chunk").applyInPandas(_best_splits(columns.sizes), "tree int, node int, feature int, cut int").toArrow().to_pandas()
            tree, node = best["tree"].to_numpy(), best["node"].to_numpy()
            at = tree, node + 2**level - 1
            feature[at], cut[at], split[at] = best["feature"], best["cut"], True
            open_nodes = np.zeros((n_trees, 2 ** (level + 1)), bool)
            open_nodes[tree, 2 * node] = open_nodes[tree, 2 * node + 1] = True
            if not len(best):
                break
        leaves = held.mapInPandas(
            _leaf_sums(columns, max_depth, feature, cut, groups, seed), "tree int, node int, n double, s double, q double"
        ).groupBy("tree", "node").agg(*[F.sum(c).alias(c) for c in "nsq"]).toArrow().to_pandas()
    finally:
        held.unpersist()
    sums = np.zeros((3, n_trees, 2 ** (max_depth + 1) - 1))
    sums[:, leaves["tree"], leaves["node"] + 2**max_depth - 1] = leaves[list("nsq")].to_numpy().T
    return _node_table(sums, centre, feature, cut, split, thresholds)


def _node_table(sums: np.ndarray, centre: float, feature: np.ndarray, cut: np.ndarray, split: np.ndarray, thresholds: list[np.ndarray]) -> pd.DataFrame:
    """All nodes, numbered from each tree's root, a node before its left and then its right branch."""
    inner = feature.shape[1]
    size = np.ones(sums.shape[1:], np.int64)
    for i in range(inner - 1, -1, -1):
        sums[:, :, i] = sums[:, :, 2 * i + 1] + sums[:, :, 2 * i + 2]
        size[:, i] += np.where(split[:, i], size[:, 2 * i + 1] + size[:, 2 * i + 2], 0)
    number = np.full(size.shape, -1)
    number[:, 0] = 0
    for i in range(inner):
        ids = number[:, i]
        number[:, 2 * i + 1] = np.where(split[:, i] & (ids >= 0), ids + 1, -1)
        number[:, 2 * i + 2] = np.where(split[:, i] & (ids >= 0), ids + 1 + size[:, 2 * i + 1], -1)
    n, s, q = sums
    some = np.maximum(n, 1)
    impurity = np.maximum(q / some - (s / some) ** 2, 0)
    tree, node = np.nonzero(number >= 0)
    inside = np.flatnonzero(node < inner)
    inside = inside[split[tree[inside], node[inside]]]
    t, i = tree[inside], node[inside]
    out = pd.DataFrame({
        "tree": tree, "id": number[tree, node], "prediction": (s / some)[tree, node] + centre, "impurity": impurity[tree, node],
        "n": n[tree, node], "s": (s + n * centre)[tree, node], "q": (q + 2 * centre * s + n * centre**2)[tree, node],
        "gain": -1.0, "left": -1, "right": -1, "feature": -1, "threshold": np.nan})
    left, right = 2 * i + 1, 2 * i + 2
    rest = (n[t, left] * impurity[t, left] + n[t, right] * impurity[t, right]) / some[t, i]
    chosen = feature[t, i]
    out.loc[inside, "gain"] = impurity[t, i] - rest
    out.loc[inside, "left"], out.loc[inside, "right"], out.loc[inside, "feature"] = number[t, left], number[t, right], chosen
    out.loc[inside, "threshold"] = [thresholds[f][b] for f, b in zip(chosen, cut[t, i])]
    return out


def mllib_model(like, nodes: pd.DataFrame, spark):
    """A model of the same kind and settings as `like`, with these nodes.

    It is written in MLlib's own format for saved models and loaded from there."""
    folder = new_run_dir(spark, "grown_trees")
    settings, grown = os.path.join(folder, "settings"), os.path.join(folder, "model")
    like.write().save(settings)
    none = F.col("feature") < 0
    node = F.struct(
        F.col("id").cast("int").alias("id"), "prediction", "impurity", F.array("n", "s", "q").alias("impurityStats"),
        F.col("n").cast("long").alias("rawCount"), "gain", F.col("left").cast("int").alias("leftChild"), F.col("right").cast("int").alias("rightChild"),
        F.struct(
            F.col("feature").cast("int").alias("featureIndex"),
            F.when(none, F.array().cast("array<double>")).otherwise(F.array("threshold")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"))
    table = spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False)).select(F.col("tree").cast("int").alias("treeID"), node.alias("nodeData"))
    spark.read.text(os.path.join(settings, "metadata")).coalesce(1).write.text(os.path.join(grown, "metadata"))
    if hasattr(like, "trees"):
        spark.read.parquet(os.path.join(settings, "treesMetadata")).coalesce(1).write.parquet(os.path.join(grown, "treesMetadata"))
    else:
        table = table.select("nodeData.*")
    table.coalesce(1).write.parquet(os.path.join(grown, "data"))
    return type(like).load(grown)

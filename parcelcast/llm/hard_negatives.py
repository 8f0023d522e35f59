"""Hard negatives: rows of other labels that score just below an anchor's positives.

The score of two rows is the inner product of their vectors, quantised to integers.  On a
sphere, the angles a and b of two vectors to one reference direction bound the angle
between them: it lies between |a - b| and a + b.  So rows store their norm and their
angles to a few reference directions, and are kept in blocks, sorted by the angle to the
nearest direction.  For an anchor and a range of wanted scores these angles tell

1. which blocks can hold such rows at all; the anchor is sent to no others,
2. which run of a block can; only its integer scores are computed.

Bounds are widened by more than their rounding error, so they never lose a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.sources.zones import new_run_dir

#: Reference directions, chosen from a sample of so many rows.
DIRECTIONS, SAMPLE_ROWS = 8, 1024
#: Rows of a block, while there are fewer than MOST_BLOCKS; then blocks grow.
BLOCK_ROWS, MOST_BLOCKS = 2048, 16_384
#: Anchors that meet one block in one task.
GROUP_ANCHORS = 65_536
#: Quantised components beyond this have no 64-bit scores.
_LARGEST = 2**31 - 1
#: Radians; angles and their cosines are right to about 1e-7.
_MARGIN = 1e-5
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Quantised vectors, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, dtype="<i4") for v in vectors.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _same_width(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(x.shape[-1], y.shape[-1])
    return x[..., :width], y[..., :width]


def _norms(q: np.ndarray) -> np.ndarray:
    return np.sqrt((q.astype(np.float64) ** 2).sum(axis=-1))


def _products(q: np.ndarray, as_float: np.ndarray | None, vector: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles are exact as long as no partial sum reaches 2 ** 53."""
    if as_float is not None:
        x, y = _same_width(as_float, vector)
        return (x @ y.astype(np.float64)).astype(np.int64)
    x, y = _same_width(q, vector)
    return x @ y


def _angles(q: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles to each direction; a right angle for zero vectors, whose scores are all 0."""
    x, y = _same_width(q.astype(np.float64), directions)
    norm = np.maximum(_norms(q), 1e-300)[:, None]
    # Components that the directions lack count in the norm, so the angles stay right.
    return np.arccos(np.clip(x @ y.T / norm, -1, 1))


def _quantised(scale: int):
    def run(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors.to_pylist():
            q = None
            if v is not None and None not in v:
                q = np.floor(scale * np.array(v, dtype=np.float64))
                q = q.astype("<i4").tobytes() if (np.abs(q) <= _LARGEST).all() else None
            out.append(q)
        return pa.array(out, pa.binary())
    return F.arrow_udf(run, "binary")


def _spread(q: np.ndarray) -> np.ndarray:
    """Unit vectors of some rows, each as far as possible from those before it."""
    q = q[_norms(q) > 0].astype(np.float64)
    if not len(q):
        return np.zeros((0, q.shape[1]))
    unit = q / _norms(q)[:, None]
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(DIRECTIONS, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _near(low: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The largest angle at which a product of norms still reaches the score `low`."""
    ratio = np.where(norm > 0, low / np.maximum(norm, 1e-300), np.where(low > 0, 2.0, -2.0))
    return np.where(ratio > 1 + _MARGIN, -1.0, np.arccos(np.clip(ratio, -1, 1)) + _MARGIN)


def _blocks_for(blocks: pd.DataFrame):
    """Numbers of the blocks that can hold scores of `low` or more, for each anchor."""
    number, norm = blocks["block"].to_numpy(), blocks["norm_max"].to_numpy()
    first, last = (np.stack(blocks[c].to_list()) if len(blocks) else np.zeros((0, 0)) for c in ("angle_min", "angle_max"))

    def run(norms: pa.Array, angles: pa.Array, lows: pa.Array) -> pa.Array:
        found = []
        for n, own, low in zip(norms.to_pylist(), angles.to_pylist(), lows.to_pylist()):
            # With a score of 0 or less in range, a small norm reaches it at any angle.
            reach = _near(np.float64(low), n * norm) if low > 0 else np.full(len(norm), np.inf)
            gap = np.maximum(np.maximum(first - np.array(own), np.array(own) - last), 0).max(axis=1, initial=0)
            found.append(number[gap <= reach])
        return pa.array(found, pa.list_(pa.int32()))
    return F.arrow_udf(run, "array<int>")


def _best(score: np.ndarray, ids: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Of the rows `at`, the k with the highest scores, smaller ids first."""
    if len(at) > 4 * k:
        least = np.partition(score[at], len(at) - k)[len(at) - k]
        at = at[score[at] >= least]
    return at[np.lexsort((ids[at], -score[at]))[:k]]


def _search(k: int, same_label: bool):
    """Of one block, the k best rows for each wanted range of scores."""
    def run(key: tuple, rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and wanted.num_rows:
            home = rows.column("home")[0].as_py()
            angle = np.array([a[home] for a in rows.column("angles").to_pylist()]) if home >= 0 else np.zeros(rows.num_rows)
            order = np.argsort(angle, kind="stable")
            angle, q = angle[order], _matrix(rows.column("q"))[order]
            ids, labels, norm = (rows.column(c).to_numpy()[order] for c in ("id", "label", "norm"))
            wanted = wanted.sort_by("anchor")
            vectors = _matrix(wanted.column("q"))
            anchors, own_labels, norms, lows, highs = (wanted.column(c).to_numpy() for c in ("anchor", "label", "norm", "low", "high"))
            own_angle = np.array([a[home] for a in wanted.column("angles").to_pylist()]) if home >= 0 else np.zeros(len(anchors))
            exact = norm.max() * norms.max() < 2.0**52
            as_float = q.astype(np.float64) if exact else None
            reach = np.where(lows > 0, _near(lows.astype(np.float64), norms * norm.max()), np.inf)
            # Rows so near to both that even the smallest norm scores above the range.
            above = np.where(highs > 0, _near(highs.astype(np.float64), norms * norm.min()) - 2 * _MARGIN, -1.0)
            first = np.searchsorted(angle, np.maximum(own_angle - reach, above - own_angle))
            last = np.searchsorted(angle, own_angle + reach, side="right")
            bounds = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                start, stop = int(first[a:b].min()), int(last[a:b].max())
                if start >= stop:
                    continue
                score = _products(q[start:stop], as_float[start:stop] if exact else None, vectors[a])
                part = ids[start:stop]
                allowed = ((labels[start:stop] == own_labels[a]) == same_label) & (part != anchors[a])
                for i in range(a, b):
                    at = _best(score, part, np.flatnonzero(allowed & (score >= lows[i]) & (score <= highs[i])), k)
                    out += [(wanted.column("positive")[i].as_py(), int(anchors[i]), int(part[j]), int(score[j]), int(highs[i])) for j in at]
        columns = list(zip(*out)) if out else [[]] * 5
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("positive", "anchor", "id", "score", "high"), columns)})
    return run


def _low_from_sample(sample: dict, k: int):
    """A score that at least k rows of the anchor's label reach: the k-th best of the sample."""
    def run(ids: pa.Array, labels: pa.Array, vectors: pa.Array) -> pa.Array:
        lows, q = [], _matrix(vectors)
        for i, label, vector in zip(ids.to_pylist(), labels.to_pylist(), q):
            x, y = _same_width(sample["q"], vector)
            score = np.sort((x @ y)[(sample["label"] == label) & (sample["id"] != i)])
            lows.append(int(score[-k]) if len(score) >= k else _LOWEST)
        return pa.array(lows, pa.int64())
    return F.arrow_udf(run, "long")


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring negatives.

    Anchors are the rows where the condition `anchor` holds.  A component x counts as
    floor(scale * x); a score is the integer inner product.  An anchor's positives are
    the `n_positives` other rows of its label with the highest scores.  Negatives are rows
    of other labels that score between `least_percent` of the positive's score and the whole
    of it; the `n_negatives` highest are returned, ranked from 1.  Smaller ids win ties,
    and fewer rows are returned where there are no more.

    Rows with a NULL id, label or vector take no part, nor do those with a component that
    is NULL, not finite or too large for 64-bit scores.  Missing components of shorter
    vectors count as 0.  Ids must be unique.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    valid = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), _quantised(scale)(vector_col).alias("q"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND q IS NOT NULL")
    valid.write.parquet(os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))

    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("id", "label", "q").toArrow()
    sample = {"id": drawn.column("id").to_numpy(), "label": drawn.column("label").to_numpy(), "q": _matrix(drawn.column("q"))}
    directions = _spread(sample["q"])

    def describe(q: pa.Array) -> pa.Array:
        x = _matrix(q)
        angles = _angles(x, directions)
        home = angles.argmin(axis=1) if len(directions) else np.full(len(x), -1)
        nearest = angles.min(axis=1) if len(directions) else np.zeros(len(x))
        return pa.StructArray.from_arrays(
            [pa.array(_norms(x)), pa.array(list(angles), pa.list_(pa.float64())), pa.array(home, pa.int32()), pa.array(nearest)], ["norm", "angles", "home", "nearest"])

    place = F.arrow_udf(describe, "norm double, angles array<double>, home int, nearest double")
    n_blocks = min(MOST_BLOCKS, rows.count() // BLOCK_ROWS + 1)
    (
        rows.withColumn("p", place("q")).select("id", "label", "q", "is_anchor", "p.*")
        .repartitionByRange(n_blocks, "home", "nearest", "id")
        .withColumn("block", F.spark_partition_id())
        .write.parquet(os.path.join(folder, "blocks"))
    )
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    edge = lambda fn, name: F.array(*[fn(F.col("angles")[i]) for i in range(len(directions))]).cast("array<double>").alias(name)
    # One row per block; MOST_BLOCKS bounds them.
    ranges = blocks.groupBy("block").agg(F.max("norm").alias("norm_max"), edge(F.min, "angle_min"), edge(F.max, "angle_max")).toPandas()
    anchors = blocks.where("is_anchor").select(F.col("id").alias("anchor"), "label", "q", "norm", "angles")
    n_groups = anchors.count() // GROUP_ANCHORS + 1

    def search(wanted: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows of each wanted range, ranked."""
        sent = wanted.withColumn("block", F.explode(_blocks_for(ranges)("norm", "angles", "low"))).withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(n_groups).cast("long")))
        # Read anew: both sides of a cogroup need columns of their own.
        held = spark.read.parquet(os.path.join(folder, "blocks")).select("block", "id", "label", "q", "norm", "angles", "home").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))))
        found = held.groupBy("block", "group").cogroup(sent.groupBy("block", "group")).applyInArrow(
            _search(k, same_label), "positive long, anchor long, id long, score long, high long")
        best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    first = anchors.withColumn("low", _low_from_sample(sample, n_positives)("anchor", "label", "q")).withColumn("high", F.lit(_HIGHEST)).withColumn("positive", F.lit(0).cast("long"))
    search(first, n_positives, True).select("anchor", F.col("id").alias("positive"), F.col("score").alias("high")).write.parquet(os.path.join(folder, "positives"))
    positives = spark.read.parquet(os.path.join(folder, "positives"))
    # The least score with 100 * score >= least_percent * high; no score lies in range of a negative one.
    low = F.ceil(F.col("high") * F.lit(least_percent).cast("decimal(5,0)") / F.lit(100).cast("decimal(5,0)")).cast("long")
    ranged = positives.where("high >= 0").withColumn("low", low)
    return search(anchors.join(ranged, "anchor"), n_negatives, False).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))

"""Linear quantile functions, fitted by passes of sums over the rows.

A quantile function has the least total cost, where a label above it costs q times the gap
and one below it 1 - q times.  That cost has corners, so Newton's method runs on a smooth
one, q * gap + width * log(1 + exp(-gap / width)).  Its slopes also give a lower bound of
the least cost; the width shrinks until the cost is near that bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET
from parcelcast.operators.least_squares import LinearFit, grouped_moments
from parcelcast.operators.scoring import request_features, validate_requests

#: Excess over the lower bound at which a fit ends, as a share of its cost.
TOLERANCE = 0.005
#: Passes over the rows after which a fit is given up.
MAX_PASSES = 80


class _Descent:
    """Newton's method for one quantile, fed with the sums of each pass.

    Rows far from the function have next to no curvature, so a plain Newton step may throw
    it far off.  Part of the curvature comes from a parabola that lies above the smooth
    cost everywhere: with that alone, every step lowers the cost.  Its `share` grows
    after each step that was too far."""

    def __init__(self, q: float, start: np.ndarray, width: float):
        self.q, self.at, self.width = q, start, width
        self.base, self.cost, self.share = start, np.inf, 0.1
        self.slopes = self.curves = None
        self.done = False

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Smooth cost, cost, lower bound, slopes and both curvatures of some rows."""
        gap = y - x @ self.at
        # One exponential, of a number below zero, serves most terms.
        size = np.abs(gap) / self.width
        small = np.exp(-size)
        below = np.where(gap < 0, 1.0, small) / (1 + small)
        price = self.q - below
        far = np.maximum(size, 1e-6)
        above = np.tanh(far / 2) / (2 * far * self.width)
        curves = [(x * c[:, None]).T @ x for c in (small / (1 + small) ** 2 / self.width, above)]
        smooth = self.q * gap + np.maximum(-gap, 0) + self.width * np.log1p(small)
        cost = np.maximum(self.q * gap, (self.q - 1) * gap)
        return np.concatenate([[smooth.sum(), cost.sum(), price @ gap], price @ x, *[c.ravel() for c in curves]])

    def _step(self) -> np.ndarray:
        newton, above = self.curves
        return np.linalg.lstsq((1 - self.share) * newton + self.share * above, self.slopes, rcond=1e-12)[0]

    def move(self, sums: np.ndarray) -> None:
        n = len(self.at)
        smooth, cost, bound = sums[:3]
        if smooth > self.cost * (1 + 1e-12):
            self.share = min(1.0, 4 * self.share)
            self.at = self.base + self._step()
            return
        self.base, self.cost = self.at, smooth
        self.slopes, self.curves = sums[3 : 3 + n], sums[3 + n :].reshape(2, n, n)
        self.share = max(self.share / 4, 1e-3)
        step = self._step()
        left = abs(self.slopes @ step)  # what the smooth cost can still lose, about
        if cost - bound + left <= TOLERANCE * cost:
            self.done = True
        elif left <= TOLERANCE / 4 * cost:
            self.width, self.cost, self.share = self.width / 3, np.inf, 0.1
        else:
            self.at = self.base + step


def fit_quantiles(rows: DataFrame, quantiles: Sequence[float], features: Sequence[str] = MODEL_FEATURES, label: str = TARGET) -> list[LinearFit] | None:
    """One linear function per quantile, with a total cost at most 1% above the least.

    Repeated rows count as often as they occur.  No value may be NULL or NaN.  Without rows
    the result is None.  The rows are read a few times and then kept on disk in blocks for
    about twenty passes; each pass sends a fixed number of sums to the driver.
    """
    moments = grouped_moments(rows.withColumn("_all", F.lit(1)), "_all", features, label).get(1)
    if moments is None:
        return None
    fit = moments.fit()
    error = rows.agg(F.avg(F.abs(F.col(label) - fit.prediction()))).first()[0]
    if error <= 1e-12 * max(1.0, abs(fit.mean_label)):
        return [fit] * len(quantiles)
    means = np.array(fit.means)
    spread = np.sqrt(np.diag(moments.products)[:-1] / moments.n)
    scale = np.where(spread > 0, spread, 1.0)
    start = np.array([0.0, *(np.array(fit.coefficients) * scale)])
    shift = np.eye(len(start))[0] * 2 * error
    descents = [_Descent(q, start + shift * np.sign(q - 0.5), error) for q in quantiles]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            block = np.column_stack([np.ones(len(values)), (values[:, :-1] - means) / scale, values[:, -1] - fit.mean_label])
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    def one_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                values = np.frombuffer(block.as_buffer()).reshape(-1, len(start) + 1)
                total = total + np.concatenate([d.sums(values[:, :-1], values[:, -1]) for d in descents])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    # Every pass reads whole blocks of rows: turning single rows into arrays costs more than the sums.
    blocks = rows.select(*features, label).mapInArrow(pack, "block binary").persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(MAX_PASSES):
            sums = blocks.mapInArrow(one_pass, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
            found = np.array([r["value"] for r in sorted(sums.collect())])
            for descent, own in zip(descents, np.split(found, len(descents))):
                if not descent.done:
                    descent.move(own)
            if all(d.done for d in descents):
                return [LinearFit(tuple(features), fit.mean_label + float(d.at[0]), fit.means, tuple((d.at[1:] / scale).tolist())) for d in descents]
    finally:
        blocks.unpersist()
    raise RuntimeError(f"no quantile function within {TOLERANCE:.1%} of the least cost after {MAX_PASSES} passes")


def predict_range(requests: DataFrame, fits: Sequence[LinearFit] | None) -> DataFrame:
    """earliest_days and latest_days of every valid request: the smaller and the larger
    value of two functions, rounded to two decimals; NULL without functions."""
    valid = validate_requests(requests).where(F.col("reject_reason").isNull())
    framed = valid.select("request_id", *[c.alias(n) for n, c in request_features(valid).items()])
    low, high = [f.prediction() for f in fits] if fits else [F.lit(None).cast("double")] * 2
    ends = framed.select("request_id", low.alias("low"), high.alias("high"))
    return ends.select(
        "request_id", F.bround(F.least("low", "high"), 2).alias("earliest_days"), F.bround(F.greatest("low", "high"), 2).alias("latest_days"))

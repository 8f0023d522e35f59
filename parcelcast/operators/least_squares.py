"""Least squares from sums that add up.

Centred sums of products describe all that a linear fit needs to know of a set of rows.
They are computed once per group of rows, in one pass, and sums of several groups merge
exactly, so a fit on any union of groups reads no row again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET

#: Directions whose share of the inputs' correlation is below this are rounding errors.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """prediction = mean_label + sum of coefficient * (input - its mean).

    The centred form stays exact for inputs far from zero, such as hash codes."""

    features: tuple[str, ...]
    mean_label: float
    means: tuple[float, ...]
    coefficients: tuple[float, ...]

    def part(self, feature: str) -> Column:
        """What one input adds to the mean label."""
        i = self.features.index(feature)
        return F.lit(self.coefficients[i]) * (F.col(feature) - F.lit(self.means[i]))

    def prediction(self) -> Column:
        total = F.lit(self.mean_label)
        for feature in self.features:
            total = total + self.part(feature)
        return total

    @property
    def intercept(self) -> float:
        return self.mean_label - math.fsum(c * m for c, m in zip(self.coefficients, self.means))


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred sums of products of the inputs and the label (last)."""

    features: tuple[str, ...]
    n: int
    means: np.ndarray
    products: np.ndarray

    def merge(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        n = self.n + other.n
        apart = other.means - self.means
        return Moments(
            self.features, n, self.means + apart * (other.n / n),
            self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))

    def fit(self) -> LinearFit:
        """The least-squares fit; of several, the one with the smallest scaled coefficients.

        Inputs are scaled to equal spread first: hash codes spread a billion times wider
        than flags, and unscaled sums would drown these."""
        spread = np.sqrt(np.diag(self.products)[:-1])
        used = spread > 0
        scale = np.where(used, spread, 1.0)
        correlation = self.products[:-1, :-1] / np.outer(scale, scale)
        scaled, *_ = np.linalg.lstsq(correlation, self.products[:-1, -1] / scale, rcond=RANK_TOLERANCE)
        coefficients = np.where(used, scaled / scale, 0.0)
        return LinearFit(self.features, float(self.means[-1]), tuple(self.means[:-1].tolist()), tuple(coefficients.tolist()))


def grouped_moments(rows: DataFrame, key: str, features: Sequence[str] = MODEL_FEATURES, label: str = TARGET) -> dict:
    """Moments by group, in the keys' order.  Only one row per group reaches the driver.

    The rows' values are neither NULL nor NaN."""
    names = [*features, label]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in names]).alias("means"),
        F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("covariances"),
    )
    out = {}
    for row in sorted(sums.collect(), key=lambda r: r[key]):
        products = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, row["covariances"]):
            products[i, j] = products[j, i] = value * row["n"]
        out[row[key]] = Moments(tuple(features), row["n"], np.array(row["means"]), products)
    return out

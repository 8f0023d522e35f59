"""Training feature set: the definitions used to build the analytics zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.config import TrainingFeatureParams
from parcelcast.functions.text import strip_ws

_ZIP_DIGITS = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight_bucket(weight: Column | str, p: TrainingFeatureParams = TrainingFeatureParams()) -> Column:
    """Left-closed weight bins; NULL and NaN fall through to the last bucket."""
    w = _col(weight)
    e1, e2, e3 = p.bucket_edges
    n1, n2, n3, n4 = p.bucket_names
    return F.when(w < e1, n1).when(w < e2, n2).when(w < e3, n3).otherwise(n4)


def zip_number(zip_text: Column | str) -> Column:
    """The ZIP as a long: trimmed digits with an optional sign, an optional '.digits'
    fraction dropped.

    Any other text (letters, ZIP+4, empty) gives NULL, never an error.
    """
    z = strip_ws(_col(zip_text))
    return F.when(z.rlike(_ZIP_DIGITS), F.regexp_extract(z, r"^([+-]?[0-9]+)", 1).try_cast("long"))


def distance_proxy(zip_text: Column | str, p: TrainingFeatureParams = TrainingFeatureParams()) -> Column:
    """|ZIP - origin| as INT; NULL when the ZIP is unreadable or out of INT range."""
    number, limit = zip_number(zip_text), 2**32  # beyond it, the difference could overflow
    return F.when(number.between(-limit, limit), F.abs(number - F.lit(p.distance_origin))).try_cast("int")


def heavy_flag(weight: Column | str, p: TrainingFeatureParams = TrainingFeatureParams()) -> Column:
    """Weight strictly above the threshold; NULL stays NULL and NaN counts as heavy."""
    return _col(weight) > F.lit(p.heavy_threshold)


def east_coast_flag(warehouse: Column | str, p: TrainingFeatureParams = TrainingFeatureParams()) -> Column:
    """Exact, case-sensitive membership of the warehouse in the east-coast set."""
    return _col(warehouse).isin(*p.east_coast)


def hash_encode(category: Column | str) -> Column:
    """Signed 32-bit Murmur3 (seed 42) of the category's UTF-8 bytes; NULL hashes to 42."""
    return F.hash(_col(category))

"""Data-quality reports over the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.config import KNOWN_CARRIERS, KNOWN_WAREHOUSES, CleaningDefaults
from parcelcast.functions.features import distance_proxy
from parcelcast.functions.text import strip_ws
from parcelcast.functions.timeparse import parse_event_time, time_form, utc_date
from parcelcast.operators.quantiles import exact_quantiles


def _stack(df: DataFrame, keys: list[str], entries: list) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*entries)))


def fill_default_counts(raw: DataFrame, defaults: CleaningDefaults = CleaningDefaults()) -> DataFrame:
    """Per event date and filled column: rows, values cleaning fills, values
    that already held the default.  One aggregation, then three rows per date."""
    dated = raw.withColumn("event_date", utc_date(parse_event_time("event_time")))
    d = defaults.as_dict()
    cols = ("warehouse", "carrier", "customer_zip")
    agg = dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in cols],
        *[F.count_if(F.col(c) == d[c]).alias(f"a_{c}") for c in cols],
    )
    return _stack(
        agg,
        ["event_date"],
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"f_{c}").alias("n_filled"),
                F.col(f"a_{c}").alias("n_already_default"),
            )
            for c in cols
        ],
    )


def bad_value_counts(raw: DataFrame) -> DataFrame:
    """Rows failing each readability or domain check, with their share of all rows."""
    w = F.col("weight_kg")
    checks = {
        "time_null": F.col("event_time").isNull(),
        "time_unreadable": F.col("event_time").isNotNull() & parse_event_time("event_time").isNull(),
        "zip_null": F.col("customer_zip").isNull(),
        "zip_unreadable": F.col("customer_zip").isNotNull() & distance_proxy("customer_zip").isNull(),
        "weight_missing": w.isNull() | F.isnan(w),
        "weight_out_of_range": w.isNotNull() & ~F.isnan(w) & ~((w >= 0.5) & (w <= 10.0)),
        "warehouse_off_list": F.col("warehouse").isNotNull() & ~F.col("warehouse").isin(*KNOWN_WAREHOUSES),
        "carrier_off_list": F.col("carrier").isNotNull() & ~F.col("carrier").isin(*KNOWN_CARRIERS),
    }
    agg = raw.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(c).alias(k) for k, c in checks.items()])
    return _stack(
        agg,
        [],
        [
            F.struct(
                F.lit(k).alias("check"),
                F.col(k).alias("n"),
                F.when(F.col("_total") > 0, F.col(k) / F.col("_total")).alias("share"),
            )
            for k in checks
        ],
    )


def event_time_format_counts(raw: DataFrame) -> DataFrame:
    """Rows per textual form of event_time and how many of them are unreadable."""
    return raw.groupBy(time_form("event_time").alias("form")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(parse_event_time("event_time").isNull()).alias("n_unreadable"),
    )


def unknown_category_counts(raw: DataFrame) -> DataFrame:
    """Warehouse and carrier spellings outside the known lists, with counts and
    whether a trim / upper-case / space-to-underscore fix would map them."""
    long = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("warehouse").alias("feature"), F.col("warehouse").alias("value")),
                F.struct(F.lit("carrier").alias("feature"), F.col("carrier").alias("value")),
            )
        )
    )
    known = F.when(F.col("feature") == "warehouse", F.array(*map(F.lit, KNOWN_WAREHOUSES))).otherwise(
        F.array(*map(F.lit, KNOWN_CARRIERS))
    )
    off = long.where(F.col("value").isNotNull() & ~F.array_contains(known, F.col("value")))
    counts = off.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    canonical = F.replace(F.upper(strip_ws(F.col("value"))), F.lit(" "), F.lit("_"))
    return counts.withColumn("canonical_match", F.array_contains(known, canonical))


def duplicate_event_report(raw: DataFrame, key: str = "event_id") -> DataFrame:
    """Events delivered more than once: copies and first / last landing time."""
    return (
        raw.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def event_lateness_profile(raw: DataFrame) -> DataFrame:
    """Per UTC landing date over distinct events: how late events land."""
    events = raw.dropDuplicates(["event_id"])
    ts = parse_event_time("event_time")
    timed = events.select(
        utc_date("landed_at").alias("landed_date"),
        ((F.unix_micros("landed_at") - F.unix_micros(ts)) / F.lit(1e6)).alias("delay"),
    ).where(F.col("delay").isNotNull())
    qs = exact_quantiles(
        timed, "delay", [0.5, 0.99], keys=["landed_date"], names=["p50_delay_s", "p99_delay_s"],
        aggregates={
            "n_late_1h": lambda d: F.count_if(d > 3600),
            "n_late_1d": lambda d: F.count_if(d > 86400),
            "n_early": lambda d: F.count_if(d < 0),
            "max_delay_s": F.max,
        },
    )
    return qs.select(
        "landed_date", F.col("n").alias("n_events"), "n_late_1h", "n_late_1d", "n_early",
        "max_delay_s", "p50_delay_s", "p99_delay_s",
    )

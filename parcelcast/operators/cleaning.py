"""Raw zone to processed zone: projection, default filling, dedupe, domain filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.config import EVENT_FIELDS, KNOWN_CARRIERS, KNOWN_WAREHOUSES, CleaningDefaults
from parcelcast.functions.features import distance_proxy, zip_number
from parcelcast.functions.text import strip_ws
from parcelcast.functions.timeparse import parse_event_time


def select_event_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The six event fields in processed-zone order, after any `keep` columns."""
    return df.select(*keep, *EVENT_FIELDS)


def fill_defaults(df: DataFrame, defaults: CleaningDefaults = CleaningDefaults()) -> DataFrame:
    """NULL warehouse or carrier becomes UNKNOWN, NULL ZIP becomes 00000.

    Nothing else changes: empty strings, case, spaces, NaN and NULL weights or
    times stay as they are, and no row is dropped.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.as_dict().items() if c in df.columns}
    return df.withColumns(filled)


def clean_events(raw: DataFrame, keep: Sequence[str] = ("event_id",)) -> DataFrame:
    """Processed zone: the key columns and six fields with defaults filled."""
    return fill_defaults(select_event_fields(raw, keep))


def complete_events(raw: DataFrame) -> DataFrame:
    """Rows whose six fields are all present and readable, before any filling.

    order_id, warehouse, ZIP, weight and carrier are non-NULL, the weight is
    not NaN, the ZIP gives a distance and the time gives an instant.
    """
    cond = (
        F.col("order_id").isNotNull()
        & F.col("warehouse").isNotNull()
        & F.col("customer_zip").isNotNull()
        & F.col("weight_kg").isNotNull()
        & ~F.isnan("weight_kg")
        & F.col("carrier").isNotNull()
        & distance_proxy("customer_zip").isNotNull()
        & parse_event_time("event_time").isNotNull()
    )
    return raw.where(cond)


def in_range_events(raw: DataFrame) -> DataFrame:
    """Complete events whose values also lie in the sender's documented
    ranges: a known warehouse and carrier, a five-digit ZIP in 90000..99999
    and a weight in [0.5, 10] kg.  Model accuracy is comparable across data
    sets on this domain, since out-of-range ZIPs stretch the label range."""
    z = zip_number("customer_zip")
    return complete_events(raw).where(
        F.col("warehouse").isin(*KNOWN_WAREHOUSES)
        & F.col("carrier").isin(*KNOWN_CARRIERS)
        & strip_ws(F.col("customer_zip")).rlike(r"^[0-9]{5}\z")
        & z.between(90000, 99999)
        & F.col("weight_kg").between(0.5, 10.0)
    )


def dedupe_events(raw: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id from an at-least-once feed.

    Copies of an event are equal in every column, so any copy may be kept.
    The aggregate behind dropDuplicates combines map-side, so an event that
    was redelivered very many times collapses before the shuffle.
    """
    return raw.dropDuplicates([key])


def standard_name(text: str, known: Sequence[str]) -> Column:
    """A warehouse or carrier in its standard spelling (no outer spaces, A-Z in upper case,
    underscores for inner spaces); NULL if it isn't a known one."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    name = F.translate(strip_ws(F.col(text)), letters + " ", letters.upper() + "_")
    return F.when(name.isin(*known), name)


def standard_zip(text: str) -> Column:
    """The five digits of a ZIP or ZIP+4; NULL for other text and for the default 00000."""
    digits = F.regexp_extract(strip_ws(F.col(text)), r"^([0-9]{5})(-[0-9]{4})?\z", 1)
    return F.when(~digits.isin("", CleaningDefaults().customer_zip), digits)


def curate_events(raw: DataFrame) -> DataFrame:
    """One row per event with standard values, and the values as sent in `sent`.

    A value that can't be read is NULL, and reject_reason names the first such column;
    it is NULL for usable events.  A missing order doesn't make an event unusable.
    """
    weight = F.col("weight_kg")
    values = {
        "warehouse": standard_name("warehouse", KNOWN_WAREHOUSES),
        "carrier": standard_name("carrier", KNOWN_CARRIERS),
        "customer_zip": standard_zip("customer_zip"),
        "weight_kg": F.when((weight > 0) & (weight < float("inf")), weight),
        "event_ts": parse_event_time("event_time"),
    }
    sent = F.struct("warehouse", "customer_zip", "weight_kg", "carrier", "event_time").alias("sent")
    read = dedupe_events(raw).select("event_id", "order_id", "landed_at", sent, *[c.alias(n) for n, c in values.items()])
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in values])
    return read.select(
        "event_id", "order_id", "warehouse", "customer_zip", "weight_kg", "carrier", "event_ts", "landed_at", reason.alias("reject_reason"), "sent")

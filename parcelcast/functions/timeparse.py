"""Reading event_time text as an instant, and calendar parts in UTC.

Spark's string-to-timestamp cast accepts far more than ISO-8601 (a bare
year, one-digit months, seven fraction digits, padded text), so the text is
first checked against the accepted grammar and then rewritten into one
canonical form with an explicit offset.  The cast of that canonical form does
not depend on the session time zone, and neither do the calendar parts,
which are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event_time grammar: a date, optionally followed by 'T' or a space,
# hh:mm, optional :ss with an optional fraction of up to 6 digits, and an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_event_time(text: Column | str) -> Column:
    """True when the text has the accepted ISO-8601 shape (not yet a real date)."""
    return _col(text).rlike(ISO_EVENT_TIME)


def offset_suffix(text: Column | str) -> Column:
    """The trailing 'Z' or +hh:mm / -hh:mm of the text, '' when there is none."""
    return F.regexp_extract(_col(text), _OFFSET_SUFFIX, 1)


def parse_event_time(text: Column | str, zone: Column | None = None) -> Column:
    """ISO-8601 text to TIMESTAMP; NULL for any other text or impossible date.

    A missing offset means UTC; 'Z' and +hh:mm offsets are applied.  `zone`
    may carry offset_suffix(text) already computed as a column, so a job
    that stages it evaluates the regular expression once per row.
    """
    t = _col(text)
    zone = offset_suffix(t) if zone is None else zone
    body = F.left(t, F.length(t) - F.length(zone))
    full = (
        F.when(F.length(body) == 10, F.concat(body, F.lit("T00:00:00")))
        .when(F.length(body) == 16, F.concat(body, F.lit(":00")))
        .otherwise(body)
    )
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    return F.when(is_iso_event_time(t), F.concat(full, offset).try_cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Monday of an instant's week in UTC."""
    return F.next_day(F.date_sub(utc_date(ts), 7), "Mon")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0..23) of an instant in UTC."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(_US_PER_HOUR)), F.lit(24)).cast("int")


def utc_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' of an instant in UTC; the fraction only when non-zero."""
    us = epoch_micros(ts)
    day_us = F.pmod(us, F.lit(_US_PER_DAY))
    secs = F.floor(day_us / F.lit(1_000_000))
    frac = F.pmod(day_us, F.lit(1_000_000))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.pmod(F.floor(secs / 60), F.lit(60))),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.when(frac > 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """event_date, event_hour and event_dayofweek (Sunday=1 .. Saturday=7) in UTC."""
    date = utc_date(ts)
    return {
        "event_date": date,
        "event_hour": utc_hour(ts),
        "event_dayofweek": F.dayofweek(date),
    }


def wall_clock_parts(text: Column | str) -> dict[str, Column]:
    """Hour and weekday (Monday=0 .. Sunday=6) of the wall clock as written.

    Any 'Z' or offset is ignored and a bare date is midnight.  Only meaningful
    for text that passed parse_event_time.
    """
    t = _col(text)
    date = F.left(t, F.lit(10)).try_cast("date")
    hour = F.when(F.length(t) > 10, F.substring(t, 12, 2).try_cast("int")).otherwise(F.lit(0))
    return {"event_hour": hour, "event_dayofweek": F.weekday(date)}


# Textual forms of event_time, tried in order; the first match names the form.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
TIME_FORMS = (
    ("date_only", rf"^{_DATE}\z"),
    ("utc_z", rf"^{_DATE}T{_TIME}Z\z"),
    ("offset", r"[+-][0-9]{2}:[0-9]{2}\z"),
    ("space_separated", rf"^{_DATE} {_TIME}\z"),
    ("fraction", rf"^{_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{1,6}}\z"),
    ("seconds", rf"^{_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
)


def time_form(text: Column | str) -> Column:
    """Name of the first textual form the event_time matches ('null', ..., 'other')."""
    t = _col(text)
    out = F.when(t.isNull(), F.lit("null"))
    for name, pattern in TIME_FORMS:
        out = out.when(t.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))

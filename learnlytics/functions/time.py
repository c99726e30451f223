"""UTC calendar parts of timestamps, independent of the session time zone.

All are computed from the epoch microseconds of the timestamp, so a job gives
the same days and hours whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The platform's reporting span: events on or after SPAN_START and before SPAN_END.
SPAN_START = "2025-01-01T00:00:00Z"
SPAN_END = "2026-07-01T00:00:00Z"
SPAN_FIRST_DAY = "2025-01-01"
SPAN_LAST_DAY = "2026-06-30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(text: str) -> Column:
    """An absolute instant, e.g. ``ts_lit('2025-01-01T00:00:00Z')``."""
    return F.lit(text).cast("timestamp")


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")


def in_span(c) -> Column:
    """True for timestamps inside the reporting span [SPAN_START, SPAN_END)."""
    c = _col(c)
    return (c >= ts_lit(SPAN_START)) & (c < ts_lit(SPAN_END))


def epoch_day(c) -> Column:
    """Whole days since 1970-01-01 UTC (floor, so instants before 1970 go down)."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")


def epoch_hour(c) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_micros(_col(c)) / MICROS_PER_HOUR)


def utc_date(c) -> Column:
    return F.date_from_unix_date(epoch_day(c))


def utc_hour(c) -> Column:
    return F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(c) -> Column:
    """The instant truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def iso_weekday(c) -> Column:
    """1 for Monday to 7 for Sunday, of the UTC date (1970-01-01 was a Thursday)."""
    return (F.pmod(epoch_day(c) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def week_monday(c) -> Column:
    """The Monday (UTC) starting the week of the instant."""
    day = epoch_day(c)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def month_start(c) -> Column:
    """First day of the UTC month of the instant."""
    return F.trunc(utc_date(c), "month")


def seconds_between(start, end) -> Column:
    """(end - start) in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)

"""Time arithmetic on UTC instants, independent of the session time zone.

Every helper works on microseconds since the epoch, so a day is always 24
hours and a month boundary is always the UTC one.  Calendar helpers such as
``to_date`` or ``+ interval 30 days`` follow the session zone and can move an
instant by an hour across a clock change, which would move events between
days and invent or drop 30-day gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Day-first text as exported: one- or two-digit day, month, hour and minute,
# four-digit year, for example "5/1/2026 9:00" or "05/01/2026 09:00".  The
# zone suffix makes the parse read the wall-clock time as UTC whatever the
# session zone; parsing is strict, so 31/02 or a seconds field do not parse.
DAY_FIRST_FORMAT = "d/M/yyyy H:m VV"
UTC_SUFFIX = " UTC"
# The format alone would take more digits than these.
DAY_FIRST_DIGITS = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"
# Text with every number padded is read by its positions, many times faster than by the format.
DAY_FIRST_PADDED = r"^\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d\z"
WHITE_SPACE = " \t\n\x0b\f\r"

# The literal text that stands for a missing value in the exports.
NULL_TEXT = "NULL"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def is_null_text(text: Column | str) -> Column:
    """True where the text is null or, once trimmed, the word NULL."""
    t = _as_col(text)
    return t.isNull() | (_trimmed(t) == F.lit(NULL_TEXT))


def try_parse_day_first(text: Column | str) -> Column:
    """Parse day-first text to a UTC timestamp; null when it does not parse.

    Null input and the text NULL give null too; use :func:`day_first_is_bad`
    to tell a missing value from an unparseable one.
    """
    given = _as_col(text)
    t = _trimmed(given)
    year, month, day = F.substring(given, 7, 4), F.substring(given, 4, 2), F.substring(given, 1, 2)
    date = F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
    hour, minute = F.substring(given, 12, 2).try_cast("long"), F.substring(given, 15, 2).try_cast("long")
    padded = F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(86_400) + hour * F.lit(3_600) + minute * F.lit(60))
    parsed = F.try_to_timestamp(F.concat(t, F.lit(UTC_SUFFIX)), F.lit(DAY_FIRST_FORMAT))
    return F.when(given.rlike(DAY_FIRST_PADDED), padded).when(t.rlike(DAY_FIRST_DIGITS), parsed)


def day_first_is_bad(text: Column | str) -> Column:
    """True where the text is present (not null, not NULL) but does not parse."""
    return ~is_null_text(text) & try_parse_day_first(text).isNull()


def parse_day_first(text: Column | str, what: str = "timestamp") -> Column:
    """Parse day-first text to a UTC timestamp, failing the query on bad text.

    Null and the text NULL give null.  Anything else that is not a valid
    ``d/M/yyyy H:m`` instant (seconds, 31 February, letters) raises, so a job
    never writes a partial result.
    """
    t = _as_col(text)
    bad = F.raise_error(F.concat(F.lit(f"unparseable {what} text: '"), t, F.lit("'"))).cast("timestamp")
    # Named once, so each text is parsed once.
    return F.coalesce(try_parse_day_first(t), F.when(~is_null_text(t), bad))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_as_col(ts))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, rounded down (floor)."""
    diff = micros(end) - micros(start)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def add_days(ts: Column | str, days: int) -> Column:
    """The instant exactly ``days`` x 24 hours after ``ts``."""
    return F.timestamp_micros(micros(ts) + F.lit(days * MICROS_PER_DAY))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    m = micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding an instant."""
    return F.trunc(utc_date(ts), "month")


def to_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Read a datetime, date or ISO text as a UTC instant (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for a UTC instant, whatever the session zone."""
    v = to_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = v - epoch
    us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(us))


def parse_month(month: str | dt.date) -> dt.date:
    """'2026-02' (or any date in it) to the first day of that month."""
    if isinstance(month, str):
        parts = month.split("-")
        return dt.date(int(parts[0]), int(parts[1]), 1)
    return dt.date(month.year, month.month, 1)


def month_bounds(month: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds [first instant, first instant of next month)."""
    first = parse_month(month)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return to_utc(first), to_utc(nxt)


def month_label(month: str | dt.date) -> str:
    """Three-letter lower-case month and the year, e.g. 'feb2026'."""
    first = parse_month(month)
    names = "jan feb mar apr may jun jul aug sep oct nov dec".split()
    return f"{names[first.month - 1]}{first.year}"


def in_month(ts: Column | str, month: str | dt.date) -> Column:
    """True where the instant lies in the month's half-open UTC range."""
    lo, hi = month_bounds(month)
    t = _as_col(ts)
    return (t >= instant(lo)) & (t < instant(hi))

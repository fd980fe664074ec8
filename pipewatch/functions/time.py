"""Time helpers that do not depend on the session time zone.

Log and index timestamps are UTC.  Text dates are parsed with an explicit UTC zone,
days are taken from epoch microseconds, and formatting goes through UTC wall-clock
time, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def expand_year(date_text: Column) -> Column:
    """'YY-MM-DD ...' becomes '20YY-MM-DD ...'; four-digit years stay; null stays null."""
    return F.when(date_text.rlike(r"^\d{2}-\d{2}-\d{2}[ T]"), F.concat(F.lit("20"), date_text)) \
        .otherwise(date_text)


def utc_timestamp(date_text: Column, millis: Column | None = None) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or a two-digit year) as UTC, plus ``millis`` ms.

    Null or malformed text gives null; a null ``millis`` adds nothing.
    """
    full = expand_year(date_text)
    ok = full.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}")

    def part(pos: int, length: int) -> Column:
        return F.substring(full, pos, length).cast("int")

    base = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                part(18, 2), F.lit("UTC"))
    ts = F.when(ok, base)
    if millis is None:
        return ts
    ms = F.coalesce(millis.try_cast("bigint"), F.lit(0))
    return F.timestamp_micros(F.unix_micros(ts) + ms * 1000)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def timestamp_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware (or UTC-naive) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (fractions kept)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

"""Date and time helpers.

All reading times are zone-free (``TIMESTAMP_NTZ``) so that a day never shifts with the
session time zone; instants such as ``received_at`` are compared after conversion to UTC
wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release dates look like 8-Nov-98: day of one or two digits, English month abbreviation,
# two-digit year. Two-digit years 69-99 mean 19xx and 00-68 mean 20xx.
SHORT_DATE_FORMAT = "d-MMM-yy"
PIVOT_YEAR = 2069


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_short_date(c: Column | str, strict: bool = False) -> Column:
    """Parse ``d-MMM-yy`` text into a date with the 1969-2068 century window.

    Invalid text (an impossible day, a four-digit year, a missing year) gives null, or stops
    the query when ``strict`` is set.
    """
    c = _col(c)
    parsed = F.try_to_date(c, SHORT_DATE_FORMAT)
    fixed = F.when(F.year(parsed) >= PIVOT_YEAR, F.add_months(parsed, -1200)).otherwise(parsed)
    if strict:
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("release date does not parse: "), c)),
        ).otherwise(fixed)
    return fixed


def is_valid_short_date(c: Column | str) -> Column:
    """True when the text parses as ``d-MMM-yy``, false otherwise (also for null)."""
    return F.coalesce(F.try_to_date(_col(c), SHORT_DATE_FORMAT).isNotNull(), F.lit(False))


def reading_time(c: Column | str) -> Column:
    """Zone-free date-time of a reading; accepts a space or 'T' between date and time."""
    return _col(c).try_cast("timestamp_ntz")


def reading_date(c: Column | str) -> Column:
    """Calendar date of a reading or day string, with no time-zone shift."""
    return F.to_date(reading_time(c))


_MICROS_PER_DAY = 86_400_000_000


def reading_epoch_micros(t: Column) -> Column:
    """Microseconds since the epoch of a zone-free reading time read as UTC (pure arithmetic,
    no time-zone rules)."""
    day = F.to_date(t)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(day).cast("long") * _MICROS_PER_DAY + (seconds * 1_000_000).cast("long")


def day_deadline_micros(t: Column, hours_after_day_end: int) -> Column:
    """Epoch microseconds of the end of the reading's UTC day plus ``hours_after_day_end``."""
    return (F.unix_date(F.to_date(t)).cast("long") + 1) * _MICROS_PER_DAY + F.lit(
        hours_after_day_end * 3_600_000_000)


def iso_year(d: Column | str) -> Column:
    """ISO 8601 week-numbering year as a long (2018-12-31 is in 2019)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("long")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53, as a long."""
    return F.weekofyear(_col(d)).cast("long")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday as a long: 1 Monday to 7 Sunday."""
    return ((F.dayofweek(_col(d)) + 5) % 7 + 1).cast("long")

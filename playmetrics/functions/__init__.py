"""Column -> Column helpers built only from Spark's built-in functions."""

from playmetrics.functions.dates import (
    iso_week,
    iso_weekday,
    day_deadline_micros,
    iso_year,
    is_valid_short_date,
    parse_short_date,
    reading_date,
    reading_epoch_micros,
    reading_time,
    week_start,
)
from playmetrics.functions.numeric import percent_to_fraction, round_half_even, to_integer
from playmetrics.functions.text import (
    decode_escapes,
    null_if_token,
    strip_leading_whitespace,
)

__all__ = [
    "day_deadline_micros",
    "decode_escapes",
    "is_valid_short_date",
    "iso_week",
    "iso_weekday",
    "iso_year",
    "null_if_token",
    "parse_short_date",
    "percent_to_fraction",
    "reading_date",
    "reading_epoch_micros",
    "reading_time",
    "round_half_even",
    "strip_leading_whitespace",
    "to_integer",
    "week_start",
]

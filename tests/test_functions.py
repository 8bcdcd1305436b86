"""Scalar helpers: dates, escapes, white space, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playmetrics.functions import (
    decode_escapes,
    iso_week,
    iso_weekday,
    iso_year,
    parse_short_date,
    round_half_even,
    strip_leading_whitespace,
    week_start,
)
from playmetrics.functions.dates import reading_epoch_micros
from playmetrics.sources.catalog import split_fields


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_short_dates_use_the_1969_2068_window(spark):
    cases = {
        "8-Nov-98": dt.date(1998, 11, 8),
        "1-Jan-68": dt.date(2068, 1, 1),
        "1-Jan-69": dt.date(1969, 1, 1),
        "21-Aug-12": dt.date(2012, 8, 21),
        "08-nov-05": dt.date(2005, 11, 8),
        "29-Feb-72": dt.date(1972, 2, 29),
        "31-Feb-18": None,
        "29-Feb-97": None,
        "12-Mar-2016": None,
        "3-Oct": None,
        "Coming soon": None,
        " 1-Jan-15": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_short_date, text) == expected, text


def test_strict_short_date_raises(spark):
    import pytest

    with pytest.raises(Exception, match="does not parse"):
        _one(spark, lambda c: parse_short_date(c, strict=True), "31-Feb-19")


def test_escapes_expand_left_to_right(spark):
    # Escape texts made up for the test.
    cases = {
        r"Kr\xe4hen Büro": "Krähen Büro",
        r"\\x41": r"\x41",
        r"\x41\X41": r"A\X41",
        "plain": "plain",
        "": "",
        "end\\": "end\\",
        r"剣の": "剣の",
        r"\xE9": "é",
    }
    for text, expected in cases.items():
        assert _one(spark, decode_escapes, text) == expected, text


def test_leading_whitespace_only(spark):
    assert _one(spark, strip_leading_whitespace, " \t English ") == "English "
    assert _one(spark, strip_leading_whitespace, " ") == ""
    assert _one(spark, strip_leading_whitespace, "　日本語") == "日本語"


def test_iso_calendar(spark):
    rows = spark.createDataFrame(
        [(dt.date(2018, 12, 31),), (dt.date(2019, 1, 6),), (dt.date(2021, 1, 3),), (dt.date(2020, 8, 9),)], "d date"
    ).select(iso_year("d").alias("y"), iso_week("d").alias("w"), week_start("d").alias("s"),
             iso_weekday("d").alias("wd")).collect()
    assert [tuple(r) for r in rows] == [
        (2019, 1, dt.date(2018, 12, 31), 1),
        (2019, 1, dt.date(2018, 12, 31), 7),
        (2020, 53, dt.date(2020, 12, 28), 7),
        (2020, 32, dt.date(2020, 8, 3), 7),
    ]


def test_round_half_even(spark):
    vals = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (3.5,), (2.4,), (-2.5,)], "v double").select(
        round_half_even("v").alias("r")).collect()
    assert [r["r"] for r in vals] == [0.0, 2.0, 2.0, 4.0, 2.0, -2.0]


def test_delay_does_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # 02:30 does not exist on this day in that zone
        t = F.lit("2019-03-10 02:30:00.25").cast("timestamp_ntz")
        got = spark.range(1).select(reading_epoch_micros(t)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 1_552_185_000_250_000


def test_a_very_long_quoted_field_is_one_field(spark):
    text = 'a""b,' * 40_000
    row = spark.createDataFrame([(f'1,"{text}",x',)], "line string").select(split_fields("line").alias("f")).first()
    assert row["f"] == ["1", f'"{text}"', "x"]

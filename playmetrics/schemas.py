"""Declared schemas of the raw inputs and the published tables, plus the fixed lookup values
that define the cleaning rules."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------------------------
# Raw inputs, as the cleaning jobs receive them.
# ---------------------------------------------------------------------------------------------
APP_INFO = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("appid", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("releasedate", T.StringType()),
    T.StructField("freetoplay", T.DoubleType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

PLAYER_HOURLY = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Playercount", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

PLAYER_DAILY = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Playercount", T.DoubleType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Initialprice", T.DoubleType()),
    T.StructField("Finalprice", T.DoubleType()),
    T.StructField("Discount", T.LongType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "app_info": APP_INFO,
    "catalog_lines": CATALOG_LINES,
    "player_hourly": PLAYER_HOURLY,
    "player_daily": PLAYER_DAILY,
    "price_history": PRICE_HISTORY,
}

# ---------------------------------------------------------------------------------------------
# Catalogue files (headerless CSV) and the tolerant reader's rules.
# ---------------------------------------------------------------------------------------------
CATALOG_FILES = ("developers", "publishers", "genres", "languages", "tags", "packages")

# Declared field counts; files not listed take the field count of their first line.
FIXED_WIDTHS = {"developers": 2, "publishers": 2, "genres": 4}

# Field texts read as missing values (the usual CSV null words).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
    "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "None",
)

# Language slots used after the appid: slots 1 to 16.
LANGUAGE_SLOTS = 16

# The junk genre label removed from the genre bridge.
JUNK_GENRES = ("60",)

# Genre labels merged into groups; labels not listed are their own group.
GENRE_GROUPS: dict[str, tuple[str, ...]] = {
    "Action": ("Action", "Adventure", "Gore", "Violent"),
    "Utilities": (
        "Animation & Modeling", "Audio Production", "Design & Illustration", "Education",
        "Photo Editing", "Software Training", "Utilities", "Video Production", "Web Publishing",
    ),
    "RPG": ("RPG", "Simulation"),
    "Casual": ("Casual", "Indie"),
    "Sexual_and_violence": ("Nudity", "Sexual Content"),
    "Free_to_play": ("Early Access", "Free to Play"),
    "Racing_and_sports": ("Racing", "Sports"),
    "Massively_Multiplayer": ("Massively Multiplayer",),
    "Strategy": ("Strategy",),
}

# The nine indicator columns of the one-hot genre table, in their published order.
GENRE_INDICATORS = (
    "Action", "Casual", "Free_to_play", "Massively_Multiplayer", "RPG", "Racing_and_sports",
    "Sexual_and_violence", "Strategy", "Utilities",
)

# Both player-count feeds cover this many days (2017-12-11 to 2020-08-09).
EXPECTED_SERIES_DAYS = 973

# A reading received later than this many hours after the end of its day is late.
LATENESS_HOURS = 48

# ---------------------------------------------------------------------------------------------
# Published star-schema tables.
# ---------------------------------------------------------------------------------------------
T_APP_INFO = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("releasedate", T.DateType()),
    T.StructField("freetoplay", T.LongType()),
])
T_DEV_INFO = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("developerfirm", T.StringType()),
])
T_GENRE_LONG = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("genre", T.StringType()),
])
T_GENRE_ONEHOT = T.StructType(
    [T.StructField("appid", T.LongType())]
    + [T.StructField(f"genre_{g}", T.LongType()) for g in GENRE_INDICATORS]
)
T_PUBLISHER_INFO = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("publisher", T.StringType()),
])
T_APP_LANGUAGES = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("language_count", T.LongType()),
])
T_LANG_COUNT = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("lang_occurrence_count", T.LongType()),
])
T_PLAYER_COUNTS = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("Playercount", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("week", T.LongType()),
    T.StructField("week_start_date", T.DateType()),
])
T_PRICE_INFO = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("Initialprice", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("Discount", T.LongType()),
])
T_PLAYER_COUNTS_ENRICHED = T.StructType(list(T_PLAYER_COUNTS.fields) + [
    T.StructField("app_type", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("is_free_to_play", T.LongType()),
    T.StructField("developer_firm", T.StringType()),
    T.StructField("count_of_language_available", T.LongType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("discount_percentage", T.DoubleType()),
])

# Table name -> declared schema, in build order.
STAR_TABLES: dict[str, T.StructType] = {
    "t_app_info": T_APP_INFO,
    "t_dev_info": T_DEV_INFO,
    "t_genre_info_long_format_summary": T_GENRE_LONG,
    "t_genre_info_onehot_enc": T_GENRE_ONEHOT,
    "t_publisher_info": T_PUBLISHER_INFO,
    "t_app_languages_info": T_APP_LANGUAGES,
    "t_lang_occurence_count": T_LANG_COUNT,
    "t_player_counts": T_PLAYER_COUNTS,
    "t_price_info": T_PRICE_INFO,
}
ENRICHED_VIEW = "t_player_counts_enriched"

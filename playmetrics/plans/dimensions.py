"""Dimension and bridge tables of the star schema, cleaned from the raw catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.dates import is_valid_short_date, parse_short_date
from playmetrics.functions.numeric import to_integer
from playmetrics.functions.text import strip_leading_whitespace
from playmetrics.operators.aggregates import value_counts, with_group_count
from playmetrics.operators.cleaning import (
    drop_all_null,
    drop_any_null,
    exclude_values,
    fill_nulls,
    filter_by_char_count,
    keep_first,
)
from playmetrics.operators.reshape import group_categories, melt_slots, one_hot
from playmetrics.schemas import GENRE_GROUPS, GENRE_INDICATORS, JUNK_GENRES, LANGUAGE_SLOTS
from playmetrics.sources.catalog import (
    catalog_fields_unbounded,
    catalog_file,
    catalog_widths,
    parse_catalog,
)
from playmetrics.sources.csv_files import read_catalog_files

# ---------------------------------------------------------------------------------------------
# App dimension
# ---------------------------------------------------------------------------------------------
def app_candidates(app_info: DataFrame) -> DataFrame:
    """Catalogue lines that reach date parsing: lines with a type or a date, the first line of
    each name in file order (null names are one name), whose date has exactly two dashes."""
    typed = drop_all_null(app_info, ["type", "releasedate"])
    firsts = keep_first(typed, ["name"], "line_no")
    return filter_by_char_count(firsts, "releasedate", "-", 2)


def _with_rejection(candidates: DataFrame) -> DataFrame:
    reason = (
        F.when(~is_valid_short_date("releasedate"), F.lit("bad_date"))
        .when(F.col("freetoplay").isNull(), F.lit("null_flag"))
    )
    return candidates.withColumn("_date", parse_short_date("releasedate")).withColumn("reason", reason)


def app_dimension(app_info: DataFrame, strict: bool = False) -> DataFrame:
    """The app dimension: one row per surviving catalogue line, date parsed, flag truncated to
    an integer. Lines with an unparseable date or a missing flag are left out (see
    ``rejected_app_lines``); with ``strict`` the first such line stops the query."""
    checked = _with_rejection(app_candidates(app_info))
    if strict:
        checked = checked.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
                F.lit("app line "), F.col("line_no").cast("string"), F.lit(" rejected: "),
                F.col("reason")))).otherwise(F.col("reason")),
        )
    return _typed_apps(checked).drop("line_no")


def _typed_apps(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        F.col("line_no"),
        F.col("appid"),
        F.col("type"),
        F.col("name"),
        F.col("_date").alias("releasedate"),
        to_integer("freetoplay").alias("freetoplay"),
    )


def kept_app_lines(app_info: DataFrame) -> DataFrame:
    """The rows of the app dimension with the ``line_no`` that each comes from."""
    return _typed_apps(_with_rejection(app_candidates(app_info)))


def first_per_app(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``appid`` and ``columns`` of each app's row with the least ``order``; rows without an app are left out."""
    first = rows.where("appid IS NOT NULL").groupBy("appid").agg(F.min_by(F.struct(*columns), order).alias("_first"))
    return first.select("appid", "_first.*")


def rejected_app_lines(app_info: DataFrame) -> DataFrame:
    """Catalogue lines that reach date parsing but cannot become a dimension row, with the
    reason: ``bad_date`` or ``null_flag``."""
    checked = _with_rejection(app_candidates(app_info))
    return checked.filter(F.col("reason").isNotNull()).select(
        "line_no", "appid", "type", "name", "releasedate", "freetoplay", "reason"
    )


def import_catalog(spark: SparkSession, files: Mapping[str, str], encoding: str = "UTF-8") -> DataFrame:
    """Parse catalogue files on disk (catalogue name -> path), written in any encoding: ``file, fields``."""
    return parse_all(read_catalog_files(spark, files, encoding)).select("file", "fields")


# ---------------------------------------------------------------------------------------------
# Developers and publishers
# ---------------------------------------------------------------------------------------------
def developer_dimension(parsed: DataFrame) -> DataFrame:
    """One row per parsed developers line that names a developer."""
    devs = catalog_file(parsed, "developers", ["appid", "developerfirm"])
    return devs.filter(F.col("developerfirm").isNotNull())


def publisher_dimension(parsed: DataFrame) -> DataFrame:
    """One row per parsed publishers line; a missing publisher becomes 'unknown'."""
    return fill_nulls(catalog_file(parsed, "publishers", ["appid", "publisher"]), {"publisher": "unknown"})


# ---------------------------------------------------------------------------------------------
# Genres
# ---------------------------------------------------------------------------------------------
def genre_bridge(parsed: DataFrame) -> DataFrame:
    """Long app-to-genre rows: the three genre slots melted, nulls and the junk label removed.
    Labels are kept as written and repeats stay."""
    genres = catalog_file(parsed, "genres", ["appid", "genre1", "genre2", "genre3"])
    long = melt_slots(genres, ["appid"], ["genre1", "genre2", "genre3"], "genre")
    return exclude_values(drop_any_null(long, ["appid", "genre"]), "genre", JUNK_GENRES)


def genre_group_pairs(bridge: DataFrame) -> DataFrame:
    """Distinct (appid, genre group) pairs, labels mapped onto the nine groups."""
    grouped = bridge.select("appid", group_categories("genre", GENRE_GROUPS).alias("genre"))
    return grouped.distinct()


def genre_indicators(bridge: DataFrame) -> DataFrame:
    """One row per distinct (appid, group) with nine 0/1 ``genre_<group>`` columns; a group
    outside the nine gives an all-zero row. Rows of one app are not merged."""
    return one_hot(genre_group_pairs(bridge), "genre", GENRE_INDICATORS, prefix="genre")


# ---------------------------------------------------------------------------------------------
# Languages
# ---------------------------------------------------------------------------------------------
def language_bridge(parsed: DataFrame, slots: int = LANGUAGE_SLOTS) -> DataFrame:
    """App-language rows from slots 1..``slots`` of the languages file, leading white space
    stripped, with each app's number of rows (repeats and empty strings included)."""
    langs = parsed.filter(F.col("file") == "languages").select(
        F.get(F.col("fields"), F.lit(0)).try_cast("long").alias("appid"),
        F.slice(F.col("fields"), 2, slots).alias("_langs"),
    )
    long = langs.select("appid", F.explode("_langs").alias("language")).filter(
        F.col("appid").isNotNull() & F.col("language").isNotNull()
    ).select("appid", strip_leading_whitespace("language").alias("language"))
    return with_group_count(long, ["appid"], name="language_count", how="inner")


def language_popularity(bridge: DataFrame) -> DataFrame:
    """Rows per distinct language value over all apps: ``language, lang_occurrence_count``."""
    return value_counts(bridge, "language", "lang_occurrence_count")


# ---------------------------------------------------------------------------------------------
# Tags and packages (cleaned for search and reporting)
# ---------------------------------------------------------------------------------------------
def tag_bridge(catalog_lines: DataFrame) -> DataFrame:
    """Distinct (appid, tag) pairs of the tags file, read with no width limit."""
    tags = catalog_fields_unbounded(catalog_lines.filter(F.col("file") == "tags"))
    pairs = tags.select(
        F.get(F.col("fields"), F.lit(0)).try_cast("long").alias("appid"),
        F.explode(F.slice(F.col("fields"), 2, F.greatest(F.size("fields") - 1, F.lit(0)))).alias("tag"),
    )
    return pairs.filter(F.col("appid").isNotNull() & F.col("tag").isNotNull()).distinct()


def tag_popularity(tags: DataFrame) -> DataFrame:
    """Distinct apps per tag: ``tag, apps``."""
    return tags.groupBy("tag").agg(F.count_distinct("appid").alias("apps"))


def package_bridge(parsed: DataFrame) -> DataFrame:
    """Distinct (appid, packageid, title) rows of the packages file."""
    pk = catalog_file(parsed, "packages", ["appid", "packageid", "title"], integer_fields=(0, 1))
    return pk.filter(F.col("appid").isNotNull() & F.col("packageid").isNotNull()).distinct()


def parse_all(catalog_lines: DataFrame, strict: bool = False) -> DataFrame:
    """The whole catalogue parsed once with each file's width."""
    return parse_catalog(catalog_lines, catalog_widths(catalog_lines), strict=strict)

"""Lazily defined star-schema relations over one set of raw tables.

Each property is a DataFrame definition, not a materialisation: a job that needs only the
fact table plans only the fact table, and Catalyst prunes and pushes down across the whole
chain from raw scan to result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from playmetrics.plans import dimensions, enriched, facts
from playmetrics.sources.catalog import named_fields, parse_file
from playmetrics.sources.raw import RawTables


class Star:
    """The cleaned tables and the enriched view, defined over raw tables."""

    def __init__(self, raw: RawTables, strict: bool = False):
        self.raw = raw
        self.strict = strict

    @cached_property
    def catalog(self) -> DataFrame:
        return dimensions.parse_all(self.raw.catalog_lines)

    def catalog_file(self, file: str) -> DataFrame:
        """One catalogue file parsed on its own (a single pass when its width is declared)."""
        return parse_file(self.raw.catalog_lines, file)

    def catalog_rows(self, file: str, names: list[str]) -> DataFrame:
        """One catalogue file's fields under ``names``, with the ``line_id`` of each line."""
        return named_fields(self.catalog_file(file), names)

    @cached_property
    def apps(self) -> DataFrame:
        return dimensions.app_dimension(self.raw.app_info, strict=self.strict)

    @cached_property
    def rejected_apps(self) -> DataFrame:
        return dimensions.rejected_app_lines(self.raw.app_info)

    @cached_property
    def developers(self) -> DataFrame:
        return dimensions.developer_dimension(self.catalog_file("developers"))

    @cached_property
    def publishers(self) -> DataFrame:
        return dimensions.publisher_dimension(self.catalog_file("publishers"))

    @cached_property
    def genres(self) -> DataFrame:
        return dimensions.genre_bridge(self.catalog_file("genres"))

    @cached_property
    def genre_indicators(self) -> DataFrame:
        return dimensions.genre_indicators(self.genres)

    @cached_property
    def languages(self) -> DataFrame:
        return dimensions.language_bridge(self.catalog_file("languages"))

    @cached_property
    def language_popularity(self) -> DataFrame:
        return dimensions.language_popularity(self.languages)

    @cached_property
    def facts(self) -> DataFrame:
        return facts.player_count_fact(self.raw.player_hourly, self.raw.player_daily)

    @cached_property
    def prices(self) -> DataFrame:
        return facts.price_fact(self.raw.price_history)

    @cached_property
    def enriched(self) -> DataFrame:
        return enriched.player_counts_enriched(
            self.facts, self.apps, self.developers, self.languages, self.publishers, self.prices
        )

    def tables(self) -> dict[str, DataFrame]:
        """The nine published tables, by table name."""
        return {
            "t_app_info": self.apps,
            "t_dev_info": self.developers,
            "t_genre_info_long_format_summary": self.genres,
            "t_genre_info_onehot_enc": self.genre_indicators,
            "t_publisher_info": self.publishers,
            "t_app_languages_info": self.languages,
            "t_lang_occurence_count": self.language_popularity,
            "t_player_counts": self.facts,
            "t_price_info": self.prices,
        }

"""The raw input tables: read from a folder of Parquet files, or from the CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from playmetrics.schemas import RAW_TABLES
from playmetrics.sources.csv_files import read_catalog_files, read_csv_headered

# Raw CSV export file names of each raw table; the catalogue table gathers six files.
CSV_FILES = {
    "app_info": "applicationInformation.csv",
    "player_hourly": "Playercount_top1000.csv",
    "player_daily": "Playercount_bottom1000.csv",
    "price_history": "Priceshistory.csv",
}
CATALOG_CSV_FILES = {
    "developers": "applicationDevelopers.csv",
    "publishers": "applicationPublishers.csv",
    "genres": "applicationGenres.csv",
    "languages": "applicationSupportedlanguages.csv",
    "tags": "applicationTags.csv",
    "packages": "applicationPackages.csv",
}


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the five raw tables.

    Every read uses the declared schema, so a drifted file fails loudly instead of being
    re-typed by inference, and Catalyst can prune columns and push filters into the scan.
    """

    spark: SparkSession
    root: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"no raw table {name!r}")
        schema = RAW_TABLES[name]
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def app_info(self) -> DataFrame:
        return self.table("app_info")

    @property
    def catalog_lines(self) -> DataFrame:
        return self.table("catalog_lines")

    @property
    def player_hourly(self) -> DataFrame:
        return self.table("player_hourly")

    @property
    def player_daily(self) -> DataFrame:
        return self.table("player_daily")

    @property
    def price_history(self) -> DataFrame:
        return self.table("price_history")


def load_raw(spark: SparkSession, root: str) -> RawTables:
    """Handles on the raw tables stored as ``<root>/<name>.parquet``."""
    return RawTables(spark, root)


def load_raw_csv(spark: SparkSession, csv_dir: str) -> RawTables:
    """The raw tables read straight from the CSV exports in ``csv_dir``."""
    base = csv_dir.rstrip("/")
    frames = {
        name: read_csv_headered(spark, f"{base}/{file}", RAW_TABLES[name],
                                order_column="line_no" if name == "app_info" else None)
        for name, file in CSV_FILES.items()
    }
    frames["catalog_lines"] = read_catalog_files(
        spark, {name: f"{base}/{file}" for name, file in CATALOG_CSV_FILES.items()})
    return RawTables(spark, None, frames)

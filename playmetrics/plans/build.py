"""The whole batch build: raw tables to the nine star-schema tables and the enriched view.

The build reads the raw tables under their declared schemas, writes every table under its
declared schema into a new run folder, exports each as headered CSV, quarantines app lines
the dimension rejects, reports the repeated fact keys, commits the run and finally defines
the enriched view over the stored tables. Later steps read the stored tables back, so each
table is computed once and lineage stays short.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators.quality import duplicate_row_count
from playmetrics.plans import dimensions, enriched, facts
from playmetrics.plans.star import Star
from playmetrics.schemas import ENRICHED_VIEW, STAR_TABLES
from playmetrics.sinks.tables import TableStore
from playmetrics.sources.raw import RawTables

log = logging.getLogger(__name__)


class RejectedLinesError(RuntimeError):
    """A strict build found catalogue lines the app dimension cannot take."""


class IncompleteStoreError(LookupError):
    """The store lacks tables that only a whole build writes."""


# The fact table is stored in one folder per ISO year, so queries on a period read only the
# years they need.
PARTITIONING = {"t_player_counts": ("year",)}


def build_star_schema(spark: SparkSession, raw: RawTables, out_dir: str, strict: bool = False,
                      export_csv: bool = True, parallelism: int = 8) -> DataFrame:
    """Run the build into ``out_dir`` and return ``relation, row_count`` per stored relation.

    With ``strict`` the build stops before committing when any app line is rejected, so the
    previously committed tables stay current. ``parallelism`` bounds how many independent
    table writes run at once.
    """
    store = TableStore(spark, out_dir)
    run = store.begin()

    def table(pool: ThreadPoolExecutor, name: str, df: DataFrame) -> Future:
        return pool.submit(run.write_table, name, df, STAR_TABLES[name], PARTITIONING.get(name, ()))

    # Each write is its own Spark job; independent ones run at once so that small dimension
    # writes do not leave the cluster idle. Only this thread waits on results, in dependency
    # order: the parsed catalogue stage, then the tables built on stored tables.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rejected_f = pool.submit(run.write_side, "quarantine", "app_info",
                                 dimensions.rejected_app_lines(raw.app_info))
        if strict and rejected_f.result().limit(1).count() > 0:
            raise RejectedLinesError(f"app lines rejected; see {run.path}/quarantine/app_info")
        stage_f = pool.submit(run.write_side, "stage", "catalog", dimensions.parse_all(raw.catalog_lines))
        futures = {
            "t_player_counts": table(pool, "t_player_counts",
                                     facts.player_count_fact(raw.player_hourly, raw.player_daily)),
            "t_price_info": table(pool, "t_price_info", facts.price_fact(raw.price_history)),
            "t_app_info": table(pool, "t_app_info", dimensions.app_dimension(raw.app_info)),
        }
        catalog = stage_f.result()
        futures["t_dev_info"] = table(pool, "t_dev_info", dimensions.developer_dimension(catalog))
        futures["t_publisher_info"] = table(pool, "t_publisher_info", dimensions.publisher_dimension(catalog))
        futures["t_genre_info_long_format_summary"] = table(
            pool, "t_genre_info_long_format_summary", dimensions.genre_bridge(catalog))
        futures["t_app_languages_info"] = table(pool, "t_app_languages_info", dimensions.language_bridge(catalog))
        futures["t_genre_info_onehot_enc"] = table(
            pool, "t_genre_info_onehot_enc",
            dimensions.genre_indicators(futures["t_genre_info_long_format_summary"].result()))
        futures["t_lang_occurence_count"] = table(
            pool, "t_lang_occurence_count",
            dimensions.language_popularity(futures["t_app_languages_info"].result()))
        report_f = pool.submit(
            run.write_side, "reports", "duplicate_fact_rows",
            duplicate_row_count(futures["t_player_counts"].result(), ["appid", "date"]))
        for f in futures.values():
            f.result()
        rejected_f.result()
        if export_csv:
            exports = [pool.submit(run.export_csv, n, [f.name for f in STAR_TABLES[n].fields])
                       for n in STAR_TABLES]
            for f in exports:
                f.result()
        report = report_f.result()
    log.info("fact rows whose (appid, date) repeats: %s", report.first()["duplicate_rows"])
    run.commit()

    return publish_views(spark, store)


def refresh_table(spark: SparkSession, raw: RawTables, out_dir: str, name: str) -> None:
    """Replace one stored table by what the raw tables give now; the other eight stay. Readers see
    the old table until the new one is whole. A store without a whole build is refused, as one new
    table could not be read with the others."""
    store = TableStore(spark, out_dir)
    committed_tables(store)
    run = store.begin()
    run.write_table(name, Star(raw).tables()[name], STAR_TABLES[name], PARTITIONING.get(name, ()))
    run.commit()


def committed_tables(store: TableStore) -> dict[str, str]:
    """The folders of the current tables, all nine of them."""
    commit = store.latest() or {}
    missing = [name for name in STAR_TABLES if name not in commit]
    if missing:
        raise IncompleteStoreError(f"build the star schema first: {store.root} has no {', '.join(missing)}")
    return commit


def define_views(spark: SparkSession, store: TableStore) -> None:
    """Register the latest committed tables and the enriched view as temporary views."""
    commit = committed_tables(store)
    tables = {name: store.read(name, schema, commit) for name, schema in STAR_TABLES.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    view = enriched.player_counts_enriched(
        spark.table("t_player_counts"), spark.table("t_app_info"), spark.table("t_dev_info"),
        spark.table("t_app_languages_info"), spark.table("t_publisher_info"), spark.table("t_price_info"),
    )
    view.createOrReplaceTempView(ENRICHED_VIEW)


# The list price, by relation: what a refresh of the prices changes.
LIST_PRICE = {"t_price_info": "Initialprice", ENRICHED_VIEW: "original_price"}


def relation_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Define the views and return ``relation, row_count, priced_count`` for the ten relations;
    ``priced_count`` counts rows with a list price, and is null for relations without one."""
    define_views(spark, store)
    counts = None
    for name in [*STAR_TABLES, ENRICHED_VIEW]:
        priced = F.count(LIST_PRICE[name]) if name in LIST_PRICE else F.lit(None).cast("long")
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), priced.alias("priced_count")).select(
            F.lit(name).alias("relation"), "row_count", "priced_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_views(spark: SparkSession, store: TableStore) -> DataFrame:
    """Define the views and return ``relation, row_count`` for the ten relations."""
    return relation_counts(spark, store).select("relation", "row_count")


def refresh_report(spark: SparkSession, raw: RawTables, out_dir: str, name: str) -> DataFrame:
    """Replace one stored table and return, for each of the ten relations, its rows before and after and
    those among them with a list price, as another session reads them:
    ``relation, rows_before, rows_after, priced_before, priced_after``."""
    before, after = spark.newSession(), spark.newSession()
    # Counted lazily, but over the folders of the commit that is current now.
    old = relation_counts(before, TableStore(before, out_dir)).withColumnsRenamed({"row_count": "rows_before", "priced_count": "priced_before"})
    refresh_table(spark, raw, out_dir, name)
    new = relation_counts(after, TableStore(after, out_dir)).withColumnsRenamed({"row_count": "rows_after", "priced_count": "priced_after"})
    return old.join(new, "relation").select("relation", "rows_before", "rows_after", "priced_before", "priced_after")

"""Named jobs. Each takes ``(spark, raw_dir)``, where ``raw_dir`` holds the raw tables as
``<name>.parquet``, and returns the job's result as a DataFrame (lazy unless the job has to
write). These are the entry points a scheduler or a notebook calls."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import cleaning, keys, quality
from playmetrics.plans import build, colocated, dimensions, panel, promotion_effect, search, success
from playmetrics.plans import enriched as enriched_plan
from playmetrics.plans.facts import daily_part, hourly_part, player_count_fact_by_feed
from playmetrics.plans.periods import DailySummaries
from playmetrics.plans.reports import checks, genres, portfolio, prices, series, similarity, trends
from playmetrics.plans.star import Star
from playmetrics.schemas import PLAYER_DAILY, PLAYER_HOURLY, RAW_TABLES
from playmetrics.settings import job_dir, new_run_id
from playmetrics.sinks.tables import TableStore
from playmetrics.sources import catalog as catalog_source
from playmetrics.sources.files import input_version, resumable_checkpoint
from playmetrics.sources.raw import load_raw
from playmetrics.streaming.backfill import PublishedDays, repair_late_days
from playmetrics.streaming.enriched_stream import EnrichedStream
from playmetrics.streaming.hourly_rollup import HourlyRollup, stream_table
from playmetrics.streaming.upsert import KeyedReadings


def _star(spark: SparkSession, raw_dir: str) -> Star:
    return Star(load_raw(spark, raw_dir))


# ---------------------------------------------------------------------------------------------
# Star-schema tables and the enriched view
# ---------------------------------------------------------------------------------------------
def app_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned app dimension (t_app_info)."""
    return _star(spark, raw_dir).apps


def developer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """App and developer rows (t_dev_info)."""
    return _star(spark, raw_dir).developers


def publisher_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """App and publisher rows, missing publishers as 'unknown' (t_publisher_info)."""
    return _star(spark, raw_dir).publishers


def genre_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Long app-to-genre table for reporting (t_genre_info_long_format_summary)."""
    return _star(spark, raw_dir).genres


def genre_indicators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-hot genre groups per app and group (t_genre_info_onehot_enc)."""
    return _star(spark, raw_dir).genre_indicators


def language_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """App-language rows with each app's language count (t_app_languages_info)."""
    return _star(spark, raw_dir).languages


def language_popularity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each language occurs (t_lang_occurence_count)."""
    return _star(spark, raw_dir).language_popularity


def player_count_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily player counts from both feeds with ISO calendar fields (t_player_counts)."""
    return _star(spark, raw_dir).facts


def price_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily prices (t_price_info)."""
    return _star(spark, raw_dir).prices


def player_counts_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The enriched daily player-count view."""
    return _star(spark, raw_dir).enriched


def activity_before_release(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enriched rows dated before the app's release."""
    return enriched_plan.activity_before_release(_star(spark, raw_dir).enriched)


def build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole batch build into the shared folder; returns each relation's row count."""
    return build.build_star_schema(spark, load_raw(spark, raw_dir), _store_dir(spark, raw_dir))


def _store_dir(spark: SparkSession, raw_dir: str) -> str:
    """The folder of the tables built from ``raw_dir``, the same in every session."""
    return job_dir(spark, "star_schema", _folder_key(raw_dir))


def _folder_key(raw_dir: str) -> str:
    """A folder's last name and a digest of its whole path, so that folders of one name stay apart."""
    path = raw_dir.rstrip("/")
    return f"{path.rsplit('/', 1)[-1]}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def publish_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Define the stored tables and the enriched view in this session, without a rebuild."""
    return build.publish_views(spark, TableStore(spark, _store_dir(spark, raw_dir)))


def refresh_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the stored price table by the current prices, and define the views anew."""
    build.refresh_table(spark, load_raw(spark, raw_dir), _store_dir(spark, raw_dir), "t_price_info")
    return publish_views(spark, raw_dir)


def weekly_enriched_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The enriched view per app and ISO week with its attributes, for dashboards."""
    return enriched_plan.weekly_enriched_dashboard(_star(spark, raw_dir).enriched)


def unique_daily_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store and return one row per app and day with attributes and price; contradicting source rows
    go to a quarantine table."""
    return panel.publish_panel(_star(spark, raw_dir), TableStore(spark, job_dir(spark, "daily_panel", _folder_key(raw_dir))))


def colocated_enriched_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store facts and prices bucketed alike, and return the enriched view over them."""
    run = new_run_id()
    return colocated.colocated_enriched_view(spark, _star(spark, raw_dir), job_dir(spark, "colocated", _folder_key(raw_dir), run),
                                             "playmetrics_" + run.replace("-", "_").lower())


# ---------------------------------------------------------------------------------------------
# Catalogue reading and validation
# ---------------------------------------------------------------------------------------------
def catalog_csv_parse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every kept catalogue line as its list of cleaned fields."""
    return _star(spark, raw_dir).catalog


def catalog_bad_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue lines skipped for having more fields than their file's width."""
    return catalog_source.bad_catalog_lines(load_raw(spark, raw_dir).catalog_lines)


def decode_escapes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue lines holding backslash escapes, with the escapes expanded."""
    return catalog_source.escaped_lines(load_raw(spark, raw_dir).catalog_lines)


def release_date_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue lines that a strict dimension build would stop on."""
    return _star(spark, raw_dir).rejected_apps


def profile_catalog_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalogue file: lines, blanks, over-long lines, kept lines, apps and widths."""
    return catalog_source.catalog_profile(load_raw(spark, raw_dir).catalog_lines)


def duplicate_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw catalogue lines whose exact name is shared with another line, sorted by name."""
    return checks.duplicate_names(load_raw(spark, raw_dir).app_info)


def name_collisions_normalised(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue lines whose names collide after Unicode, case and space normalisation."""
    return checks.name_collisions_normalised(load_raw(spark, raw_dir).app_info)


def tag_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct app and tag pairs."""
    return dimensions.tag_bridge(load_raw(spark, raw_dir).catalog_lines)


def tag_popularity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps per tag."""
    return dimensions.tag_popularity(dimensions.tag_bridge(load_raw(spark, raw_dir).catalog_lines))


def package_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct app, package and title rows."""
    return dimensions.package_bridge(_star(spark, raw_dir).catalog_file("packages"))


def dimension_key_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps with more than one row in a dimension."""
    st = _star(spark, raw_dir)
    return checks.dimension_key_duplicates(st.apps, st.developers, st.publishers, st.languages)


# ---------------------------------------------------------------------------------------------
# Data-quality checks
# ---------------------------------------------------------------------------------------------
def profile_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every raw column."""
    raw = load_raw(spark, raw_dir)
    return checks.profile_tables({
        name: raw.table(name)
        for name in ("app_info", "catalog_lines", "player_hourly", "player_daily", "price_history")
    })


def approx_distinct_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct counts of every column of the hourly feed."""
    return quality.approx_distinct_profile(load_raw(spark, raw_dir).player_hourly)


def incomplete_series_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw daily rows of apps without a complete series."""
    return checks.incomplete_series_daily(load_raw(spark, raw_dir).player_daily)


def incomplete_series_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rolled-up hourly days of apps without a complete series."""
    return checks.incomplete_series_hourly(load_raw(spark, raw_dir).player_hourly)


def rows_with_nulls_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw daily rows with a missing value."""
    return cleaning.rows_with_nulls(load_raw(spark, raw_dir).player_daily)


def rows_with_nulls_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw price rows with a missing value."""
    return cleaning.rows_with_nulls(load_raw(spark, raw_dir).price_history)


def duplicate_readings_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily-feed rows whose app and day repeat."""
    return checks.duplicate_readings(load_raw(spark, raw_dir).player_daily)


def duplicate_readings_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly-feed readings whose app and time stamp repeat."""
    return checks.duplicate_readings(load_raw(spark, raw_dir).player_hourly)


def duplicate_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose app and date repeat."""
    return quality.non_unique_rows(_star(spark, raw_dir).facts, ["appid", "date"])


def duplicate_fact_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The number of fact rows whose app and date repeat."""
    return quality.duplicate_row_count(_star(spark, raw_dir).facts, ["appid", "date"])


def price_days_per_app(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price rows, distinct days and the price period per app."""
    return checks.price_days_per_app(load_raw(spark, raw_dir).price_history)


def all_null_days_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly app-days without any count, which the roll-up drops."""
    return checks.all_null_days_hourly(load_raw(spark, raw_dir).player_hourly)


def null_only_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily-feed apps whose every count is null."""
    return checks.null_only_series(load_raw(spark, raw_dir).player_daily)


def orphan_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed and price rows whose app is missing from the app dimension."""
    st = _star(spark, raw_dir)
    raw = st.raw
    return checks.orphan_facts(st.apps, {
        "player_hourly": raw.player_hourly,
        "player_daily": raw.player_daily,
        "price_history": raw.price_history,
    })


def feed_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps in both player-count feeds and their shared dates."""
    raw = load_raw(spark, raw_dir)
    return checks.feed_overlap(hourly_part(raw.player_hourly), daily_part(raw.player_daily))


def enriched_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enriched-view keys carrying more than one row."""
    return checks.enriched_fanout(_star(spark, raw_dir).enriched)


def dimension_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of fact apps that each dimension describes."""
    st = _star(spark, raw_dir)
    return checks.dimension_coverage(st.facts, st.apps, {
        "developer": st.developers,
        "publisher": st.publishers,
        "language": st.languages,
        "genre": st.genres,
        "price": st.prices,
    })


def facts_before_release_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per app, how many enriched rows precede its release and by how long."""
    enr = _star(spark, raw_dir).enriched
    return checks.facts_before_release_summary(enr, enriched_plan.activity_before_release(enr))


def final_price_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw final prices that do not match list price and discount."""
    return checks.final_price_consistency(load_raw(spark, raw_dir).price_history)


def late_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly readings received after their day's lateness bound."""
    return checks.late_readings(load_raw(spark, raw_dir).player_hourly)


def apps_without_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """App-dimension rows with no player counts."""
    st = _star(spark, raw_dir)
    return checks.apps_without_facts(st.apps, st.facts)


def similar_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Names of apps, developers and publishers that are one typing error apart."""
    st = _star(spark, raw_dir)
    return similarity.similar_names(st.raw.app_info, st.developers, st.publishers)


def raw_key_discovery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row, for each raw table."""
    raw, rows = load_raw(spark, raw_dir), []
    for name in RAW_TABLES:
        found, surplus = keys.minimal_keys(raw.table(name))
        rows += [(name, ",".join(k), surplus) for k in found]
    return spark.createDataFrame(rows, "table_name string, key_columns string, surplus_rows long")


# ---------------------------------------------------------------------------------------------
# Player-activity analytics
# ---------------------------------------------------------------------------------------------
def app_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw readings of the busiest app of the hourly feed, which is the same at every scale."""
    return series.app_series(load_raw(spark, raw_dir).player_hourly, app_id=7370)


def app_lifetime_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per app: first and last date, active days, coverage, peak and mean players."""
    return series.app_lifetime_summary(_star(spark, raw_dir).facts)


def weekly_player_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly player-count summary per app."""
    return series.weekly_player_counts(_star(spark, raw_dir).facts)


def top_apps_per_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten apps with the highest mean players in each ISO week."""
    return series.top_apps_per_week(_star(spark, raw_dir).facts)


def rolling_7day_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing seven-day mean players per app and date."""
    return series.rolling_7day_players(_star(spark, raw_dir).facts)


def day_over_day_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change of each app's players against its previous reported day."""
    return series.day_over_day_change(_star(spark, raw_dir).facts)


def series_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of missing days inside each app's series."""
    return series.series_gaps(_star(spark, raw_dir).facts)


def weekday_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean players by weekday relative to each app's mean."""
    return series.weekday_profile(_star(spark, raw_dir).facts)


def monthly_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average month index of players across apps."""
    return series.monthly_seasonality(_star(spark, raw_dir).facts)


def hourly_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean raw reading by hour of day per app."""
    return series.hourly_profile(load_raw(spark, raw_dir).player_hourly)


def peak_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Peak concurrent players per app and when it first occurred."""
    return series.peak_players(load_raw(spark, raw_dir).player_hourly)


def approx_player_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw readings per app."""
    return series.approx_player_quantiles(load_raw(spark, raw_dir).player_hourly)


def approx_daily_player_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median player count across apps per date."""
    return series.approx_daily_player_median(_star(spark, raw_dir).facts)


def apps_reporting_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps reported per day by each feed."""
    raw = load_raw(spark, raw_dir)
    return series.apps_reporting_per_day(player_count_fact_by_feed(raw.player_hourly, raw.player_daily))


def player_count_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days on which an app's players double or halve against its recent level."""
    return trends.player_count_anomalies(_star(spark, raw_dir).facts)


def player_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players of each active app in the last four weeks, forecast from what came before."""
    return trends.player_forecast(_star(spark, raw_dir).facts)


def period_activity_sketches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active apps and typical player counts per calendar month and year, from daily summaries."""
    summaries = DailySummaries(spark, job_dir(spark, "daily_summaries", _folder_key(raw_dir), new_run_id()))
    summaries.add(load_raw(spark, raw_dir).player_hourly)
    return summaries.answer(summaries.months_and_years())


# ---------------------------------------------------------------------------------------------
# Prices and promotions
# ---------------------------------------------------------------------------------------------
def price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List-price and discount changes per app."""
    return prices.price_changes(_star(spark, raw_dir).prices)


def promotion_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of consecutive discounted days per app."""
    return prices.promotion_periods(_star(spark, raw_dir).prices)


def promotion_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean players during each promotion against the week before."""
    st = _star(spark, raw_dir)
    return prices.promotion_uplift(prices.promotion_periods(st.prices), st.facts)


def discount_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per app, players on discounted against full-price days."""
    st = _star(spark, raw_dir)
    return prices.discount_effect(st.facts, st.prices)


def promotion_effect_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per genre group, the effect of discounts on players beside the levels of apps and dates."""
    st = _star(spark, raw_dir)
    return promotion_effect.promotion_effect_model(spark, st.facts, st.prices, st.genre_indicators)


def price_asof_player_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player counts with the last known price carried forward."""
    st = _star(spark, raw_dir)
    return prices.price_asof_player_counts(st.facts, st.prices)


def price_tier_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean players per list-price band and ISO year."""
    st = _star(spark, raw_dir)
    return prices.price_tier_players(st.facts, st.prices)


def price_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per fact app, the share of its dates with a same-day price."""
    st = _star(spark, raw_dir)
    return prices.price_coverage(st.facts, st.prices)


# ---------------------------------------------------------------------------------------------
# Genres, languages, portfolios
# ---------------------------------------------------------------------------------------------
def genre_group_daily_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily players per genre group."""
    st = _star(spark, raw_dir)
    return genres.genre_group_daily_players(st.genre_indicators, st.facts)


def weekly_genre_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each ISO week's players per genre group."""
    st = _star(spark, raw_dir)
    return genres.weekly_genre_share(st.genre_indicators, st.facts)


def players_by_genre_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player activity per original genre label."""
    st = _star(spark, raw_dir)
    return genres.players_by_genre_label(st.genres, st.facts)


def genre_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps carrying each pair of genre groups."""
    return genres.genre_cooccurrence(_star(spark, raw_dir).genre_indicators)


def genre_pca(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Principal components of the per-app genre-group flags."""
    return genres.genre_pca(spark, _star(spark, raw_dir).genre_indicators)


def language_count_vs_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean players of apps grouped by their number of languages."""
    st = _star(spark, raw_dir)
    return portfolio.language_count_vs_players(st.facts, st.languages)


def free_to_play_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players of free-to-play against paid apps per ISO year."""
    st = _star(spark, raw_dir)
    return portfolio.free_to_play_comparison(st.facts, st.apps)


def developer_portfolio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps and player activity per developer firm."""
    st = _star(spark, raw_dir)
    return portfolio.developer_portfolio(st.developers, st.facts)


def publisher_portfolio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apps and player activity per publisher."""
    st = _star(spark, raw_dir)
    return portfolio.publisher_portfolio(st.publishers, st.facts)


def release_year_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player activity by release-year cohort."""
    st = _star(spark, raw_dir)
    return portfolio.release_year_cohorts(st.apps, st.facts)


def launch_success(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Activity in each app's first 30 days from release against its later activity."""
    st = _star(spark, raw_dir)
    return portfolio.launch_success(st.apps, st.facts)


def genre_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly player index per genre group."""
    st = _star(spark, raw_dir)
    return genres.genre_seasonality(st.genre_indicators, st.facts)


def app_feature_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One feature row per app for reporting and modelling."""
    st = _star(spark, raw_dir)
    return portfolio.app_feature_table(st.apps, st.languages, st.genre_indicators, st.facts, st.prices)


def similar_apps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every app the ten most similar ones by their tags."""
    return similarity.similar_apps(tag_bridge(spark, raw_dir))


#: Searches that show what the index can answer: names, several words, other cases, hyphens and umlauts.
EXAMPLE_SEARCHES = ("iron harbor", "open world survival", "Pixel HORROR", "turn-based strategy", "krähen games")


def app_search(spark: SparkSession, raw_dir: str, searches: Iterable[str] = EXAMPLE_SEARCHES) -> DataFrame:
    """Store a search index of the catalogue and return the ten best apps for each search. ``search.SearchIndex`` over
    the same folder answers further ones."""
    st = _star(spark, raw_dir)
    index = search.SearchIndex(spark, job_dir(spark, "search_index", _folder_key(raw_dir)))
    index.build(search.app_texts(st.apps, st.developers, st.genres, tag_bridge(spark, raw_dir)))
    return index.search(searches)


def success_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How an app's attributes relate to its players: one coefficient per feature. The fitted model is
    stored under the shared folder, from where ``success.score_success`` applies it to further apps."""
    path = job_dir(spark, "success_model", _folder_key(raw_dir), new_run_id())
    success.fit_success(spark, app_feature_table(spark, raw_dir)).coalesce(1).write.parquet(path)
    return spark.read.parquet(path).select("feature", "coefficient")


# ---------------------------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------------------------
def _stream_state(spark: SparkSession, job: str, raw_dir: str, *tables: str) -> str:
    """The state folder of a stream that ends with its input: the same for the same files, so that a run
    after a stop goes on from the checkpoint, and a new one once files are added or replaced."""
    version = input_version(spark, *[f"{raw_dir.rstrip('/')}/{t}.parquet" for t in tables])
    return job_dir(spark, job, _folder_key(raw_dir), version)


def stream_hourly_to_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the hourly feed through the roll-up to the end of the input and return the
    final daily means (late readings go to the side table ``<state>/late``). Called again after a
    stop, it goes on from its checkpoint."""
    rollup = HourlyRollup(spark, stream_table(spark, raw_dir, "player_hourly", PLAYER_HOURLY),
                          _stream_state(spark, "stream_hourly_to_daily", raw_dir, "player_hourly"))
    rollup.run_to_end()
    return rollup.days()


def late_reading_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the roll-up's daily means, repair the days that late readings fall on, and return
    those days with their value before and after."""
    table = PublishedDays(spark, job_dir(spark, "late_reading_backfill", _folder_key(raw_dir), new_run_id()))
    table.add(stream_hourly_to_daily(spark, raw_dir))
    return repair_late_days(load_raw(spark, raw_dir).player_hourly, table)


def stream_player_counts_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream both feeds through the enriched view to the end of the input and return the
    appended table. The dimension and price tables are written once and joined statically."""
    state, run = _stream_state(spark, "stream_player_counts_enriched", raw_dir, *RAW_TABLES), new_run_id()
    st = _star(spark, raw_dir)
    dims = {}
    for name, df in (("apps", st.apps), ("developers", st.developers), ("languages", st.languages),
                     ("publishers", st.publishers), ("prices", st.prices)):
        df.write.mode("errorifexists").parquet(f"{state}/dims/{run}/{name}")
        dims[name] = spark.read.parquet(f"{state}/dims/{run}/{name}")
    stream = EnrichedStream(
        spark,
        stream_table(spark, raw_dir, "player_hourly", PLAYER_HOURLY),
        stream_table(spark, raw_dir, "player_daily", PLAYER_DAILY),
        dims, state,
    )
    stream.run_to_end()
    return stream.result()


def hourly_reading_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the hourly feed, as a stream, into a keyed table where the latest received
    reading per app and time wins; returns the table's final state. Called again, it goes on from
    its checkpoint and merges what has arrived since, as one batch, into the same table. If a file was replaced, all
    files are merged again, which changes nothing but what is new."""
    state = job_dir(spark, "hourly_reading_upsert", _folder_key(raw_dir))
    table = KeyedReadings(spark, f"{state}/table")
    query = table.merge_stream(stream_table(spark, raw_dir, "player_hourly", PLAYER_HOURLY),
                               resumable_checkpoint(spark, f"{raw_dir.rstrip('/')}/player_hourly.parquet", state))
    query.awaitTermination()
    return table.read()

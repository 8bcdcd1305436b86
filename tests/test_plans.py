"""Plan shape: no job evaluates Python row by row, none uses a Cartesian product or a nested
loop join, filters and column pruning reach the Parquet scans, and results do not depend on
the session time zone or the number of shuffle partitions."""

from __future__ import annotations

import inspect
import io
from contextlib import redirect_stdout

import pytest

from playmetrics import jobs
from playmetrics.plans.enriched import player_counts_enriched
from tests.helpers import bag

# Jobs that write or stream as part of running; their plans are checked through the jobs
# they are made of.
_ACTIVE = {"build_star_schema", "refresh_prices", "stream_hourly_to_daily", "stream_player_counts_enriched",
           "hourly_reading_upsert", "late_reading_backfill", "raw_key_discovery", "success_model",
           "unique_daily_panel", "app_search", "promotion_effect_model", "colocated_enriched_view"}
# The one job that runs a (vectorised) Python step: Unicode NFKC normalisation of names.
_PYTHON_ALLOWED = {"name_collisions_normalised"}

NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in _ACTIVE
)


@pytest.fixture(scope="module", autouse=True)
def built(spark, sf0001):
    """Some jobs read what the build has stored."""
    jobs.build_star_schema(spark, sf0001)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    if name not in _PYTHON_ALLOWED:
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.hourly_profile(spark, sf0001))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(jobs.price_fact(spark, sf0001))
    assert "Finalprice" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.null_only_series(spark, sf0001))
    assert "PushedFilters: [IsNotNull(app_id)]" in plan


def test_hourly_rollup_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.player_count_fact(spark, sf0001))
    assert "partial_avg" in plan


@pytest.mark.parametrize("name", ["player_counts_enriched", "late_readings", "weekday_profile", "peak_players",
                                  "price_asof_player_counts"])
def test_results_do_not_depend_on_time_zone_or_partitions(spark, sf0001, name):
    base = bag(getattr(jobs, name)(spark, sf0001).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = bag(getattr(jobs, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert other == base


@pytest.mark.parametrize("name", ["duplicate_readings_hourly", "duplicate_readings_daily"])
def test_repeated_readings_of_one_key_need_not_meet_in_one_task(spark, sf0001, name):
    assert "Window" not in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["duplicate_readings_hourly", "duplicate_readings_daily"])
def test_readings_are_not_sent_whole_to_every_task(spark, sf0001, name):
    assert "Broadcast" not in _plan(getattr(jobs, name)(spark, sf0001))


def test_the_price_history_is_not_sent_whole_to_every_task(spark, sf0001):
    plan = _plan(jobs.player_counts_enriched(spark, sf0001))
    joins = [part.split("\n\n")[0] for part in plan.split("SortMergeJoin")[1:]]
    assert any("date" in join and "LeftOuter" in join for join in joins), plan


def test_the_facts_are_not_sent_whole_to_every_task(spark):
    def table(columns, rows=1):
        return spark.range(rows).selectExpr("id AS appid", *columns)

    facts = table(["DATE'2020-01-01' AS date", "1D AS Playercount", "2020L AS year", "1L AS week", "DATE'2019-12-30' AS week_start_date"])
    apps = table(["'game' AS type", "'name' AS name", "DATE'2019-01-01' AS releasedate", "0L AS freetoplay"], 1000)
    view = player_counts_enriched(facts, apps, table(["'firm' AS developerfirm"]), table(["1L AS language_count"]),
                                  table(["'firm' AS publisher"]), table(["DATE'2020-01-01' AS date", "1D AS Initialprice", "10L AS Discount"]))
    assert "BuildLeft" not in _plan(view)
    assert view.count() == 1

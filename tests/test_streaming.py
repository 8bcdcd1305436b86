"""Streaming jobs: results independent of how arrivals are batched, restart from the
checkpoint without loss or double counting, and idempotent keyed merges."""

from __future__ import annotations

import datetime
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmetrics.plans.reports.checks import late_readings
from playmetrics.schemas import PLAYER_HOURLY
from playmetrics.sources.raw import load_raw
from playmetrics.streaming import upsert
from playmetrics.streaming.hourly_rollup import HourlyRollup
from playmetrics.streaming.streaming_sql import HOURLY_READING_UPSERT_SQL, STREAM_HOURLY_TO_DAILY_SQL
from playmetrics.streaming.upsert import KeyedReadings
from tests.helpers import bag, duck


def _arrival_files(spark, raw_dir: str, folder: str, parts: int) -> list[str]:
    """The hourly feed cut into ``parts`` files in received_at order, oldest file first."""
    table = load_raw(spark, raw_dir).player_hourly.toPandas().sort_values("received_at", kind="stable")
    chunks = [table.iloc[i * len(table) // parts:(i + 1) * len(table) // parts] for i in range(parts)]
    names = []
    now = time.time() - 10_000
    schema = spark.createDataFrame([], PLAYER_HOURLY).toArrow().schema
    import pyarrow as pa

    for i, chunk in enumerate(chunks):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), name)
        os.utime(name, (now + i * 10, now + i * 10))
        names.append(name)
    return names


def _stream(spark, folder: str):
    return spark.readStream.schema(PLAYER_HOURLY).option("maxFilesPerTrigger", 1).parquet(folder)


def test_rollup_is_independent_of_batching_and_survives_a_restart(spark, sf001, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    staged = f"{scratch_dir}/staged"
    os.makedirs(incoming)
    os.makedirs(staged)
    files = _arrival_files(spark, sf001, staged, 6)
    # First arrivals, then a stop.
    for f in files[:3]:
        shutil.copy2(f, incoming)
    state = f"{scratch_dir}/state"
    for q in HourlyRollup(spark, _stream(spark, incoming), state).start():
        q.awaitTermination()
    # The rest arrives; a new process restarts from the same checkpoints.
    for f in files[3:]:
        shutil.copy2(f, incoming)
    rollup = HourlyRollup(spark, _stream(spark, incoming), state)
    rollup.run_to_end()
    rollup.run_to_end()  # a second rerun changes nothing

    expected = duck(sf001).sql(STREAM_HOURLY_TO_DAILY_SQL).fetchall()
    assert bag(rollup.days().select("appid", "date", "Playercount", "readings").collect()) == bag(expected)
    batch_late = late_readings(load_raw(spark, sf001).player_hourly)
    assert bag(rollup.late().select(*batch_late.columns).collect()) == bag(batch_late.collect())


def test_days_are_emitted_only_after_their_lateness_bound(spark, sf001, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    for later in _arrival_files(spark, sf001, incoming, 4)[2:]:
        shutil.move(later, scratch_dir)
    rollup = HourlyRollup(spark, _stream(spark, incoming), f"{scratch_dir}/state")
    for q in rollup.start():
        q.awaitTermination()
    emitted = rollup.days().agg(F.max("date")).first()[0]
    received = spark.read.parquet(incoming).agg(F.max(F.unix_micros("received_at"))).first()[0] / 1e6
    closed = datetime.datetime.fromtimestamp(received, datetime.timezone.utc) - datetime.timedelta(hours=72)
    # The last day whose bound has passed is there, or the one before it; no later day is.
    assert closed.date() - datetime.timedelta(days=2) <= emitted <= closed.date()


def test_a_reading_dated_ahead_closes_no_day(spark, scratch_dir):
    """Made-up readings of one app over five days; the second one is dated years ahead."""
    rows = [(1, f"2020-03-0{d} 10:00:00", 10.0 * d, datetime.datetime(2020, 3, d, 11)) for d in range(1, 6)]
    rows.insert(1, (2, "2030-01-01 00:00:00", 5.0, datetime.datetime(2020, 3, 1, 12)))
    results = []
    for parts in (1, 6):
        folder = f"{scratch_dir}/in{parts}"
        os.makedirs(folder)
        for i in range(parts):
            chunk = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts]
            pq.write_table(spark.createDataFrame(chunk, PLAYER_HOURLY).toArrow(), f"{folder}/{i}.parquet")
            os.utime(f"{folder}/{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))
        rollup = HourlyRollup(spark, _stream(spark, folder), f"{scratch_dir}/state{parts}")
        rollup.run_to_end()
        results.append(bag(rollup.days().collect()))
    assert results[0] == results[1] and len(results[0]) == 6


@pytest.fixture()
def hourly_small(spark, sf0001):
    return load_raw(spark, sf0001).player_hourly


def test_upsert_is_idempotent_and_order_free(spark, sf0001, hourly_small, scratch_dir):
    a, b, c = hourly_small.randomSplit([1.0, 1.0, 1.0], seed=7)
    first = KeyedReadings(spark, f"{scratch_dir}/t1")
    for part in (a, b, c):
        first.merge(part)
    before = bag(first.read().collect())
    for part in (b, a):
        first.merge(part)
    assert bag(first.read().collect()) == before

    second = KeyedReadings(spark, f"{scratch_dir}/t2")
    for part in (c, a, b):
        second.merge(part)
    assert bag(second.read().collect()) == before
    assert before == bag(duck(sf0001).sql(HOURLY_READING_UPSERT_SQL).fetchall())


def test_enriched_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch_dir):
    from playmetrics.plans.star import Star
    from playmetrics.schemas import PLAYER_DAILY
    from playmetrics.streaming.enriched_stream import EnrichedStream
    from playmetrics.streaming.streaming_sql import STREAM_PLAYER_COUNTS_ENRICHED_SQL

    staged_h, staged_d = f"{scratch_dir}/staged_h", f"{scratch_dir}/staged_d"
    in_h, in_d = f"{scratch_dir}/in_h", f"{scratch_dir}/in_d"
    for d in (staged_h, staged_d, in_h, in_d):
        os.makedirs(d)
    hourly_files = _arrival_files(spark, sf001, staged_h, 4)
    daily = load_raw(spark, sf001).player_daily.toPandas()
    import pyarrow as pa

    daily_schema = spark.createDataFrame([], PLAYER_DAILY).toArrow().schema
    daily_files = []
    for i in range(2):
        name = f"{staged_d}/part-{i:03d}.parquet"
        part = daily.iloc[i * len(daily) // 2:(i + 1) * len(daily) // 2]
        pq.write_table(pa.Table.from_pandas(part, schema=daily_schema, preserve_index=False), name)
        daily_files.append(name)

    st = Star(load_raw(spark, sf001))
    dims = {"apps": st.apps, "developers": st.developers, "languages": st.languages,
            "publishers": st.publishers, "prices": st.prices}

    def stream():
        h = spark.readStream.schema(PLAYER_HOURLY).option("maxFilesPerTrigger", 1).parquet(in_h)
        d = spark.readStream.schema(PLAYER_DAILY).parquet(in_d)
        return EnrichedStream(spark, h, d, dims, f"{scratch_dir}/state")

    for f in hourly_files[:2] + daily_files[:1]:
        shutil.copy2(f, in_h if f in hourly_files else in_d)
    stream().start().awaitTermination()
    for f in hourly_files[2:] + daily_files[1:]:
        shutil.copy2(f, in_h if f in hourly_files else in_d)
    restarted = stream()
    restarted.run_to_end()

    expected = duck(sf001).sql(STREAM_PLAYER_COUNTS_ENRICHED_SQL).fetchall()
    got = restarted.result()
    assert bag(got.select(*[c for c in got.columns]).collect()) == bag(expected)


def test_streams_read_single_file_and_folder_tables_alike(spark, sf0001, scratch_dir):
    from playmetrics import jobs
    from playmetrics.schemas import RAW_TABLES

    folder = f"{scratch_dir}/raw"
    for name, schema in RAW_TABLES.items():
        spark.read.schema(schema).parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    as_files = bag(jobs.stream_hourly_to_daily(spark, sf0001).collect())
    as_folders = bag(jobs.stream_hourly_to_daily(spark, folder).collect())
    assert as_folders == as_files and len(as_files) > 0


def _write_in_parts(spark, rows, folder: str, parts: int) -> None:
    os.makedirs(folder)
    for i in range(parts):
        chunk = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts]
        pq.write_table(spark.createDataFrame(chunk, PLAYER_HOURLY).toArrow(), f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))


def test_a_wrong_time_of_receipt_loses_no_other_reading(spark, scratch_dir):
    """Made-up readings of two apps; the collector stamped one of them years ahead."""
    rows = [(app, f"2020-03-0{d} {h}:00:00", 10.0 * d + h, datetime.datetime(2020, 3, d, h, 5))
            for d in range(1, 7) for h in (10, 20) for app in (1, 2)]
    rows[1] = (*rows[1][:3], datetime.datetime(2030, 1, 1))
    results = []
    for parts in (1, 3, len(rows)):
        _write_in_parts(spark, rows, f"{scratch_dir}/in{parts}", parts)
        rollup = HourlyRollup(spark, _stream(spark, f"{scratch_dir}/in{parts}"), f"{scratch_dir}/state{parts}")
        rollup.run_to_end()
        assert rollup.late().count() == 1
        results.append(bag(rollup.days().collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 12


def test_late_readings_repair_their_days_once(spark, scratch_dir):
    """Made-up readings: a late one on a known day, one on a day of its own, and one without a count."""
    from playmetrics.streaming.backfill import PublishedDays, repair_late_days

    def at(d):
        return datetime.datetime(2020, 3, d, 12)
    readings = spark.createDataFrame([
        (1, "2020-03-01 10:00:00", 10.0, at(1)), (1, "2020-03-01 11:00:00", 20.0, at(9)), (1, "2020-03-02 10:00:00", 7.0, at(2)),
        (2, "2020-03-03T10:00:00", 5.0, at(8)), (2, "2020-03-02 10:00:00", None, at(8)), (None, "2020-03-02 10:00:00", 1.0, at(8)),
    ], PLAYER_HOURLY)
    table = PublishedDays(spark, f"{scratch_dir}/days")
    table.add(spark.createDataFrame([(1, datetime.date(2020, 3, 1), 10.0, 1), (1, datetime.date(2020, 3, 2), 7.0, 1)],
                                    "appid long, date date, Playercount double, readings long"))
    first = bag(repair_late_days(readings, table).collect())
    assert first == bag([(1, datetime.date(2020, 3, 1), 10.0, 15.0, 1), (2, datetime.date(2020, 3, 3), None, 5.0, 1)])
    repaired, stored = bag(table.read().collect()), spark.read.parquet(table.root).count()
    assert repaired == bag([(1, datetime.date(2020, 3, 1), 15.0, 2), (1, datetime.date(2020, 3, 2), 7.0, 1), (2, datetime.date(2020, 3, 3), 5.0, 1)])
    assert {r["published_players"] == r["corrected_players"] for r in repair_late_days(readings, table).collect()} == {True}
    assert bag(table.read().collect()) == repaired
    assert spark.read.parquet(table.root).count() == stored


def test_upsert_merges_a_replaced_and_an_added_file(spark, scratch_dir):
    """Made-up readings in a file that is replaced by a longer one."""
    from playmetrics import jobs

    rows = [(1, f"2020-03-0{d} 10:00:00", float(d), datetime.datetime(2020, 3, d, 11)) for d in range(1, 7)]
    folder, one = f"{scratch_dir}/player_hourly.parquet", f"{scratch_dir}/player_hourly.parquet/0.parquet"
    _write_in_parts(spark, rows[:2], folder, 1)
    assert jobs.hourly_reading_upsert(spark, scratch_dir).count() == 2
    pq.write_table(spark.createDataFrame(rows[:4], PLAYER_HOURLY).toArrow(), one)
    assert jobs.hourly_reading_upsert(spark, scratch_dir).count() == 4
    pq.write_table(spark.createDataFrame(rows[4:], PLAYER_HOURLY).toArrow(), f"{folder}/1.parquet")
    assert jobs.hourly_reading_upsert(spark, scratch_dir).count() == 6
    assert jobs.hourly_reading_upsert(spark, scratch_dir).count() == 6
    checkpoints = os.listdir(os.path.join(_state_of(spark, scratch_dir), "checkpoints"))
    assert len(checkpoints) == 2  # the added file went on from the second


def test_upsert_writes_a_date_once_however_many_files_arrive(spark, scratch_dir):
    """Made-up readings of one day in many files."""
    from playmetrics import jobs

    rows = [(i, "2020-03-01 10:00:00", float(i), datetime.datetime(2020, 3, 1, 11)) for i in range(70)]
    _write_in_parts(spark, rows, f"{scratch_dir}/player_hourly.parquet", len(rows))
    assert jobs.hourly_reading_upsert(spark, scratch_dir).count() == len(rows)
    assert len(os.listdir(os.path.join(_state_of(spark, scratch_dir), "table", "versions"))) == 1


def test_a_large_date_is_merged_in_shares(spark, sf0001, hourly_small, scratch_dir, monkeypatch):
    monkeypatch.setattr(upsert, "TASK_ROWS", 20)
    table = KeyedReadings(spark, f"{scratch_dir}/table")
    for part in hourly_small.randomSplit([1.0, 1.0], seed=3):
        table.merge(part)
    assert bag(table.read().collect()) == bag(duck(sf0001).sql(HOURLY_READING_UPSERT_SQL).fetchall())


def test_readings_are_shuffled_once_for_a_merge(spark, hourly_small):
    dealt = hourly_small.selectExpr("app_id", "CAST(Time AS timestamp_ntz) AS reading_time", "Playercount", "received_at", "CAST(Time AS date) AS day").repartition(5, "day")
    plan = upsert.latest_per_key(dealt, "day")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


def _state_of(spark, raw_dir: str) -> str:
    from playmetrics.jobs import _folder_key
    from playmetrics.settings import job_dir

    return job_dir(spark, "hourly_reading_upsert", _folder_key(raw_dir))

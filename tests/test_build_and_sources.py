"""The batch build (atomic replacement, quarantine, CSV export) and the CSV export readers."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from playmetrics.sources.raw import load_raw
from playmetrics import jobs
from playmetrics.plans.build import IncompleteStoreError, RejectedLinesError, build_star_schema, refresh_table
from playmetrics.schemas import ENRICHED_VIEW, STAR_TABLES
from playmetrics.sinks.tables import TableStore
from playmetrics.sources.raw import CATALOG_CSV_FILES, CSV_FILES, RawTables, load_raw, load_raw_csv
from tests.helpers import bag


def test_build_counts_match_the_jobs_and_a_failed_run_changes_nothing(spark, sf0001, scratch_dir):
    raw = load_raw(spark, sf0001)
    out = f"{scratch_dir}/star"
    counts = dict((r["relation"], r["row_count"]) for r in build_star_schema(spark, raw, out).collect())
    assert set(counts) == {*STAR_TABLES, ENRICHED_VIEW}
    assert counts["t_player_counts"] == jobs.player_count_fact(spark, sf0001).count()
    assert counts[ENRICHED_VIEW] == jobs.player_counts_enriched(spark, sf0001).count()
    assert spark.table(ENRICHED_VIEW).count() == counts[ENRICHED_VIEW]

    store = TableStore(spark, out)
    first = store.latest()
    snapshot = {n: bag(store.read(n).collect()) for n in STAR_TABLES}
    # The strict build stops on the rejected catalogue lines before it commits anything.
    assert jobs.release_date_check(spark, sf0001).count() > 0
    with pytest.raises(RejectedLinesError):
        build_star_schema(spark, raw, out, strict=True)
    assert store.latest() == first
    assert {n: bag(store.read(n).collect()) for n in STAR_TABLES} == snapshot

    # A rerun replaces every table with identical content from a new run folder.
    build_star_schema(spark, raw, out)
    second = store.latest()
    assert second != first
    assert {n: bag(store.read(n).collect()) for n in STAR_TABLES} == snapshot
    quarantine = spark.read.parquet(second["quarantine/app_info"])
    assert quarantine.count() == jobs.release_date_check(spark, sf0001).count()
    exported = spark.read.option("header", True).option("escape", '"').csv(second["csv/t_dev_info"])
    assert bag(exported.collect()) == bag(
        (str(r["appid"]) if r["appid"] is not None else None, r["developerfirm"])
        for r in store.read("t_dev_info").collect())


def _write_exports(spark, raw_dir: str, folder: str) -> None:
    """Render raw tables as the CSV exports they were parsed from (test input)."""
    raw = load_raw(spark, raw_dir)
    for name, file in CSV_FILES.items():
        pdf = raw.table(name).toPandas()
        if name == "app_info":
            pdf = pdf.sort_values("line_no").drop(columns=["line_no"])
        if "received_at" in pdf:
            pdf["received_at"] = pdf["received_at"].map(lambda t: None if pd.isna(t) else t.isoformat(sep=" "))
        pdf.to_csv(f"{folder}/{file}", index=False, na_rep="")
    lines = raw.catalog_lines.orderBy("line_id").toPandas()
    for cat, file in CATALOG_CSV_FILES.items():
        text = "\n".join(lines.loc[lines["file"] == cat, "line"]) + "\n"
        with open(f"{folder}/{file}", "w", encoding="utf-8") as fh:
            fh.write(text)


def test_csv_exports_read_back_to_the_same_tables(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/csv"
    os.makedirs(folder)
    _write_exports(spark, sf0001, folder)
    from_csv = load_raw_csv(spark, folder)
    parquet = load_raw(spark, sf0001)
    for name in ("player_hourly", "player_daily", "price_history"):
        assert bag(from_csv.table(name).collect()) == bag(parquet.table(name).collect()), name
    # File order survives: the app lines come back in the same order, numbered by position.
    csv_apps = from_csv.app_info.orderBy("line_no").drop("line_no").collect()
    pq_apps = parquet.app_info.orderBy("line_no").drop("line_no").collect()
    assert [tuple(r) for r in csv_apps] == [tuple(r) for r in pq_apps]
    for cat in CATALOG_CSV_FILES:
        got = [r["line"] for r in from_csv.catalog_lines.where(f"file = '{cat}'").orderBy("line_id").collect()]
        want = [r["line"] for r in parquet.catalog_lines.where(f"file = '{cat}'").orderBy("line_id").collect()]
        assert got == want, cat
    # The whole star schema built from the CSV exports equals the one built from Parquet.
    a = RawTables(spark, None, {n: from_csv.table(n) for n in ("app_info", "catalog_lines", "player_hourly",
                                                                "player_daily", "price_history")})
    from playmetrics.plans.star import Star

    assert bag(Star(a).enriched.collect()) == bag(Star(parquet).enriched.collect())


def test_line_order_survives_many_splits(spark, scratch_dir):
    from pyspark.sql import functions as F

    from playmetrics.sources.csv_files import read_lines

    path = f"{scratch_dir}/lines.txt"
    with open(path, "w") as fh:
        for i in range(50_000):
            fh.write(f"{i},{'x' * (i % 7)}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_lines(spark, path).orderBy("line_id").select(F.split("line", ",")[0].cast("long").alias("i"))
        got = [r["i"] for r in rows.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(range(50_000))


def test_stored_facts_are_pruned_by_year(spark, sf0001, scratch_dir):
    import io
    from contextlib import redirect_stdout

    from playmetrics.schemas import T_PLAYER_COUNTS

    out = f"{scratch_dir}/star"
    build_star_schema(spark, load_raw(spark, sf0001), out, export_csv=False)
    facts = TableStore(spark, out).read("t_player_counts", T_PLAYER_COUNTS)
    assert facts.columns == [f.name for f in T_PLAYER_COUNTS.fields]
    buf = io.StringIO()
    with redirect_stdout(buf):
        facts.where("year = 2019").explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in buf.getvalue()
    assert facts.where("year = 2019").count() == jobs.player_count_fact(spark, sf0001).where("year = 2019").count()


def test_command_line_writes_a_job_result(spark, sf0001, scratch_dir):
    from playmetrics.__main__ import main

    out = f"{scratch_dir}/out"
    assert main(["null_only_series", sf0001, "--out", out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(jobs.null_only_series(spark, sf0001).collect())


def test_headered_csv_without_schema_reads_text_columns(spark, scratch_dir):
    from playmetrics.sources.csv_files import read_csv_headered

    path = f"{scratch_dir}/t.csv"
    with open(path, "w") as fh:
        # Rows made up for the test.
        fh.write('a,b\n1,"x, y"\n2,NA\n\n3\n')
    df = read_csv_headered(spark, path, order_column="line_no")
    assert df.columns == ["line_no", "a", "b"]
    assert [(r["a"], r["b"]) for r in df.orderBy("line_no").collect()] == [("1", "x, y"), ("2", None), ("3", None)]


def test_stored_tables_have_their_declared_types_and_are_replaced_one_at_a_time(spark, sf0001, scratch_dir):
    from playmetrics.plans.build import build_star_schema, publish_views, refresh_table
    from playmetrics.schemas import ENRICHED_VIEW, STAR_TABLES
    from playmetrics.sinks.tables import TableStore

    raw, root = load_raw(spark, sf0001), f"{scratch_dir}/store"
    build_star_schema(spark, raw, root, export_csv=False)
    store = TableStore(spark, root)
    before = store.latest()
    refresh_table(spark, raw, root, "t_price_info")
    after = store.latest()
    assert {n for n in before if before[n] != after[n]} == {"t_price_info"}
    other = spark.newSession()
    assert publish_views(other, TableStore(other, root)).count() == 10
    for name, schema in STAR_TABLES.items():
        assert [(f.name, f.dataType) for f in other.table(name).schema] == [(f.name, f.dataType) for f in schema]
    assert other.table(ENRICHED_VIEW).schema["year"].dataType == STAR_TABLES["t_player_counts"]["year"].dataType


def test_latin1_files_are_read_in_their_encoding(spark, scratch_dir):
    from playmetrics.sources.csv_files import read_csv_headered

    with open(f"{scratch_dir}/names.csv", "wb") as f:
        f.write("id,name\n1,Kr\u00e4hen\n2,B\\xfcro\n".encode("latin-1"))
    rows = read_csv_headered(spark, f"{scratch_dir}/names.csv", encoding="ISO-8859-1").collect()
    assert sorted(map(tuple, rows)) == [("1", "Kr\u00e4hen"), ("2", "B\u00fcro")]


def test_overlapping_refreshes_both_survive_and_an_empty_store_is_refused(spark, sf0001, scratch_dir):
    raw, root = load_raw(spark, sf0001), f"{scratch_dir}/store"
    with pytest.raises(IncompleteStoreError):
        refresh_table(spark, raw, root, "t_price_info")
    store = TableStore(spark, root)
    assert store.latest() is None

    whole = store.begin()  # begins first, ends between the two refreshes
    one, two = store.begin(), store.begin()
    for name in STAR_TABLES:
        whole.write_table(name, spark.createDataFrame([("whole",)], "writer string"))
    one.write_table("t_price_info", spark.createDataFrame([("one",)], "writer string"))
    two.write_table("t_dev_info", spark.createDataFrame([("two",)], "writer string"))
    for run in (one, whole, two):
        run.commit()
    current = {name: store.read(name).first()["writer"] for name in STAR_TABLES}
    assert current == {name: "two" if name == "t_dev_info" else "whole" for name in STAR_TABLES}
    one.commit()
    assert store.read("t_price_info").first()["writer"] == "one"
    assert store.read("t_dev_info").first()["writer"] == "two"


def test_prices_are_refreshed_in_the_stored_view(spark, sf0001, scratch_dir):
    assert jobs.build_star_schema(spark, sf0001).count() == 10
    assert bag(jobs.refresh_prices(spark, sf0001).collect()) == bag(jobs.publish_views(spark, sf0001).collect())

"""Series operators against brute-force Python on generated inputs, and the build's atomicity
when a run fails after writing most of its tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmetrics.operators.joins import as_of_join
from playmetrics.operators.timeseries import consecutive_runs, date_gaps, trailing_window_mean

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2020, 1, 1)
_days = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=60)


def _d(n: int) -> dt.date:
    return BASE + dt.timedelta(days=n)


@SETTINGS
@given(_days, _days)
def test_as_of_join_matches_brute_force(spark, facts, prices):
    f_rows = [(k, _d(n), float(i)) for i, (k, n) in enumerate(facts)]
    p_rows = [(k, _d(n), float(100 + i)) for i, (k, n) in enumerate(prices)]
    left = spark.createDataFrame(f_rows, "k long, d date, v double")
    right = spark.createDataFrame(p_rows, "k long, d date, p double")
    got = Counter(tuple(r) for r in as_of_join(left, right, "k", "d", "d", out="pd")
                  .select("k", "d", "v", "pd", "p").collect())
    expected = []
    for k, d, v in f_rows:
        earlier = [pd for pk, pd, _ in p_rows if pk == k and pd <= d]
        if not earlier:
            expected.append((k, d, v, None, None))
            continue
        latest = max(earlier)
        expected += [(k, d, v, latest, p) for pk, pd, p in p_rows if pk == k and pd == latest]
    assert got == Counter(expected)


@SETTINGS
@given(_days)
def test_runs_and_gaps_match_brute_force(spark, rows):
    df = spark.createDataFrame([(k, _d(n)) for k, n in rows], "k long, d date")
    runs = sorted((r["k"], r["start_date"], r["end_date"], r["days"])
                  for r in consecutive_runs(df.distinct(), "k", "d").collect())
    gaps = sorted((r["k"], r["gap_start"], r["gap_end"], r["missing_days"])
                  for r in date_gaps(df, "k", "d").collect())
    exp_runs, exp_gaps = [], []
    for k in sorted({k for k, _ in rows}):
        days = sorted({n for kk, n in rows if kk == k})
        start = prev = days[0]
        for n in days[1:] + [None]:
            if n is not None and n == prev + 1:
                prev = n
                continue
            exp_runs.append((k, _d(start), _d(prev), prev - start + 1))
            if n is not None:
                exp_gaps.append((k, _d(prev + 1), _d(n - 1), n - prev - 1))
                start = prev = n
    assert runs == sorted(exp_runs)
    assert gaps == sorted(exp_gaps)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 30), st.integers(0, 9)), min_size=1, max_size=60))
def test_trailing_window_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, _d(n), float(v)) for k, n, v in rows], "k long, d date, v double")
    got = {(r["k"], r["d"]): (r["rows_in_window"], r["rolling_mean"])
           for r in trailing_window_mean(df, "k", "d", "v", 7).collect()}
    for (k, d), (n, mean) in got.items():
        inside = [v for kk, nn, v in rows if kk == k and 0 <= (d - _d(nn)).days <= 6]
        assert n == len(inside)
        assert mean == pytest.approx(sum(inside) / len(inside))
    assert set(got) == {(k, _d(n)) for k, n, _ in rows}


def test_a_build_that_fails_late_leaves_the_previous_tables(spark, sf0001, scratch_dir, monkeypatch):
    from tests.helpers import bag

    from playmetrics.plans.build import build_star_schema
    from playmetrics.schemas import STAR_TABLES
    from playmetrics.sinks.tables import Run, TableStore
    from playmetrics.sources.raw import load_raw

    out = f"{scratch_dir}/star"
    raw = load_raw(spark, sf0001)
    build_star_schema(spark, raw, out, export_csv=False)
    store = TableStore(spark, out)
    before = store.latest()
    snapshot = {n: bag(store.read(n).collect()) for n in STAR_TABLES}

    def broken_export(self, name, columns=None):
        raise OSError("storage went away")  # a failure made up for the test

    monkeypatch.setattr(Run, "export_csv", broken_export)
    with pytest.raises(OSError):
        build_star_schema(spark, raw, out)
    assert store.latest() == before
    assert {n: bag(store.read(n).collect()) for n in STAR_TABLES} == snapshot

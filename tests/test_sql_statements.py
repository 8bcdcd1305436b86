"""Every job that has an independent SQL statement returns exactly what DuckDB returns for
that statement over the same raw tables: same columns, same multiset of rows."""

from __future__ import annotations

import inspect

import pytest

from playmetrics import jobs
from playmetrics.plans import star_sql
from playmetrics.plans.reports import analytics_sql, checks_sql
from playmetrics.streaming import streaming_sql
from tests.helpers import bag, duck

_SQL_MODULES = (star_sql, checks_sql, analytics_sql, streaming_sql)


def _pairs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        for mod in _SQL_MODULES:
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append((name, sql))
                break
    return out


PAIRS = _pairs()


def test_most_jobs_have_a_sql_statement():
    assert len(PAIRS) >= 70


def _check(spark, raw_dir, name, sql):
    df = getattr(jobs, name)(spark, raw_dir)
    got = df.collect()
    res = duck(raw_dir).sql(sql)
    want = res.fetchall()
    assert list(df.columns) == list(res.columns)
    assert bag(got) == bag(want)


@pytest.mark.parametrize("name, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_statement(spark, sf001, name, sql):
    _check(spark, sf001, name, sql)


@pytest.mark.parametrize("name, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name, sql):
    _check(spark, odd_dir, name, sql)

"""Forecasts, the success model, period summaries, similar apps and names, and key search, each against
plain Python on small made-up rows."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmetrics.operators import keys
from playmetrics.operators.keys import minimal_keys
from playmetrics.plans import success
from playmetrics.plans.periods import DailySummaries
from playmetrics.plans.reports import similarity
from playmetrics.plans.reports.similarity import names_one_edit_apart, similar_apps, similar_names
from playmetrics.plans.reports.trends import player_forecast
from playmetrics.schemas import APP_INFO, PLAYER_HOURLY
from tests.helpers import bag

DAY = datetime.date(2020, 1, 6)
FACTS = "appid long, date date, Playercount double"


def test_forecasts_use_the_past_alone_and_beat_repetition(spark):
    """Ten apps with a weekly rhythm and noise, one with gaps, one that has ended, one new and one with zeros."""
    rng = random.Random(3)
    rows = [(app, DAY + datetime.timedelta(d), 100.0 * app * (1 + 0.3 * (d % 7 > 4)) * rng.uniform(0.8, 1.2))
            for app in range(1, 11) for d in range(150)]
    rows += [(20, DAY + datetime.timedelta(d), 7.0) for d in range(0, 150, 11)] + [(21, DAY, 5.0)]
    rows += [(22, DAY + datetime.timedelta(121), 9.0)] + [(23, DAY + datetime.timedelta(d), 0.0) for d in range(150)]
    got = player_forecast(spark.createDataFrame(rows, FACTS)).collect()
    cutoff = DAY + datetime.timedelta(149 - 28)
    assert {r.appid for r in got} == {*range(1, 11), 20, 22, 23}
    assert len(got) == 13 * 28 and {r.date for r in got} == {cutoff + datetime.timedelta(i) for i in range(1, 29)}
    assert all(r.forecast is not None and r.forecast >= 0 for r in got)
    values = {(a, d): v for a, d, v in rows}
    for r in got:
        same = [v for (a, d), v in sorted(values.items()) if a == r.appid and d <= cutoff and d.weekday() == r.date.weekday()]
        assert (r.actual, r.naive) == (values.get((r.appid, r.date)), same[-1] if same else None)
    compared = [(abs(r.forecast - r.actual), abs(r.naive - r.actual)) for r in got if r.actual is not None and r.naive is not None]
    assert sum(a < b for a, b in compared) > sum(a > b for a, b in compared)

    later = [(a, d, v * 3 if d > cutoff else v) for a, d, v in rows]
    changed = player_forecast(spark.createDataFrame(later, FACTS), cutoff)
    assert bag(changed.drop("actual").collect()) == bag([(r.appid, r.date, r.naive, r.forecast) for r in got])


def test_success_model_is_the_ridge_solution_and_scores_new_apps(spark, scratch_dir):
    rng, k = np.random.default_rng(5), len(success.FEATURES)
    x = rng.integers(0, 4, (60, k)).astype(float)
    x[:, 0] += 2015
    x[:, 4] = 1
    players = np.expm1(np.abs(x[:, 2] + 0.5 * x[:, 1] + rng.normal(0, 0.1, 60)))
    schema = ", ".join([f"{c} long" for c in success.FEATURES]) + ", mean_players double"
    rows = [(*map(int, r), float(p)) for r, p in zip(x, players)]
    df = spark.createDataFrame([*rows, (*rows[0][:-1], None), (*rows[1][:-1], -1.0)], schema)
    success.fit_success(spark, df).write.parquet(f"{scratch_dir}/model")
    model = spark.read.parquet(f"{scratch_dir}/model")

    scale = np.where(x.std(0) > 0, x.std(0), 1)
    z, y = (x - x.mean(0)) / scale, np.log1p(players)
    want = np.linalg.solve(z.T @ z / 60 + 0.01 * np.eye(k), z.T @ (y - y.mean()) / 60)
    got = {r.feature: r.coefficient for r in model.collect()}
    assert got.pop("intercept") == pytest.approx(y.mean())
    assert [got[c] for c in success.FEATURES] == pytest.approx(want.tolist())
    assert got[success.FEATURES[4]] == 0

    new = spark.createDataFrame([rows[3], (None, *rows[3][1:])], schema)
    scores = [r.expected_players for r in success.score_success(new, model).collect()]
    assert scores[0] == pytest.approx(np.expm1(y.mean() + z[3] @ want))
    assert scores[1] == pytest.approx(np.expm1(y.mean() + z[3, 1:] @ want[1:]))
    assert success.fit_success(spark, df.where("false")).count() == 0


def test_periods_are_answered_from_daily_summaries(spark, scratch_dir):
    rng, at = random.Random(1), datetime.datetime(2020, 3, 1)
    rows = [(rng.randrange(300) if i % 50 else None, f"2020-0{1 + i % 3}-{1 + i % 28:02d} 10:00:00", float(rng.randrange(10_000)) if i % 9 else None, at)
            for i in range(9_000)]
    summaries = DailySummaries(spark, f"{scratch_dir}/days")
    early, late = ([r for r in rows if (r[1] < "2020-02-15") == first] for first in (True, False))
    for part in (early, late, late):  # a day given twice counts once
        summaries.add(spark.createDataFrame(part, PLAYER_HOURLY))
    got = summaries.answer(summaries.months_and_years()).collect()
    assert {(str(r.first_day), str(r.last_day)) for r in got} == {
        ("2020-01-01", "2020-01-31"), ("2020-02-01", "2020-02-29"), ("2020-03-01", "2020-03-31"), ("2020-01-01", "2020-12-31")}
    for r in got:
        inside = [x for x in rows if str(r.first_day) <= x[1][:10] <= str(r.last_day) and None not in x]
        values, n = sorted(x[2] for x in inside), len(inside)
        assert r.readings == n
        assert r.active_apps == pytest.approx(len({x[0] for x in inside}), rel=0.05)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.02) * n and sum(v <= value for v in values) >= (q - 0.02) * n


def test_similar_apps_equal_a_comparison_of_all_pairs(spark):
    """Made-up tags of very different frequency; many apps share the same few."""
    rng = random.Random(2)
    tags = {app: {f"t{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(1, 12))} for app in range(150)}
    tags |= {200 + i: {"t1", "t2"} for i in range(15)} | {300: {"alone"}, 301: {"T1"}, 302: {"T1 "}}
    got = similar_apps(spark.createDataFrame([(a, t) for a, ts in tags.items() for t in ts], "appid long, tag string")).collect()
    found = {app: [] for app in tags}
    for r in sorted(got, key=lambda r: (r.appid, r["rank"])):
        found[r.appid].append((r["rank"], r.similar_appid, r.similarity))
    for app, own in tags.items():
        shares = {other: len(own & t) / len(own | t) for other, t in tags.items() if other != app and own & t}
        best = sorted(shares.values(), reverse=True)[:10]
        assert [(i, s) for i, _, s in found[app]] == [(i, pytest.approx(s)) for i, s in enumerate(best, 1)]
        assert [s for _, _, s in found[app]] == [pytest.approx(shares[o]) for _, o, _ in found[app]]
        assert len({o for _, o, _ in found[app]}) == len(best)


def _one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) == 1:
        return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(a) == len(b) and (len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1
                                 and (a[differ[0]], a[differ[1]]) == (b[differ[1]], b[differ[0]]))


def test_names_one_edit_apart_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("ab\U0001F600", k=rng.randrange(1, 6))) for _ in range(120)} | {"x" * 300, "x" * 299 + "y", "x" * 298 + "yx"}
    df = spark.createDataFrame([(k, n) for k in ("app", "developer") for n in names], "kind string, name string")
    want = [(k, *sorted(p)) for k in ("app", "developer") for p in combinations(names, 2) if _one_edit(*p)]
    assert bag(names_one_edit_apart(df).collect()) == bag(want)


def test_similar_names_count_the_apps_of_each(spark):
    apps = spark.createDataFrame([(1, 1, "game", " Iron  Harbor", None, None), (2, 2, "game", "iron harbour", None, None), (3, 3, "game", "IRON HARBOR", None, None),
                                  (4, 3, "game", "iron harbor", None, None), (5, None, "game", "", None, None), (6, None, "game", None, None, None)], APP_INFO)
    firms = spark.createDataFrame([(1, "Acme"), (2, "Amce"), (None, "acmes")], "appid long, developerfirm string")
    got = similar_names(apps, firms, firms.withColumnRenamed("developerfirm", "publisher").where("false"))
    assert bag(got.collect()) == bag([("app", "iron harbor", "iron harbour", 2, 1), ("developer", "acme", "amce", 1, 1), ("developer", "acme", "acmes", 1, 0)])


@pytest.mark.parametrize("seed", range(3))
def test_minimal_keys_equal_trying_all_sets(spark, seed):
    rng = random.Random(seed)
    rows = [tuple(rng.choice(v) for v in ([None, "a", "A", "b "], [1.0, float("nan"), None, 2.0], range(5), range(6))) for _ in range(14)]
    rows += rows[:2]
    columns = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "a string, b double, c int, d int")
    distinct = {tuple(map(repr, r)) for r in rows}
    sets = [c for n in range(1, 5) for c in combinations(range(4), n) if len({tuple(r[i] for i in c) for r in distinct}) == len(distinct)]
    minimal = {tuple(columns[i] for i in c) for c in sets if not any(set(s) < set(c) for s in sets)}
    keys, surplus = minimal_keys(df)
    assert (set(keys), surplus) == (minimal, len(rows) - len(distinct))
    assert minimal_keys(df.where(F.lit(False))) == ([], 0)


def test_minimal_keys_need_no_copy_of_the_table(spark, monkeypatch):
    """Rows of which some are repeated, a column that is nearly a key, and so few first rows that most sets
    are tried on the whole table."""
    def stored(*_):
        raise AssertionError("the table is stored")

    rng = random.Random(5)
    rows = [(7 if i and i % 50 == 0 else i, rng.choice([None, "a", "b"]), rng.choice([float("nan"), None, 0.0]), i // 20) for i in range(400)]
    rows += rows[40:60]
    df = spark.createDataFrame(rows, "a int, b string, c double, d int")
    monkeypatch.setattr(type(df), "checkpoint", stored)
    monkeypatch.setattr(keys, "FIRST_ROWS", 2, raising=False)
    found, surplus = minimal_keys(df)
    assert (found, surplus) == ([("a", "d")], len(rows) - len({tuple(map(repr, r)) for r in rows}))


def test_similar_sets_meet_in_blocks(spark, monkeypatch):
    """Several blocks of sets, and several ranges of tags, give what one gives."""
    rng = random.Random(6)
    sets = [(f"s{i}", sorted({f"t{rng.randrange(30)}" for _ in range(8)}), i % 5 > 0) for i in range(120)]
    df = spark.createDataFrame(sets, "set_id string, tags array<string>, searched boolean")
    whole = sorted(map(tuple, similarity.similar_sets(df, 3).collect()))
    monkeypatch.setattr(similarity, "BLOCK_SETS", 25)
    assert sorted(map(tuple, similarity.similar_sets(df, 3).select("set_id", "similarity").collect())) == sorted((a, s) for a, _, s in whole)
    table = pa.table({"set_id": [s for s, _, _ in sets] * 2, "tags": [t for _, t, _ in sets] * 2, "query": [True] * 120 + [False] * 120})
    shares = similarity._nearest(table, 3)["similarity"].to_pylist()
    monkeypatch.setattr(similarity, "TAG_COLUMNS", 7)
    assert similarity._nearest(table, 3)["similarity"].to_pylist() == shares

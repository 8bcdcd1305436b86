"""Jobs without an exact SQL statement, checked against brute-force computations: the
approximate aggregates within their stated tolerance, the genre PCA against numpy, and the
normalised-name collisions against plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd

from playmetrics import jobs
from playmetrics.schemas import GENRE_INDICATORS
from tests.helpers import duck


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_distinct_profile(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT count(DISTINCT app_id), count(DISTINCT Time), count(DISTINCT Playercount), "
        "count(DISTINCT received_at) FROM player_hourly").fetchall()[0]
    for col, n in zip(["app_id", "Time", "Playercount", "received_at"], exact):
        assert abs(got[col] - n) <= 0.05 * n, (col, got[col], n)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_player_quantiles_rank_error(spark, odd_dir):
    df = duck(odd_dir).sql(
        "SELECT app_id, Playercount FROM player_hourly WHERE app_id IS NOT NULL AND Playercount IS NOT NULL"
    ).df()
    per_app = df.groupby("app_id")["Playercount"].apply(list).to_dict()
    rows = jobs.approx_player_quantiles(spark, odd_dir).collect()
    assert {r["app_id"] for r in rows} == set(per_app)
    for r in rows:
        vals = per_app[r["app_id"]]
        assert r["readings"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q), (r["app_id"], col)


def test_approx_daily_median_rank_error(spark, sf001):
    facts = jobs.player_count_fact(spark, sf001).toPandas()
    per_date = facts.groupby("date")
    rows = jobs.approx_daily_player_median(spark, sf001).collect()
    assert len(rows) == per_date.ngroups
    for r in rows:
        g = per_date.get_group(r["date"])
        assert r["apps"] == g["appid"].nunique()
        assert _rank_ok(list(g["Playercount"]), r["median_players"], 0.5)


def test_genre_pca_matches_numpy(spark, sf001):
    onehot = jobs.genre_indicators(spark, sf001).toPandas()
    cols = [f"genre_{g}" for g in GENRE_INDICATORS]
    matrix = onehot.groupby("appid")[cols].max().to_numpy(dtype=float)
    cov = np.cov(matrix, rowvar=False)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = jobs.genre_pca(spark, sf001).orderBy("component").toPandas()
    assert list(got["component"]) == list(range(1, 10))
    assert np.allclose(got["explained_variance"], values, atol=1e-9)
    assert np.allclose(got["explained_ratio"], values / values.sum(), atol=1e-9)
    loadings = got[[f"loading_{g}" for g in GENRE_INDICATORS]].to_numpy()
    # Each component is a unit eigenvector, signed so its largest-magnitude loading is positive.
    for lam, v in zip(got["explained_variance"], loadings):
        assert np.allclose(cov @ v, lam * v, atol=1e-6)
        assert abs(np.linalg.norm(v) - 1) < 1e-9
        assert v[np.argmax(np.abs(v))] > 0


def _normalise(s: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", s).split()).casefold()


def test_name_collisions_match_python(spark, odd_dir):
    apps = duck(odd_dir).sql("SELECT line_no, appid, name FROM app_info WHERE name IS NOT NULL").df()
    groups: dict[str, set] = defaultdict(set)
    for r in apps.itertuples():
        groups[_normalise(r.name)].add((None if pd.isna(r.appid) else int(r.appid), r.name))
    expected = sorted(
        (int(r.line_no), _normalise(r.name)) for r in apps.itertuples() if len(groups[_normalise(r.name)]) >= 2)
    got = sorted((r["line_no"], r["normalised_name"]) for r in jobs.name_collisions_normalised(spark, odd_dir).collect())
    assert got == expected


def test_name_normalisation_folds_case_width_and_space(spark):
    # Names made up for the test.
    df = spark.createDataFrame(
        [(1, 1, "Straße  Fighter"), (2, 2, "STRASSE FIGHTER "), (3, 3, "Ｓｔｒａｓｓｅ fighter"), (4, 4, "Other"),
         (5, 4, "Other")],
        "line_no long, appid long, name string")
    from playmetrics.plans.reports.checks import name_collisions_normalised

    got = sorted((r["line_no"], r["normalised_name"]) for r in name_collisions_normalised(df).collect())
    assert got == [(1, "strasse fighter"), (2, "strasse fighter"), (3, "strasse fighter")]

"""Catalogue search, the promotion model and the bucketed view, each against a plainer way to the same result."""

from __future__ import annotations

import datetime
import io
import math
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import numpy as np
import pytest

from playmetrics import jobs
from playmetrics.plans.promotion_effect import promotion_effect_model
from playmetrics.plans.search import SearchIndex
from playmetrics.schemas import GENRE_INDICATORS
from tests.helpers import bag

DAY = datetime.date(2020, 1, 1)
FACTS, PRICES = "appid long, date date, Playercount double", "appid long, date date, Discount long"
INDICATORS = "appid long, " + ", ".join(f"genre_{g} long" for g in GENRE_INDICATORS)


def found_by_reading_all(texts: list[tuple[int, str | None]], queries: list[str]) -> dict:
    """The ten best apps of each query, with every document read for every query."""
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    documents: dict[int, Counter] = {}
    for app, text in texts:
        documents.setdefault(app, Counter()).update(split(text))
    mean = sum(d.total() for d in documents.values()) / len(documents)
    result = {}
    for query in queries:
        scores = {}
        for app, d in documents.items():
            for word in set(split(query)) & set(d):
                n = sum(word in other for other in documents.values())
                scores[app] = scores.get(app, 0) + (math.log(1 + (len(documents) - n + 0.5) / (n + 0.5))
                                                    * 2.2 * d[word] / (d[word] + 0.3 + 0.9 * d.total() / mean))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:10]
        result |= {(query, i): (app, pytest.approx(score)) for i, (app, score) in enumerate(best, 1)}
    return result


def test_search_equals_reading_all_documents(spark, scratch_dir):
    rng = random.Random(5)
    words = ["Iron", "iron", "HARBOR", "Krähen", "3D", "turn-based", "open_world", "東京", "war"]
    texts = [(app, " ".join(rng.choices(words, k=rng.randrange(1, 7)))) for app in range(60) for _ in range(2)]
    texts += [(70, None), (71, ""), (72, "--"), (73, "only here")]
    queries = ["iron harbor", "KRÄHEN 3d, 3D", "based world", "only", "nowhere", "", "東京 war"]
    index = SearchIndex(spark, scratch_dir)
    index.build(spark.createDataFrame([(1, "an older index")], "appid long, text string"))
    index.build(spark.createDataFrame(texts, "appid long, text string"))
    got = SearchIndex(spark, scratch_dir).search(queries).collect()  # opened anew
    assert {(r.query, r["rank"]): (r.appid, r.score) for r in got} == found_by_reading_all(texts, queries)


def test_catalogue_search_covers_names_developers_genres_and_tags(spark, sf0001):
    apps = {(r.appid, r.name) for r in jobs.app_dimension(spark, sf0001).collect() if r.appid is not None}
    known = {app for app, _ in apps}
    texts = list(apps)
    for job in (jobs.developer_dimension, jobs.genre_bridge, jobs.tag_bridge):
        texts += [r for r in {tuple(r) for r in job(spark, sf0001).collect()} if r[0] in known]
    got = jobs.app_search(spark, sf0001).collect()
    assert got and {(r.query, r["rank"]): (r.appid, r.score) for r in got} == found_by_reading_all(texts, list(jobs.EXAMPLE_SEARCHES))


def test_search_of_an_empty_catalogue_finds_nothing(spark, scratch_dir):
    index = SearchIndex(spark, scratch_dir)
    index.build(spark.createDataFrame([], "appid long, text string"))
    assert index.search(["iron"]).collect() == []


def effect_with_a_column_per_constant(rows: list[tuple[int, int, float, float]]) -> float | None:
    """The last coefficient of one least-squares fit in which every app and every day has its own column."""
    apps, days = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    constants = np.array([[r[0] == a for a in apps] + [r[1] == d for d in days] for r in rows], float)
    players, discount = np.log1p([r[2] for r in rows]), np.array([r[3] for r in rows])
    left = discount - constants @ np.linalg.lstsq(constants, discount, rcond=None)[0]
    return float(left @ players / (left @ discount)) if np.abs(left).max() > 1e-9 else None


def test_promotion_effects_equal_one_large_regression(spark):
    """Apps 1 to 12 have gaps and belong to several groups; 13 is never discounted, 14 has one day, 15 no price."""
    rng, rows = random.Random(6), []
    for app in range(1, 15):
        for day in range(40 if app < 14 else 1):
            if rng.random() < 0.7 or app == 14:
                discount = 0 if app == 13 else rng.choice([0, 0, 25, 50])
                rows.append((app, day, math.exp(app / 3 + math.sin(day) + 0.8 * discount / 100 + rng.gauss(0, 0.1)), discount))
    date = lambda day: DAY + datetime.timedelta(day)
    facts = [(a, date(d), p + e) for a, d, p, _ in rows for e in (-0.5, 0.5)] + [(15, DAY, 3.0), (1, date(90), -4.0), (None, DAY, 1.0)]
    prices = [(a, date(d), c) for a, d, _, c in rows] + [(a, date(d), None) for a, d, _, _ in rows] + [(15, DAY, None), (1, date(90), 10), (None, DAY, 5)]
    groups = {"Action": {1, 2, 3, 4, 5}, "RPG": {4, 5, 6, 7, 13}, "Strategy": {13}, "Casual": {14}, "Utilities": {15}}
    flags = [(a, *[int(g == name) for name in GENRE_INDICATORS]) for g, members in groups.items() for a in members]
    got = promotion_effect_model(spark, spark.createDataFrame(facts, FACTS), spark.createDataFrame(prices, PRICES),
                                 spark.createDataFrame([*flags, flags[0]], INDICATORS))
    want = []
    for group, members in {"all": set(range(1, 15)), **groups}.items():
        own = [(a, d, p, c / 100) for a, d, p, c in rows if a in members]
        if own:
            want.append((group, len({r[0] for r in own}), len(own), effect_with_a_column_per_constant(own)))
    assert bag(got.collect()) == bag(want)
    assert {g for g, *_, effect in want if effect is None} == {"Strategy", "Casual"}


def test_promotion_model_without_observations_is_empty(spark):
    empty = [spark.createDataFrame([], s) for s in (FACTS, PRICES, INDICATORS)]
    assert promotion_effect_model(spark, *empty).collect() == []


def test_bucketed_view_joins_facts_and_prices_where_they_are(spark, sf0001):
    view = jobs.colocated_enriched_view(spark, sf0001)
    assert bag(view.collect()) == bag(jobs.player_counts_enriched(spark, sf0001).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both were large
        facts, prices = [spark.table(t.name) for t in sorted(spark.catalog.listTables(), key=lambda t: t.name)
                         if t.name.startswith("playmetrics_")][-2:]
        out = io.StringIO()
        with redirect_stdout(out):
            facts.join(prices, ["appid", "date"], "left").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in out.getvalue() and "Exchange" not in out.getvalue()

"""Genre reports: players per genre group and label, group co-occurrence and the principal
components of the genre-group indicators."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.schemas import GENRE_INDICATORS


def app_groups(indicators: DataFrame) -> DataFrame:
    """Distinct (appid, genre_group) where some indicator row of the app has a 1 in the group."""
    flags = F.array(*[
        F.when(F.col(f"genre_{g}") == 1, F.lit(g)) for g in GENRE_INDICATORS
    ])
    return indicators.select("appid", F.explode(flags).alias("genre_group")).where(
        F.col("genre_group").isNotNull() & F.col("appid").isNotNull()
    ).distinct()


def app_group_flags(indicators: DataFrame) -> DataFrame:
    """One row per app with nine 0/1 ``genre_<group>`` flags (any indicator row has a 1)."""
    return indicators.where(F.col("appid").isNotNull()).groupBy("appid").agg(*[
        F.max(F.col(f"genre_{g}")).cast("long").alias(f"genre_{g}") for g in GENRE_INDICATORS
    ])


def genre_group_daily_players(indicators: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (genre_group, date): distinct apps with a fact row and their summed players.

    The per-app group list (at most nine rows per app) is the small side of the join.
    """
    joined = app_groups(indicators).join(facts.select("appid", "date", "Playercount"), "appid")
    return joined.groupBy("genre_group", "date").agg(
        F.count_distinct("appid").alias("apps"), F.sum("Playercount").alias("total_players")
    )


def weekly_genre_share(indicators: DataFrame, facts: DataFrame) -> DataFrame:
    """Per ISO week and group: the group's players, the week's players and the share."""
    f = facts.select("appid", "year", "week", "Playercount")
    group_week = app_groups(indicators).join(f, "appid").groupBy("year", "week", "genre_group").agg(
        F.sum("Playercount").alias("group_players")
    )
    week = f.groupBy("year", "week").agg(F.sum("Playercount").alias("week_players"))
    share = F.when(F.col("week_players") != 0, F.col("group_players") / F.col("week_players"))
    return group_week.join(week, ["year", "week"]).select(
        "year", "week", "genre_group", "group_players", "week_players", share.alias("share")
    )


def players_by_genre_label(bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """Per original genre label: apps with facts, their fact rows and mean players."""
    pairs = bridge.select("appid", "genre").distinct()
    joined = pairs.join(facts.select("appid", "Playercount"), "appid")
    return joined.groupBy("genre").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg("Playercount").alias("mean_players"),
    )


def genre_cooccurrence(indicators: DataFrame) -> DataFrame:
    """Apps carrying each unordered pair of genre groups, ``group_a`` < ``group_b``.

    With the nine flags on one row per app, every pair count is a plain sum in a single
    aggregate; no pairs are generated per app and nothing is self-joined.
    """
    flags = app_group_flags(indicators)
    pairs = list(combinations(sorted(GENRE_INDICATORS), 2))
    sums = flags.agg(*[
        F.sum(F.col(f"genre_{a}") * F.col(f"genre_{b}")).alias(f"{a}|{b}") for a, b in pairs
    ])
    rows = F.array(*[
        F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b"),
                 F.coalesce(F.col(f"`{a}|{b}`"), F.lit(0)).cast("long").alias("apps"))
        for a, b in pairs
    ])
    return sums.select(F.inline(rows)).where(F.col("apps") >= 1)


def genre_pca(spark: SparkSession, indicators: DataFrame) -> DataFrame:
    """Principal components of the per-app genre-group flags.

    The 9x9 sample covariance is computed on the cluster as one aggregate (count, sums and
    sums of products), so only 55 numbers reach the driver, where the small symmetric
    eigenproblem is solved. Components are ordered by eigenvalue, of unit length and signed so
    that the largest-magnitude loading is positive.
    """
    flags = app_group_flags(indicators)
    cols = [f"genre_{g}" for g in GENRE_INDICATORS]
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [
        F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}")
        for i in range(k) for j in range(i, k)
    ]
    stats = flags.agg(*aggs).first()
    n = stats["n"]
    schema = T.StructType(
        [T.StructField("component", T.LongType()), T.StructField("explained_variance", T.DoubleType()),
         T.StructField("explained_ratio", T.DoubleType())]
        + [T.StructField(f"loading_{g}", T.DoubleType()) for g in GENRE_INDICATORS]
    )
    if n is None or n < 2:
        return spark.createDataFrame([], schema)
    s = np.array([stats[f"s{i}"] or 0.0 for i in range(k)])
    p = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            p[i, j] = p[j, i] = stats[f"p{i}_{j}"] or 0.0
    cov = (p - np.outer(s, s) / n) / (n - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = values.sum()
    rows = []
    for c in range(k):
        v = vectors[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        ratio = float(values[c] / total) if total > 0 else None
        rows.append((c + 1, float(values[c]), ratio, *[float(x) for x in v]))
    return spark.createDataFrame(rows, schema)


def genre_seasonality(indicators: DataFrame, facts: DataFrame) -> DataFrame:
    """Per genre group and calendar month: apps of the group with an index for the month and
    their mean index, an app's index being its mean players in that month (all years) over its
    overall mean (apps with a zero mean are left out)."""
    per_month = facts.groupBy("appid", F.month("date").cast("long").alias("month")).agg(
        F.avg("Playercount").alias("_month_mean"))
    overall = facts.groupBy("appid").agg(F.avg("Playercount").alias("_app_mean"))
    index = per_month.join(overall, "appid").where(F.col("_app_mean") != 0).select(
        "appid", "month", (F.col("_month_mean") / F.col("_app_mean")).alias("_index"))
    joined = app_groups(indicators).join(index, "appid")
    return joined.groupBy("genre_group", "month").agg(
        F.count(F.lit(1)).alias("apps"), F.avg("_index").alias("mean_index"))

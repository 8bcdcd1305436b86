"""A model of game success: how an app's attributes relate to its player counts.

The model is a ridge regression of the logarithm of an app's mean players. All sums that it needs are two
aggregates over the apps, so that the driver only solves for a dozen coefficients.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.schemas import GENRE_INDICATORS

FEATURES = ("release_year", "is_free_to_play", "language_count", *[f"genre_{g}" for g in GENRE_INDICATORS])
INTERCEPT = "intercept"
_MODEL = "feature string, coefficient double, mean double, deviation double"


def _standardised(name: str, mean: float, deviation: float) -> Column:
    """A feature with mean 0 and deviation 1; a missing value counts as the mean."""
    return F.coalesce((F.col(name).cast("double") - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)


def fit_success(spark: SparkSession, features: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit on the apps with known players, one row each: ``feature, coefficient, mean, deviation``.

    The coefficients belong to standardised features and minimise the mean squared error plus
    ``penalty`` times the sum of their squares. A feature that never changes gets 0. Without apps
    the model has no rows.
    """
    known = features.where("mean_players >= 0").withColumn("_target", F.log1p("mean_players"))
    moments = [f(F.col(c).cast("double")) for c in FEATURES for f in (F.avg, F.stddev_pop, F.min, F.max)]
    n, target, *stats = known.agg(F.count(F.lit(1)), F.avg("_target"), *moments).first()
    if not n:
        return spark.createDataFrame([], _MODEL)
    scales = [(mean or 0.0, deviation if low != high else 0.0) for mean, deviation, low, high in zip(*[iter(stats)] * 4)]
    scaled = known.select(*[_standardised(c, *s).alias(f"z{i}") for i, (c, s) in enumerate(zip(FEATURES, scales))],
                          (F.col("_target") - target).alias("y"))
    k = len(FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = scaled.agg(*[F.avg(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs], *[F.avg(F.col(f"z{i}") * F.col("y")) for i in range(k)]).first()
    products = np.zeros((k, k))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    found = np.linalg.solve(products + penalty * np.eye(k), np.array(sums[len(pairs):]))
    rows = [(c, float(b) if s[1] else 0.0, *map(float, s)) for c, b, s in zip(FEATURES, found, scales)]
    return spark.createDataFrame([*rows, (INTERCEPT, float(target), 0.0, 0.0)], _MODEL)


def score_success(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_players`` to rows with the feature columns, for example apps not released yet. ``model`` is
    what ``fit_success`` returned, or that table read back; it has a dozen rows."""
    rows = {r["feature"]: r for r in model.collect()}
    if INTERCEPT not in rows:
        raise ValueError("the model was fitted on no apps")
    terms = [rows[c]["coefficient"] * _standardised(c, rows[c]["mean"], rows[c]["deviation"]) for c in FEATURES]
    return features.withColumn("expected_players", F.expm1(reduce(add, terms, F.lit(rows[INTERCEPT]["coefficient"]))))

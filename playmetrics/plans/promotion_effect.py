"""The effect of discounts on player counts, apart from each app's usual level and from swings that all apps share.

In each genre group ln(1 + players) is taken as a constant per app, plus a constant per date, plus the effect
times the discount. What both kinds of constants leave of the discounts is all that tells their effect. An app's
mean is taken out within its own row. The constants of the dates solve a linear system with one unknown for
each day, by conjugate gradients: every step is a pass over the apps that returns one sum for each group and day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.schemas import GENRE_INDICATORS
from playmetrics.settings import saved

GROUPS = ("all", *GENRE_INDICATORS)
#: Discounts (as shares) that differ by less are equal but for rounding.
ROUNDING = 1e-9


def discount_series(facts: DataFrame, prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per app with its days that have both players and a discount: ``days``, an array of ``day, players,
    discount`` with players as ln(1 + mean), and ``member``, whether the app belongs to each of ``GROUPS``."""
    players = facts.groupBy("appid", "date").agg(F.avg("Playercount").alias("players")).where("players >= 0")
    discounts = prices.groupBy("appid", "date").agg((F.max("Discount") / 100).alias("discount")).where("discount IS NOT NULL")
    days = players.join(discounts, ["appid", "date"]).groupBy("appid").agg(F.collect_list(F.struct(
        F.unix_date("date").alias("day"), F.log1p("players").alias("players"), "discount")).alias("days"))
    groups = indicators.groupBy("appid").agg(*[F.max(f"genre_{g}").alias(g) for g in GENRE_INDICATORS])
    member = F.array(F.lit(True), *[F.coalesce(F.col(g) == 1, F.lit(False)) for g in GENRE_INDICATORS])
    return days.join(groups, "appid", "left").select("days", member.alias("member"))


def _remainders(batch: pa.RecordBatch, dates: np.ndarray, constants: np.ndarray | None, discounts: bool):
    """For each group of a batch's apps: its number, the index of each observation's date, players, discount and what
    is left of the discount (with ``discounts``) less the date's constant once the app's mean is taken out."""
    sizes, days = batch["days"].value_lengths().to_numpy(), batch["days"].flatten()
    at = np.searchsorted(dates, days.field("day").to_numpy())
    players, discount = days.field("players").to_numpy(), days.field("discount").to_numpy()
    member = batch["member"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(GROUPS))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for group in np.flatnonzero(member.any(0)):
        rows = np.flatnonzero(member[owner, group])
        left = discount[rows] if discounts else np.zeros(len(rows))
        if constants is not None:
            left = left - constants[group, at[rows]]
        means = np.bincount(owner[rows], left, len(sizes)) / sizes
        yield group, at[rows], players[rows], discount[rows], left - means[owner[rows]], int(member[:, group].sum())


def _date_sums(series: DataFrame, dates: np.ndarray, constants: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each group and date the sum of what is left of the discounts, or of ``constants`` if given, once the apps'
    means are taken out; and the number of observations."""
    def run(batches):
        sums, counts = np.zeros((2, len(GROUPS), len(dates)))
        for batch in batches:
            for group, at, _, _, left, _ in _remainders(batch, dates, None if constants is None else -constants, constants is None):
                sums[group] += np.bincount(at, left, len(dates))
                counts[group] += np.bincount(at, minlength=len(dates))
        group, at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(at), pa.array(sums[group, at]), pa.array(counts[group, at])],
                                         names=["group", "at", "total", "n"])

    found = series.mapInArrow(run, "group long, at long, total double, n double").groupBy("group", "at").agg(F.sum("total"), F.sum("n")).toPandas().to_numpy()
    sums, counts = np.zeros((2, len(GROUPS), len(dates)))
    group, at = found[:, :2].astype(int).T
    sums[group, at], counts[group, at] = found[:, 2:].T
    return sums, counts


def date_constants(series: DataFrame, dates: np.ndarray) -> np.ndarray:
    """The constant of each group and date that, with a constant per app, comes closest to the discounts."""
    left, counts = _date_sums(series, dates)
    weights = np.divide(1, counts, out=np.zeros_like(counts), where=counts > 0)
    found, direction = np.zeros_like(left), left * weights
    size, enough = (left * direction).sum(1), (ROUNDING / 1000) ** 2 * counts.sum(1)
    for _ in dates:  # in exact arithmetic there are no more steps than unknowns
        open_groups = size > enough
        if not open_groups.any():
            break
        moved, _ = _date_sums(series, dates, direction)
        step = np.divide(size, (direction * moved).sum(1), out=np.zeros_like(size), where=open_groups)[:, None]
        found, left = found + step * direction, left - step * moved
        before, size = size, np.where(open_groups, (left * left * weights).sum(1), size)
        direction = left * weights + np.divide(size, before, out=np.zeros_like(size), where=open_groups)[:, None] * direction
    return found


def promotion_effect_model(spark: SparkSession, facts: DataFrame, prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """For each genre group with observations, and for ``all`` apps: ``genre_group, apps, observations, effect``.
    An effect of 0.5 means that a discount of 20 % goes with 0.1 more in ln(1 + players). It is null where the discounts
    are themselves a constant per app plus one per date, as nothing then tells them from those."""
    series = saved(discount_series(facts, prices, indicators))
    dates = np.sort(series.select(F.explode("days.day").alias("day")).distinct().toPandas()["day"].to_numpy())  # one for each day of the calendar
    constants = date_constants(series, dates) if len(dates) else np.zeros((len(GROUPS), 0))

    def run(batches):
        for batch in batches:
            rows = [(GROUPS[group], apps, len(left), float(left @ players), float(left @ discount), float(np.abs(left).max()))
                    for group, _, players, discount, left, apps in _remainders(batch, dates, constants, True)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["genre_group", "apps", "observations", "xy", "xx", "largest"])

    sums = series.mapInArrow(run, "genre_group string, apps long, observations long, xy double, xx double, largest double")
    return sums.groupBy("genre_group").agg(
        F.sum("apps").alias("apps"), F.sum("observations").alias("observations"),
        F.when(F.max("largest") > ROUNDING, F.try_divide(F.sum("xy"), F.sum("xx"))).alias("effect"))

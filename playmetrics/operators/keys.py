"""Which columns identify a row."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets that are far from being a key are found out among so many rows.
FIRST_ROWS = 100_000
#: Others among the rows of one in so many of their values.
PARTS = 64


def _agreement(rows: DataFrame, columns: Sequence[str]) -> set[str] | None:
    """The largest set of columns found, with all of ``columns`` in it, in which different rows agree;
    None if no different rows agree in ``columns``."""
    others = [c for c in rows.columns if c not in columns]
    if not others:
        return None
    same = [F.when((F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))), F.lit(c)) for c in others]
    groups = rows.groupBy(*columns).agg(F.array_compact(F.array(*same)).alias("_same"))
    found = groups.filter(F.size("_same") < len(others)).agg(F.max_by("_same", F.size("_same"))).first()[0]
    return None if found is None else {*columns, *found}


def minimal_keys(df: DataFrame) -> tuple[list[tuple[str, ...]], int]:
    """Every smallest set of columns in which no two different rows agree, and how many rows repeat
    another one whole. Nulls equal each other, and so does NaN. An empty table has no keys.

    Sets are tried by size. Two different rows that agree in a set rule out that set and all within it, so
    they are first looked for in a part of the table. Only if there are none, the set's values are
    counted over all rows. Rows that agree in a larger set agree in this one too, so the larger ones are
    then tried on the rows whose value occurs again, which are few where a set is nearly a key.
    """
    keys: list[tuple[str, ...]] = []
    ruled_out: list[set[str]] = []
    surplus = 0
    first = df.limit(FIRST_ROWS).persist()
    kept, meeting = [first], {}
    try:
        for tried in (c for size in range(1, len(df.columns) + 1) for c in combinations(df.columns, size)) if not first.isEmpty() else ():
            if any(set(k) <= set(tried) for k in keys) or any(set(tried) <= s for s in ruled_out):
                continue
            rows = next((r for c, r in meeting.items() if set(c) <= set(tried)), None)
            if rows is None:
                rows = df
                found = _agreement(first, tried) or _agreement(df.filter(F.pmod(F.xxhash64(*tried), F.lit(PARTS)) == 0), tried)
                if found:
                    ruled_out.append(found)
                    continue
            names = [f"_value{i}" for i in range(len(tried))]
            again = rows.groupBy(*[F.col(c).alias(n) for c, n in zip(tried, names)]).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").persist()
            kept.append(again)
            repeats = again.agg(F.sum(F.col("_rows") - 1)).first()[0] or 0
            if repeats:
                met = rows.join(again, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(tried, names)], "left_semi").persist()
                kept.append(met)
                found = _agreement(met, tried)
                if found:
                    ruled_out.append(found)
                    meeting[tried] = met
                    continue
            keys.append(tried)
            surplus = repeats  # rows that agree in a key are the same
    finally:
        for table in kept:
            table.unpersist()
    return keys, surplus

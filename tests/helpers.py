"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLE_NAMES = ("app_info", "catalog_lines", "player_hourly", "player_daily", "price_history")


def norm(v):
    """A value made comparable across engines: floats to 6 decimals, instants to naive UTC."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (an order-insensitive multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{raw_dir}/{t}.parquet'")
    return con


def write_raw(spark, folder: str, tables: dict) -> str:
    """Write small made-up raw tables as ``<folder>/<name>.parquet`` single files."""
    import pyarrow.parquet as pq

    from playmetrics.schemas import RAW_TABLES

    for name, rows in tables.items():
        df = spark.createDataFrame(rows, RAW_TABLES[name])
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    for name in RAW_TABLE_NAMES:
        if name not in tables:
            pq.write_table(spark.createDataFrame([], RAW_TABLES[name]).toArrow(), f"{folder}/{name}.parquet")
    return folder

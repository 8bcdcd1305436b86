"""Publishing tables so that a rerun after a failure is always safe.

A ``TableStore`` is a folder of runs. Every run writes its tables as complete new Parquet
folders under ``runs/<run_id>/`` and, only when all of them are written, appends one commit
record to ``_commits``, which names the tables of this run alone. Readers resolve each table through
the last commit that names it, in the order in which the storage received the records, so:

* a run stopped at any point leaves no visible trace (its folder has no commit record);
* a table is never a mix of two runs, because a run never writes into another run's folder;
* replacing a table is the single append of a commit record, which the Parquet committer
  makes atomic;
* runs may overlap: a commit never repeats what it read before, so it undoes no other commit.

Nothing is deleted. Old runs stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.settings import new_run_id

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.StringType()),
])


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists at ``path`` (it may hold no rows)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns, in order, cast to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the declared schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder that round-trips text exactly: quotes are escaped by
    doubling and no white space is trimmed. Writes into a new folder only."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_as(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """A Parquet folder under its declared types, the columns of partition folders included."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


class TableStore:
    """Versioned tables under ``root`` with commit records in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def begin(self) -> "Run":
        """Start a run with a fresh folder."""
        return Run(self, new_run_id())

    def latest(self) -> dict[str, str] | None:
        """Table name -> folder of the last commit that has it, or None before the first. The result
        is one moment's view of all tables; there is one small record for each run."""
        if not parquet_exists(self.spark, self.commits_path):
            return None
        log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        # The storage's clock is the same for all writers; their own clocks only break ties.
        records = log.select(F.col("_metadata.file_modification_time").alias("received"), "*").collect()
        tables: dict[str, str] = {}
        for record in sorted(records, key=lambda r: (r["received"], r["committed_at"], r["run_id"])):
            tables |= json.loads(record["tables"])
        return tables or None

    def read(self, name: str, schema: T.StructType | None = None, tables: dict[str, str] | None = None) -> DataFrame:
        """The latest committed version of a table, under ``schema`` if given. ``tables``, a result
        of ``latest``, makes several reads see the same commit."""
        tables = tables or self.latest() or {}
        if name not in tables:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return read_as(self.spark, tables[name], schema)


class Run:
    """One run's private folder. Tables written here become visible only on ``commit``."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.path = f"{store.root}/runs/{run_id}"
        self.tables: dict[str, str] = {}

    def write_table(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                    partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table (conformed to ``schema`` when given, optionally partitioned into
        folders by ``partition_by`` for pruning) and return it read back in its declared
        column order, which also cuts the lineage for everything built on it."""
        path = f"{self.path}/tables/{name}"
        out = conform(df, schema) if schema is not None else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.tables[name] = path
        return read_as(self.store.spark, path, out.schema)

    def write_side(self, kind: str, name: str, df: DataFrame) -> DataFrame:
        """Write a side output (quarantine, report, stage) of this run and read it back."""
        path = f"{self.path}/{kind}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.tables[f"{kind}/{name}"] = path
        return self.store.spark.read.parquet(path)

    def export_csv(self, name: str, columns: list[str] | None = None) -> str:
        """Export a written table as headered CSV under this run (columns in the given
        order, else as stored)."""
        path = f"{self.path}/csv/{name}"
        df = self.store.spark.read.parquet(self.tables[name])
        write_csv(df.select(*columns) if columns else df, path)
        self.tables[f"csv/{name}"] = path
        return path

    def commit(self) -> None:
        """Make this run's tables the current ones (one appended commit record). Tables that the
        run did not write stay as they are."""
        record = self.store.spark.createDataFrame(
            [(self.run_id, datetime.now(timezone.utc), json.dumps(self.tables, sort_keys=True))],
            _COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(self.store.commits_path)

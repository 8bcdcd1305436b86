"""Where jobs keep their durable working state.

Jobs that persist tables, stream checkpoints or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; on a cluster it is
never invented, because a machine-local temporary folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A session in local mode without one (a notebook or a test on one machine) gets a fresh
    temporary folder as its checkpoint dir, since there every task runs on this machine. On a
    cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playmetrics-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable state under the shared folder."""
    return "/".join([shared_dir(spark), "playmetrics", *parts])


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder: what is built on them starts there,
    also after an executor is lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint()

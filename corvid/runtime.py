"""Session-level helpers: table loading and shared working folders.

Jobs that cut lineage or keep state (checkpoints, stream checkpoints,
versioned tables) need a folder every executor can reach.  That folder is the
one the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder, which
    is also registered as the checkpoint folder.  A cluster session without the
    setting is an error: a machine-local folder would not survive the loss of
    the executor that wrote it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="corvid-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, label: str, folder: str | None = None) -> str:
    """A new, unique folder name for one job run, under the shared folder or ``folder``."""
    return f"{folder or shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, label: str, source: str) -> str:
    """The folder under the shared folder that a job keeps for one input: a later run
    resumes from it or replaces its export."""
    return f"{shared_dir(spark)}/{label}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def stream_state_path(spark: SparkSession, label: str, base: str, name: str) -> str:
    """The folder in which a stream over a table keeps its progress and result.

    It belongs to the table's oldest file: a table that grows keeps its folder, and one
    that was replaced under the same path gets a new one, so old and new rows never mix.
    """
    files = spark.read.parquet(table_path(base, name)).select("_metadata.file_modification_time", "_metadata.file_path")
    oldest = files.agg(F.min(F.struct(*files.columns)).cast("string")).first()[0]
    return state_path(spark, label, f"{table_path(base, name)} {oldest}")


def read_if_there(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there.  A table that cannot
    be read is an error, not a missing one.  With a ``schema``, a folder without rows is an
    empty table."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this once per round so plans stay small and a lost
    executor costs one round, not the whole history.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it: the side is shipped
    to every executor only when its size is proven to be at most
    ``max_rows``; otherwise the join stays a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df

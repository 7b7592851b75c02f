"""Sinks: topic folders, changelogs, text lines and versioned snapshots.

Everything is written as Parquet (or text for lines) under a root folder that
stands in for the broker; a ``topic`` column becomes a ``topic=`` partition so
one pass can feed several topics.  Writes that may be retried (one per
micro-batch) replace only their own ``batch_id=`` folder or snapshot.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS_SCHEMA = "version bigint, committed_at bigint, folder string"


def write_topic(df: DataFrame, root: str, job: str, topic: str | None = None) -> None:
    """Append a job's records to a topic folder.

    With ``topic`` the records go to ``root/<topic>/job=<job>``; without it, the frame's
    ``topic`` column routes each record to ``root/job=<job>/topic=<name>`` in one pass.
    Spark cleans up a folder's unfinished files when a write to it ends, so jobs that
    run side by side each need a folder of their own.
    """
    if topic is not None:
        df.write.mode("append").parquet(f"{root.rstrip('/')}/{topic}/job={job}")
    else:
        df.write.mode("append").partitionBy("topic").parquet(f"{root.rstrip('/')}/job={job}")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of what jobs have written to ``path``; no rows if they have not written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_changelog(updates: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Append table updates as a changelog; the last update per key is current.

    With ``batch_id`` the updates replace that batch's folder only, so a
    retried micro-batch never duplicates its updates.  A batch without updates
    leaves a folder without rows.
    """
    if batch_id is None:
        updates.write.mode("append").parquet(root)
    else:
        updates.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "append") -> None:
    """Write one text line per row (values may contain newlines, kept as is)."""
    df.select(column).write.mode(mode).text(path)


def write_snapshot(df: DataFrame, root: str, version: int) -> None:
    """Write a complete table snapshot as version ``version``.

    Every attempt writes a new folder, and the commit log then names it.
    Readers open only folders named there, so they never see a snapshot that is
    half written, nor lose the one they read when a version is written again.
    """
    root = root.rstrip("/")
    folder = f"version={version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{root}/data/{folder}")
    spark = df.sparkSession
    (spark.createDataFrame([(int(version), time.time_ns(), folder)], COMMITS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/commits"))


def latest_commit(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Version and folder of the newest committed snapshot (optionally below ``before``), or None."""
    commits = read_output(spark, f"{root.rstrip('/')}/commits", COMMITS_SCHEMA)
    if before is not None:
        commits = commits.where(F.col("version") < before)
    last = commits.agg(F.max(F.struct("version", "committed_at", "folder")).alias("last")).first()["last"]
    return None if last is None else (last["version"], last["folder"])


def read_snapshot(spark: SparkSession, root: str, schema: str,
                  version: int | None = None) -> DataFrame:
    """Read the latest committed snapshot at or below ``version`` (default: the
    latest of all); empty if there is none."""
    commit = latest_commit(spark, root, None if version is None else version + 1)
    if commit is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/data/{commit[1]}")

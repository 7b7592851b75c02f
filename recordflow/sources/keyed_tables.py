"""Keyed tables that keep every version, at a cost that follows the changes.

A version is a list of pieces, oldest first; of rows with the same key, the one in the newest piece holds.  Committing
a version writes its changed rows as one more piece.  A piece that has grown to half the size of the one before
is merged with it, so there are few pieces, and a row is rewritten only a few times however many versions follow.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.sources.sinks import read_output

COMMITS = "version bigint, committed_at bigint, pieces array<struct<folder:string,n:bigint>>"


def commit_of(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, list[tuple[str, int]]] | None:
    """The newest version at or below ``version`` (default: of all) and its pieces, or None."""
    commits = read_output(spark, f"{root.rstrip('/')}/commits", COMMITS)
    if version is not None:
        commits = commits.where(F.col("version") <= version)
    last = commits.agg(F.max(F.struct("version", "committed_at", "pieces")).alias("last")).first()["last"]
    return None if last is None else (last["version"], [tuple(p) for p in last["pieces"]])


def merge(spark: SparkSession, root: str, schema: str | StructType, keys: Sequence[str], pieces: list[tuple[str, int]],
          only: DataFrame | None = None) -> DataFrame:
    """One row per key from ``pieces``; with ``only``, of the keys it lists."""
    def read(age: int, folder: str) -> DataFrame:
        rows = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/data/{folder}")
        rows = rows if only is None else rows.join(only, list(keys), "left_semi")
        return rows.withColumn("_age", F.lit(age))

    if not pieces:
        return spark.createDataFrame([], schema)
    rows = read(0, pieces[0][0])
    if len(pieces) == 1:
        return rows.drop("_age")
    for age, (folder, _) in enumerate(pieces[1:], 1):
        rows = rows.unionByName(read(age, folder))
    fields = [c for c in rows.columns if c not in (*keys, "_age")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*fields), "_age").alias("_row"))
    return newest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "_age"])


def read_version(spark: SparkSession, root: str, schema: str | StructType, keys: Sequence[str], version: int | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """The complete table as of ``version`` (default: the newest); without rows if nothing was committed by then."""
    commit = commit_of(spark, root, version)
    return merge(spark, root, schema, keys, commit[1] if commit else [], only)


def pieces_before(spark: SparkSession, root: str, version: int) -> list[tuple[str, int]]:
    """Pieces of the version before ``version``.  Every version is committed: if that one is missing, state is lost, and this fails."""
    commit = commit_of(spark, root, version - 1) if version else (-1, [])
    if commit is None or commit[0] != version - 1:
        raise RuntimeError(f"{root} has no committed version {version - 1} to continue from")
    return commit[1]


def read_before(spark: SparkSession, root: str, schema: str | StructType, keys: Sequence[str], version: int,
                only: DataFrame | None = None) -> DataFrame:
    """The table that version ``version`` starts from, the same for every attempt at it."""
    return merge(spark, root, schema, keys, pieces_before(spark, root, version), only)


def write_changes(changes: DataFrame, root: str, version: int, keys: Sequence[str]) -> None:
    """Commit ``version``: the one before with ``changes``, at most one row per key, written over it.

    Repeating a version replaces it: every attempt writes new folders, which readers only see once the commit names them.
    """
    spark, root = changes.sparkSession, root.rstrip("/")
    schema = changes.schema

    def written(rows: DataFrame) -> tuple[str, int]:
        folder = f"version={version}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{root}/data/{folder}")
        return folder, spark.read.schema(schema).parquet(f"{root}/data/{folder}").count()

    pieces = pieces_before(spark, root, version)
    new = written(changes)
    if new[1] or not pieces:
        pieces.append(new)
    while len(pieces) > 1 and 2 * pieces[-1][1] >= pieces[-2][1]:
        pieces[-2:] = [written(merge(spark, root, schema, keys, pieces[-2:]))]
    (spark.createDataFrame([(int(version), time.time_ns(), pieces)], COMMITS)
     .coalesce(1).write.mode("append").parquet(f"{root}/commits"))

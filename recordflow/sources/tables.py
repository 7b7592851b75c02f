"""Readers for topic dumps, as batch tables or as streams.

A topic dump is a folder (or single file) of Parquet.  Rows that repeat a
record identity ``(topic, partition_id, log_offset)`` are copies of one record
(a range exported twice); :func:`distinct_records` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import scratch_dir
from recordflow.sources.schemas import SCHEMAS

RECORD_ID = ("topic", "partition_id", "log_offset")
LOG_ORDER = ("log_offset", "partition_id")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, path: str, table: str = "text_records",
               streaming: bool = False, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read keyed records of a topic dump, as a batch table or a stream.

    ``path`` is a file or a folder of Parquet files.  A stream needs a folder;
    ``glob`` narrows it to matching file names, and ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    schema = SCHEMAS[table]
    if not streaming:
        reader = spark.read.schema(schema)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.parquet(path)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """One row per record identity; copies of a record are identical rows.

    Producer retries (same key and value at another offset) are different
    records and are kept.  A batch frame is hash-partitioned on the identity
    first, so copies meet in one task and are dropped there: one shuffle and
    no map-side sort (copies seldom share an input split, so combining before
    the shuffle would save nothing).  On a stream the seen identities are kept
    in operator state, so a copy arriving in a later micro-batch is dropped too.
    """
    cols = [c for c in id_cols if c in df.columns]
    if df.isStreaming:
        return df.dropDuplicates(cols)
    return df.repartition(*cols).dropDuplicates(cols)


def distinct_stored_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """:func:`distinct_records` of a table read from files, without moving its keys and values.

    Copies are rare, so only the identity of every row and its place in the
    files are shuffled to find records stored more than once.  Those are written
    to the shared work folder, one row per record with the place of the row to
    keep.  Its size is then known, and the planner broadcasts it or, when
    copies abound, shuffles both sides.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = (df.select(*id_cols, place.alias("_place")).groupBy(*id_cols)
                .agg(F.min("_place").alias("_kept"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    found = scratch_dir(df.sparkSession, "repeated-records")
    repeated.write.parquet(found)
    repeated = df.sparkSession.read.schema(repeated.schema).parquet(found)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in id_cols]
    placed = df.select("*", place.alias("_place")).alias("t")
    surplus = F.col("r._kept") != F.col("t._place")
    return placed.join(repeated.alias("r"), [*same, surplus], "left_anti").drop("_place")

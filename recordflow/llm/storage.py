"""Intermediate tables of multi-step operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.session import default_partitions, scratch_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`saved`, with the rows of a ``key`` in one bucket: grouping or joining by it then moves only the other side.

    The catalog needs a table to know the buckets; it is forgotten once it has been read, and its files stay.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(default_partitions(spark), key).option("path", path).option("compression", "zstd").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored

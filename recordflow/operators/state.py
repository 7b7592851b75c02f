"""Keyed tables built from a log: upsert, version history and as-of reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.aggregates import latest_by_key
from recordflow.operators.ordered import neighbour_in_key
from recordflow.sources.tables import LOG_ORDER


def upsert(table: DataFrame, updates: DataFrame, key_col: str = "key",
           order=LOG_ORDER) -> DataFrame:
    """Apply updates to a keyed table: every update overwrites its key.

    ``table`` and ``updates`` share columns key, value and the ``order``
    columns; all rows of ``table`` come before all updates, whatever their
    positions.  Returns one row per key with the winning value and position.
    """
    gen = "_generation"
    rows = (table.select(key_col, "value", *order).withColumn(gen, F.lit(0))
            .unionByName(updates.select(key_col, "value", *order).withColumn(gen, F.lit(1))))
    return latest_by_key(rows, key_col, "value", (gen, *order), keep_position=True).drop(gen)


def state_history(records: DataFrame, key_col: str = "key", order=LOG_ORDER,
                  cuts_from: DataFrame | None = None, drop_copies: bool = False) -> DataFrame:
    """Version table of a keyed table: one row per write with when it stopped holding.

    ``records`` holds writes (key, value, partition_id, log_offset); with
    ``drop_copies`` repeated rows of one write count once.
    Adds ``valid_to_partition`` and ``valid_to_offset``: the position of the
    key's next write in log order, null for the current version.
    """
    nxt = neighbour_in_key(records, key_col, order, ["partition_id", "log_offset"],
                           direction="next", prefix="valid_to_", cuts_from=cuts_from,
                           drop_copies=drop_copies)
    return nxt.select(
        key_col, "value",
        F.col("partition_id").alias("valid_from_partition"),
        F.col("log_offset").alias("valid_from_offset"),
        F.col("valid_to_partition_id").alias("valid_to_partition"),
        F.col("valid_to_log_offset").alias("valid_to_offset"))


def state_as_of(records: DataFrame, log_offset: int, key_col: str = "key",
                order=LOG_ORDER) -> DataFrame:
    """The keyed table as it stood after every write at or below ``log_offset``."""
    return latest_by_key(records.where(F.col("log_offset") <= F.lit(log_offset)),
                         key_col, "value", order)


def previous_values(records: DataFrame, key_col: str = "key", order=LOG_ORDER,
                    replaced_col: str = "replaced", cuts_from: DataFrame | None = None,
                    drop_copies: bool = False) -> DataFrame:
    """Each write with the value it replaces (null for the key's first write)."""
    out = neighbour_in_key(records, key_col, order, ["value"], direction="previous",
                           prefix="_prev_", cuts_from=cuts_from, drop_copies=drop_copies)
    return out.withColumnRenamed("_prev_value", replaced_col)


def replaced_values(writes: DataFrame, table: DataFrame) -> DataFrame:
    """Every write with the value it replaces; ``table`` holds the values from before all of them.

    Only a key's first write looks up the table: one row per key, and only the
    values of these keys are read out.
    """
    local = previous_values(writes).select("key", "partition_id", "log_offset", "value", "replaced")
    firsts = local.where(F.col("replaced").isNull()).drop("replaced")
    held = table.select("key", F.col("value").alias("replaced")).join(firsts.select("key"), "key", "left_semi")
    return local.where(F.col("replaced").isNotNull()).unionByName(firsts.join(held, "key", "left"))

"""Keyed-table jobs over the text topic: latest upper-cased value per key.

The table holds, per exact key, the upper-cased value of the key's last
record in log order ``(log_offset, partition_id)``; records with a null key
or value write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import format_line
from recordflow.operators.aggregates import latest_by_key
from recordflow.operators.state import previous_values, replaced_values, state_as_of as state_as_of_op
from recordflow.operators.state import state_history as state_history_op
from recordflow.operators.state import upsert
from recordflow.plans import duckdb_sql as _q
from recordflow.plans.offset_jobs import next_run, upper_writes_of
from recordflow.sources.sinks import read_snapshot, write_changelog, write_lines, write_snapshot
from recordflow.sources.tables import read_table

# The name under which the per-key step commits its positions.
STEP_APP = "uppercase-step"


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records that write the table: non-null key and value (copies kept)."""
    return (read_table(spark, tables_dir, "text_records")
            .where(F.col("key").isNotNull() & F.col("value").isNotNull()))


def latest_uppercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest upper-cased value per key.

    Copies of a record are identical, so they cannot change the winner and
    need no de-duplication; the value is upper-cased once per key, after the
    aggregate.
    """
    latest = latest_by_key(writes(spark, tables_dir))
    return latest.select("key", F.upper("value").alias("value"))


STORE = "capital-text-store"


def latest_uppercase_job(spark: SparkSession, tables_dir: str, out_root: str,
                         version: int = 0) -> None:
    """Keep the table as the named, committed snapshot ``capital-text-store`` and
    publish each key's value to the ``changelog`` topic (copied from the snapshot)."""
    base = out_root.rstrip("/")
    write_snapshot(latest_uppercase(spark, tables_dir), f"{base}/state/{STORE}", version)
    write_changelog(read_snapshot(spark, f"{base}/state/{STORE}", "key string, value string"),
                    f"{base}/changelog")


def latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest table as ``key: value`` text lines."""
    return latest_uppercase(spark, tables_dir).select(format_line("key", "value").alias("line"))


def latest_lines_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_lines(latest_lines(spark, tables_dir), f"{out_root.rstrip('/')}/lines")


def uppercase_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table with the position of the record that last wrote each key."""
    latest = latest_by_key(writes(spark, tables_dir), keep_position=True)
    return latest.select("key", F.upper("value").alias("value"), "partition_id", "log_offset")


def uppercase_table_job(spark: SparkSession, tables_dir: str, out_root: str,
                        version: int = 0) -> None:
    """Write the table as a readable, committed snapshot."""
    write_snapshot(uppercase_table(spark, tables_dir), f"{out_root.rstrip('/')}/table", version)


def upper_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes with upper-cased values (copies still present; the ordered
    operators drop them inside their own shuffle)."""
    return writes(spark, tables_dir).select(
        "key", F.upper("value").alias("value"), "partition_id", "log_offset")


def state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write with the position of the key's next write (null for the current one)."""
    offsets = writes(spark, tables_dir).select("log_offset")
    return state_history_op(upper_writes(spark, tables_dir), cuts_from=offsets, drop_copies=True)


def state_as_of(spark: SparkSession, tables_dir: str, log_offset: int = 2500000) -> DataFrame:
    """The table as it stood when only records at or below ``log_offset`` were written."""
    table = state_as_of_op(writes(spark, tables_dir), log_offset)
    return table.select("key", F.upper("value").alias("value"))


def process_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, store each record's upper-cased value and emit the value it replaces."""
    offsets = writes(spark, tables_dir).select("log_offset")
    out = previous_values(upper_writes(spark, tables_dir), cuts_from=offsets, drop_copies=True)
    return out.select("key", "partition_id", "log_offset", "value", "replaced")


def process_by_key_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Take the step for the records since the last run, then commit the state it leaves and its positions."""
    base = out_root.rstrip("/")
    run, new, positions = next_run(spark, tables_dir, base, STEP_APP)
    new = upper_writes_of(new)
    state = read_snapshot(spark, f"{base}/state/{STORE}",
                          "key string, value string, partition_id int, log_offset bigint", run - 1)
    write_changelog(replaced_values(new, state), f"{base}/out", run)
    write_snapshot(upsert(state, new).select(*state.columns), f"{base}/state/{STORE}", run)
    write_snapshot(positions, f"{base}/positions", run)


# Reference SQL (DuckDB over the tables as views) for the jobs above.

LATEST_UPPERCASE_SQL = f"""
SELECT key, {_q.upper_full('value')} AS value FROM ({_q.latest_rows(_q.WRITES)})
"""
LATEST_LINES_SQL = f"""
SELECT key || ': ' || {_q.upper_full('value')} AS line FROM ({_q.latest_rows(_q.WRITES)})
"""
UPPERCASE_TABLE_SQL = f"""
SELECT key, {_q.upper_full('value')} AS value, partition_id, log_offset FROM ({_q.latest_rows(_q.WRITES)})
"""
STATE_HISTORY_SQL = f"""
SELECT key, {_q.upper_full('value')} AS value,
       partition_id AS valid_from_partition, log_offset AS valid_from_offset,
       lead(partition_id) OVER w AS valid_to_partition, lead(log_offset) OVER w AS valid_to_offset
FROM {_q.WRITES}
WINDOW w AS (PARTITION BY key ORDER BY log_offset, partition_id)
"""
STATE_AS_OF_SQL = f"""
SELECT key, {_q.upper_full('value')} AS value
FROM ({_q.latest_rows(f"(SELECT * FROM {_q.WRITES} WHERE log_offset <= 2500000)")})
"""
PROCESS_BY_KEY_SQL = f"""
SELECT key, partition_id, log_offset, {_q.upper_full('value')} AS value,
       lag({_q.upper_full('value')}) OVER (PARTITION BY key ORDER BY log_offset, partition_id) AS replaced
FROM {_q.WRITES}
"""
SCAN_STATE_SQL = f"""
SELECT key, {_q.upper_full('value')} AS value FROM ({_q.latest_rows(_q.WRITES)})
"""

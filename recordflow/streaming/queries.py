"""Streaming jobs run to completion over a tables folder, results read back.

Each function streams one topic table of ``tables_dir`` through its job into
a fresh folder under the session's shared checkpoint folder and returns the
job's output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import step_jobs
from recordflow.session import scratch_dir
from recordflow.sources.schemas import COUNTS_OUT, TEXT_COPY, TEXT_WORDS
from recordflow.sources.sinks import read_output
from recordflow.streaming import holds, jobs, steps
from recordflow.streaming.jobs import StreamSource

RECORD = "partition_id int, log_offset bigint, created_at timestamp, key string, value string"


def table_source(tables_dir: str, table: str = "text_records", **kw) -> StreamSource:
    """A stream over one table file of ``tables_dir``."""
    return StreamSource(tables_dir, table=table, glob=f"{table}.parquet", **kw)


def copy_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "copy-stream")
    jobs.copy_stream(spark, table_source(tables_dir), root)
    return read_output(spark, f"{root}/{TEXT_COPY}", f"topic string, {RECORD}")


def uppercase_values_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "upper-stream")
    jobs.uppercase_stream(spark, table_source(tables_dir), root)
    return read_output(spark, f"{root}/{TEXT_COPY}", RECORD)


def split_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "split-stream")
    jobs.split_stream(spark, table_source(tables_dir), root)
    return read_output(spark, f"{root}/{TEXT_WORDS}",
                       "partition_id int, log_offset bigint, key string, pos int, word string")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "wordcount-stream")
    jobs.word_count_stream(spark, table_source(tables_dir), root)
    return jobs.compact(spark, f"{root}/{COUNTS_OUT}", "word", "count", "word string, count bigint")


def running_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "running-count-stream")
    jobs.running_count_stream(spark, table_source(tables_dir), root)
    return read_output(spark, f"{root}/{COUNTS_OUT}",
                       "partition_id int, log_offset bigint, pos int, word string, count bigint")


def route_by_parity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "parity-stream")
    jobs.route_parity_stream(spark, table_source(tables_dir, "int_records"), root)
    routed = read_output(spark, f"{root}/topics",
                         "partition_id int, log_offset bigint, key int, value string, topic string")
    return routed.select("topic", "partition_id", "log_offset", "key", "value")


def latest_uppercase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "latest-stream")
    jobs.latest_uppercase_stream(spark, table_source(tables_dir), root)
    return jobs.compact(spark, f"{root}/changelog", "key", "value", "key string, value string")


def uppercase_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "table-stream")
    jobs.uppercase_table_stream(spark, table_source(tables_dir), root)
    return jobs.read_table_state(spark, root)


def process_by_key_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "process-stream")
    jobs.process_by_key_stream(spark, table_source(tables_dir), root)
    return read_output(spark, f"{root}/out",
                       "key string, partition_id int, log_offset bigint, value string, replaced string")


def merge_table_updates(spark: SparkSession, tables_dir: str, hold_seconds: float = 3600) -> DataFrame:
    """One row per hold of the upper-case table's updates, published or still open (see :mod:`recordflow.streaming.holds`)."""
    root = scratch_dir(spark, "held-updates")
    holds.merge_updates_stream(spark, table_source(tables_dir), root, hold_seconds)
    return holds.read_holds(spark, root)


def drop_producer_retries_stream(spark: SparkSession, tables_dir: str, seconds: float = 120) -> DataFrame:
    """Text records without producer retries, by the same step as :func:`recordflow.plans.step_jobs.drop_producer_retries`."""
    root = scratch_dir(spark, "retries-stream")
    steps.step_stream(spark, table_source(tables_dir), root, step_jobs.retry_filter(seconds), step_jobs.RECORD, step_jobs.PASSED, step_jobs.PARTITION_KEY)
    return steps.read_steps(spark, root, step_jobs.RECORD)

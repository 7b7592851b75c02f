"""Jobs that take user code through the records of each key: retry removal and checksums."""

from __future__ import annotations

import zlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.folds import Fold, fold_by_key
from recordflow.operators.steps import Step, run_step
from recordflow.sources.tables import read_table

RECORD = "partition_id int, log_offset bigint, created_at timestamp, key string, value string"
# What the retry step remembers of the last record that it let through.
PASSED = "value string, created_at timestamp"
PARTITION_KEY = ("partition_id", "key")


def retry_filter(seconds: float = 120) -> Step:
    """A step that lets a record pass unless a producer sent it again.

    A record is a retry if it has the value of the last one that passed and was created at most ``seconds`` before or after it.
    """
    window = timedelta(seconds=seconds)

    def step(record: tuple, passed: tuple | None) -> tuple:
        if passed is not None and record.value == passed[0] and abs(record.created_at - passed[1]) <= window:
            return (), passed
        return ((record.partition_id, record.log_offset, record.created_at, record.key, record.value),), (record.value, record.created_at)

    return step


def drop_producer_retries(spark: SparkSession, tables_dir: str, seconds: float = 120) -> DataFrame:
    """Text records without producer retries, per partition and key; records without a key all pass."""
    records = read_table(spark, tables_dir, "text_records").drop("topic")
    return run_step(records, retry_filter(seconds), RECORD, PASSED, PARTITION_KEY)


MULTIPLIER, MODULUS = 1000003, 2147483647


def add_value(summary: tuple | None, record: tuple) -> tuple:
    records, factor, checksum = summary or (0, 1, 0)
    h = 0 if record.value is None else 1 + zlib.crc32(record.value.encode())
    return records + 1, factor * MULTIPLIER % MODULUS, (checksum * MULTIPLIER + h) % MODULUS


def join_checksums(earlier: tuple, later: tuple) -> tuple:
    """The later records multiply what came before them by their factor."""
    return earlier[0] + later[0], earlier[1] * later[1] % MODULUS, (earlier[2] * later[1] + later[2]) % MODULUS


CHECKSUM = Fold("records bigint, factor bigint, checksum bigint", add_value, join_checksums)


def key_checksums(spark: SparkSession, tables_dir: str, fold: Fold = CHECKSUM) -> DataFrame:
    """Per partition and key, the number of records and a checksum of their values in log order.

    Two copies of a topic agree if their checksums do, which compares them without moving them.  Every value turns the
    checksum c into (1000003 c + h) modulo 2147483647; h is 1 plus the value's CRC-32, or 0 for null.
    """
    records = read_table(spark, tables_dir, "text_records").select("partition_id", "log_offset", "key", "value")
    return fold_by_key(records, fold, PARTITION_KEY).drop("factor")


# Reference SQL (DuckDB over the tables as views): a sequential walk through every key's values.
DROP_PRODUCER_RETRIES_SQL = """
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (PARTITION BY partition_id, key ORDER BY log_offset) AS i
  FROM (SELECT DISTINCT partition_id, log_offset, created_at, key, value FROM text_records WHERE key IS NOT NULL)),
walk AS (
  SELECT partition_id, log_offset, created_at, key, value, i, true AS passes, value AS held, created_at AS held_at FROM r WHERE i = 1
  UNION ALL
  SELECT partition_id, log_offset, created_at, key, value, i, NOT again, CASE WHEN again THEN held ELSE value END, CASE WHEN again THEN held_at ELSE created_at END
  FROM (SELECT r.*, w.held, w.held_at,
               r.value IS NOT DISTINCT FROM w.held AND abs(epoch_us(r.created_at) - epoch_us(w.held_at)) <= 120000000 AS again
        FROM walk w JOIN r ON r.partition_id = w.partition_id AND r.key = w.key AND r.i = w.i + 1))
SELECT partition_id, log_offset, created_at, key, value FROM walk WHERE passes
UNION ALL
SELECT DISTINCT partition_id, log_offset, created_at, key, value FROM text_records WHERE key IS NULL
"""

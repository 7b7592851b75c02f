"""Jobs over the integer-keyed topic: parity routing, branching, formatting, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import format_line, signed_parity
from recordflow.functions.wire import int_to_bytes, utf8_encode
from recordflow.operators.transforms import branch, peek, route
from recordflow.plans import duckdb_sql as _q
from recordflow.sources.schemas import INTS_EVEN, INTS_ODD
from recordflow.sources.sinks import write_lines, write_topic
from recordflow.sources.tables import distinct_stored_records, read_table

ROUTED = ("topic", "partition_id", "log_offset", "key", "value")


def parity_branches():
    """Even keys (remainder 0, null counts as 0) first, then odd (remainder 1).

    Negative odd keys have remainder -1 and match neither, so they are dropped.
    """
    p = signed_parity("key")
    return [("even", p == 0), ("odd", p == 1)]


PARITY_TARGETS = {"even": (F.upper, INTS_EVEN), "odd": (F.lower, INTS_ODD)}


def parity_metrics():
    """Seen / even / odd / dropped counts as aggregate columns."""
    p = signed_parity("key")
    return [F.count(F.lit(1)).alias("seen"),
            F.count(F.when(p == 0, 1)).alias("even"),
            F.count(F.when(p == 1, 1)).alias("odd"),
            F.count(F.when(p == -1, 1)).alias("dropped")]


def int_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stored_records(read_table(spark, tables_dir, "int_records"))


def route_records(df: DataFrame) -> DataFrame:
    """Route records by parity: even upper-cased to ints.even, odd lower-cased to ints.odd."""
    return route(df, parity_branches(), PARITY_TARGETS).select(*ROUTED)


def route_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_records(int_records(spark, tables_dir))


def route_by_parity_job(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Write both branches in one pass (one ``topic=`` folder each); return the counts."""
    obs = Observation("parity")
    watched = peek(int_records(spark, tables_dir), obs, *parity_metrics())
    write_topic(route_records(watched), out_root, "route_by_parity")
    return obs.get


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: records seen, routed even, routed odd and dropped."""
    return int_records(spark, tables_dir).agg(*parity_metrics())


def parity_dropped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key is negative and odd, which the routing drops."""
    return (int_records(spark, tables_dir).where(signed_parity("key") == -1)
            .select("partition_id", "log_offset", "key", "value"))


def branch_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match branching: 'big' (key > 10) before 'positive' (key > 0)."""
    key = F.col("key")
    out = branch(int_records(spark, tables_dir), [("big", key > 10), ("positive", key > 0)])
    return out.select("branch", "partition_id", "log_offset", "key", "value")


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as the line ``key: value`` (nulls written as ``null``)."""
    return int_records(spark, tables_dir).select(
        "partition_id", "log_offset", format_line("key", "value").alias("line"))


def format_records_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_lines(format_records(spark, tables_dir), f"{out_root.rstrip('/')}/lines")


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Int keys as 4 bytes big-endian, values as UTF-8 bytes."""
    return int_records(spark, tables_dir).select(
        "partition_id", "log_offset", int_to_bytes(F.col("key")).alias("key"),
        utf8_encode(F.col("value")).alias("value"))


def route_by_parity_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity routing with keys and values in wire form."""
    return route_by_parity(spark, tables_dir).select(
        "topic", "partition_id", "log_offset", int_to_bytes(F.col("key")).alias("key"),
        utf8_encode(F.col("value")).alias("value"))


def route_by_parity_encoded_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_topic(route_by_parity_encoded(spark, tables_dir), out_root, "route_by_parity_encoded")


# Reference SQL (DuckDB over the tables as views) for the jobs above.

_PARITY = "coalesce(key, 0) % 2"
ROUTE_BY_PARITY_SQL = f"""
SELECT CASE WHEN {_PARITY} = 0 THEN 'ints.even' ELSE 'ints.odd' END AS topic,
       partition_id, log_offset, key,
       CASE WHEN {_PARITY} = 0 THEN {_q.upper_full('value')} ELSE {_q.lower_full('value')} END AS value
FROM {_q.INTS} WHERE {_PARITY} >= 0
"""
ROUTE_METRICS_SQL = f"""
SELECT count(*) AS seen, count(*) FILTER ({_PARITY} = 0) AS even,
       count(*) FILTER ({_PARITY} = 1) AS odd, count(*) FILTER ({_PARITY} = -1) AS dropped
FROM {_q.INTS}
"""
PARITY_DROPPED_RECORDS_SQL = f"""
SELECT partition_id, log_offset, key, value FROM {_q.INTS} WHERE {_PARITY} = -1
"""
BRANCH_FIRST_MATCH_SQL = f"""
SELECT CASE WHEN key > 10 THEN 'big' ELSE 'positive' END AS branch, partition_id, log_offset, key, value
FROM {_q.INTS} WHERE key > 0
"""
FORMAT_RECORDS_SQL = f"""
SELECT partition_id, log_offset,
       coalesce(CAST(key AS VARCHAR), 'null') || ': ' || coalesce(value, 'null') AS line
FROM {_q.INTS}
"""
_INT_BYTES = "unhex(lpad(hex(CAST(key AS BIGINT) & 4294967295), 8, '0'))"
ENCODE_RECORDS_SQL = f"""
SELECT partition_id, log_offset, {_INT_BYTES} AS key, encode(value) AS value FROM {_q.INTS}
"""
ROUTE_BY_PARITY_ENCODED_SQL = f"""
SELECT topic, partition_id, log_offset, {_INT_BYTES} AS key, encode(value) AS value
FROM ({ROUTE_BY_PARITY_SQL})
"""

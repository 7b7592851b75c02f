"""Jobs over raw byte records: typed decoding, quarantine, copies and re-routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import signed_parity
from recordflow.functions.wire import utf8_encode
from recordflow.operators.transforms import peek
from recordflow.operators.words import word_occurrences
from recordflow.plans.routing_jobs import route_records
from recordflow.sources import codecs
from recordflow.sources.schemas import RAW_INTS, RAW_TEXT
from recordflow.sources.sinks import write_topic
from recordflow.sources.tables import distinct_stored_records, read_table


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_records")


def raw_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Distinct raw records of one topic (the topic filter reaches the scan)."""
    return distinct_stored_records(raw_records(spark, tables_dir).where(F.col("topic") == topic))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_catalog")


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record identity, bytes unchanged; producer retries kept."""
    return distinct_stored_records(raw_records(spark, tables_dir))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records decoded by each topic's declared formats; rejects left out."""
    return codecs.decode_records(raw_records(spark, tables_dir), catalog(spark, tables_dir))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded, with their bytes and the first failing rule."""
    return codecs.decode_rejects(raw_records(spark, tables_dir), catalog(spark, tables_dir))


def decode_records_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Decode once; write accepted records and the quarantine from the same pass."""
    tagged = codecs.tag_decoded(raw_records(spark, tables_dir), catalog(spark, tables_dir))
    tagged = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "decoded")
                               .otherwise("quarantine"))
    tagged.write.mode("append").partitionBy("outcome").parquet(out_root)


def copy_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text records decoded and re-encoded as UTF-8: invalid bytes become U+FFFD."""
    dec = codecs.decode_text(raw_topic(spark, tables_dir, RAW_TEXT))
    return dec.select("partition_id", "log_offset", "created_at",
                      utf8_encode(F.col("key")).alias("key"),
                      utf8_encode(F.col("value")).alias("value"))


def split_lines_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the raw text topic, then one record per word with case kept."""
    dec = codecs.decode_text(raw_topic(spark, tables_dir, RAW_TEXT))
    return word_occurrences(dec, lower=False).select(
        "partition_id", "log_offset", "key", "pos", "word")


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the decoded raw text topic."""
    dec = codecs.decode_text(raw_topic(spark, tables_dir, RAW_TEXT))
    return (word_occurrences(dec, lower=True, keep=())
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def decoded_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codecs.decode_int_keyed(raw_topic(spark, tables_dir, RAW_INTS))


def route_raw_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the raw int topic (bad key lengths dropped) and route it by parity."""
    dec = decoded_ints(spark, tables_dir)
    return route_records(dec.where("key_ok").drop("key_ok"))


def route_raw_by_parity_job(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Route in one pass and return decoded, routed, dropped and rejected counts."""
    obs = Observation("raw_parity")
    p = signed_parity("key")
    ok = F.col("key_ok")
    watched = peek(decoded_ints(spark, tables_dir), obs,
                   F.count(F.when(ok, 1)).alias("decoded"),
                   F.count(F.when(ok & (p >= 0), 1)).alias("routed"),
                   F.count(F.when(ok & (p == -1), 1)).alias("dropped"),
                   F.count(F.when(~ok, 1)).alias("rejected"))
    write_topic(route_records(watched.where("key_ok").drop("key_ok")), out_root, "route_raw_by_parity")
    return obs.get


def compacted_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What log compaction leaves of every topic the catalog marks ``compact``.

    Per topic partition and key (exact bytes) only the last record in offset
    order survives; if that record is a tombstone (null value) the key is
    gone.  Records without a key cannot be compacted and are left out.
    """
    compact = (catalog(spark, tables_dir)
               .where(F.lower(F.trim("cleanup_policy")) == "compact").select("topic"))
    raw = raw_records(spark, tables_dir).where(F.col("key").isNotNull())
    recs = raw.join(compact, "topic", "left_semi")
    last = (recs.groupBy("topic", "partition_id", "key")
            .agg(F.max(F.struct(F.col("log_offset").alias("o"), F.col("value").alias("v"))).alias("_w")))
    return (last.where(F.col("_w.v").isNotNull())
            .select("topic", "partition_id", F.col("_w.o").alias("log_offset"), "key",
                    F.col("_w.v").alias("value")))


# Reference SQL (DuckDB over the tables as views) for the jobs above.  DuckDB
# cannot repair invalid UTF-8, so only the byte-level jobs have one.
DEDUPE_RECORDS_SQL = """
SELECT DISTINCT topic, partition_id, log_offset, created_at, key, value FROM raw_records
"""
DECODE_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_records),
c AS (SELECT topic, lower(trim(key_format)) AS kf, lower(trim(value_format)) AS vf FROM topic_catalog),
t AS (SELECT r.topic, r.partition_id, r.log_offset, r.key, r.value,
        CASE WHEN c.topic IS NULL THEN 'unknown_topic'
             WHEN r.key IS NOT NULL AND octet_length(r.key) <> (CASE c.kf WHEN 'int' THEN 4 WHEN 'long' THEN 8 END)
               THEN 'bad_key_length'
             WHEN r.value IS NOT NULL AND octet_length(r.value) <> (CASE c.vf WHEN 'int' THEN 4 WHEN 'long' THEN 8 END)
               THEN 'bad_value_length'
             WHEN c.kf NOT IN ('string', 'int', 'long') OR c.vf NOT IN ('string', 'int', 'long')
               THEN 'unknown_format' END AS reason
      FROM r LEFT JOIN c ON r.topic = c.topic)
SELECT * FROM t WHERE reason IS NOT NULL
"""
COMPACTED_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_records
           WHERE key IS NOT NULL
             AND topic IN (SELECT topic FROM topic_catalog WHERE lower(trim(cleanup_policy)) = 'compact')),
last AS (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, key ORDER BY log_offset DESC) AS rn FROM r)
SELECT topic, partition_id, log_offset, key, value FROM last WHERE rn = 1 AND value IS NOT NULL
"""

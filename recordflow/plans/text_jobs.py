"""Jobs over the plain-text topic: copy, re-case, split and count words.

Every job reads ``text_records`` with its declared schema and treats rows that
repeat a record identity as one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import first_word, unicode_words
from recordflow.functions.wire import long_to_bytes, utf8_encode
from recordflow.operators.aggregates import count_by_key, count_min_estimates, latest_struct
from recordflow.operators.ordered import running_count as running_count_op
from recordflow.operators.ordered import running_sum, with_sequence
from recordflow.operators.transforms import map_values
from recordflow.operators.words import word_occurrences
from recordflow.plans import duckdb_sql as _q
from recordflow.session import scratch_dir
from recordflow.sources.schemas import COUNTS_OUT, TEXT_COPY, TEXT_WORDS
from recordflow.sources.sinks import read_snapshot, write_changelog, write_snapshot, write_topic
from recordflow.sources.tables import LOG_ORDER, distinct_stored_records, read_table

WORD_ORDER = ("log_offset", "partition_id", "pos")
# Batches per slice when summing per-batch counts over batches.
BATCH_STRIDE = 1024


def text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_records")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records of the text topic."""
    return distinct_stored_records(text_records(spark, tables_dir))


def copy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record unchanged, addressed to the copy topic."""
    return records(spark, tables_dir).select(
        F.lit(TEXT_COPY).alias("topic"), "partition_id", "log_offset", "created_at", "key", "value")


def copy_records_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_topic(copy_records(spark, tables_dir).drop("topic"), out_root, "copy", TEXT_COPY)


def uppercase_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole value upper-cased (full Unicode mapping); key and position kept."""
    return map_values(records(spark, tables_dir), F.upper).select(
        "partition_id", "log_offset", "created_at", "key", "value")


def uppercase_values_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_topic(uppercase_values(spark, tables_dir), out_root, "upper", TEXT_COPY)


def lowercase_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole value lower-cased (full Unicode mapping, final sigma); key unchanged."""
    return map_values(records(spark, tables_dir), F.lower).select(
        "partition_id", "log_offset", "key", "value")


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per word, keeping key, position and case."""
    return word_occurrences(records(spark, tables_dir), lower=False).select(
        "partition_id", "log_offset", "key", "pos", "word")


def split_lines_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_topic(split_lines(spark, tables_dir), out_root, "split", TEXT_WORDS)


def words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences of the lower-cased values of distinct records."""
    return word_occurrences(records(spark, tables_dir), lower=True)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences per lower-cased word; record keys are ignored."""
    return words(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


COUNTS_STORE = "counts-store"
COUNTS_SCHEMA = "word string, count bigint"


def word_count_job(spark: SparkSession, tables_dir: str, out_root: str, version: int = 0) -> None:
    """Keep the counts as the named, committed snapshot ``counts-store``, then
    publish them to the counts changelog topic.

    Counting runs once: the changelog is copied from the committed snapshot.
    A restarted job restores the counts with :func:`restore_counts`.
    """
    base = out_root.rstrip("/")
    write_snapshot(word_count(spark, tables_dir), f"{base}/state/{COUNTS_STORE}", version)
    write_changelog(restore_counts(spark, out_root), f"{base}/{COUNTS_OUT}")


def restore_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The word counts from the last committed ``counts-store`` snapshot."""
    return read_snapshot(spark, f"{out_root.rstrip('/')}/state/{COUNTS_STORE}", COUNTS_SCHEMA)


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence in log order with that word's count so far.

    Record copies are dropped before tokenizing: occurrences outnumber
    records by far, so removing copies among them would cost much more.
    Slice cut points come from the offset column alone (a narrow scan).
    """
    occ = word_occurrences(records(spark, tables_dir), lower=True,
                           keep=("partition_id", "log_offset"))
    offsets = text_records(spark, tables_dir).select("log_offset")
    return running_count_op(occ, "word", WORD_ORDER, cuts_from=offsets).select(
        "partition_id", "log_offset", "pos", "word", "count")


def running_count_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    write_changelog(running_count(spark, tables_dir), f"{out_root.rstrip('/')}/{COUNTS_OUT}")


def record_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact key; null keys skipped, null values counted."""
    return count_by_key(records(spark, tables_dir))


def first_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-key each record by the first word of its lower-cased value and count per new key."""
    recs = records(spark, tables_dir)
    return (recs.select(first_word(F.lower("value")).alias("first_word"))
            .where(F.col("first_word").isNotNull())
            .groupBy("first_word").agg(F.count(F.lit(1)).alias("count")))


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count with words as runs of Unicode letters, marks, numbers and underscore."""
    occ = word_occurrences(records(spark, tables_dir), lower=True, splitter=unicode_words)
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per record key; records without a key are skipped."""
    recs = records(spark, tables_dir).where(F.col("key").isNotNull())
    return (word_occurrences(recs, lower=True)
            .groupBy("key", "word").agg(F.count(F.lit(1)).alias("count")))


def approx_word_count(spark: SparkSession, tables_dir: str, eps: float = 0.001,
                      delta: float = 0.001) -> DataFrame:
    """Count-min estimate per word: never below the count, rarely above it by eps * total."""
    return count_min_estimates(words(spark, tables_dir), "word", eps, delta)


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words, with the exact number of words."""
    return words(spark, tables_dir).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("words"))


def encode_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in wire form: UTF-8 word keys, 8-byte big-endian counts."""
    return word_count(spark, tables_dir).select(
        utf8_encode(F.col("word")).alias("key"), long_to_bytes(F.col("count")).alias("value"))


def sequenced_records(df: DataFrame, batch_size: int) -> DataFrame:
    """Distinct records numbered in log order and cut into batches of ``batch_size``.

    Copies are dropped within the slice shuffle that numbering needs anyway.
    """
    seq = with_sequence(df, LOG_ORDER, "_seq", cuts_from=df.select("log_offset"), drop_copies=True)
    return seq.withColumn("batch_id", F.floor(F.col("_seq") / batch_size).cast("bigint")).drop("_seq")


def word_count_updates(spark: SparkSession, tables_dir: str, batch_size: int = 10000) -> DataFrame:
    """Changelog of the word count over fixed micro-batches of ``batch_size`` records.

    One row per (batch_id, word) touched in that batch, with the word's total
    over batches 0..batch_id.
    """
    recs = text_records(spark, tables_dir).select("partition_id", "log_offset", "value")
    batched = sequenced_records(recs, batch_size)
    per_batch = (word_occurrences(batched, lower=True, keep=("batch_id",))
                 .groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("_n")))
    # Totals over batches per word, summed in strides of batches so a common
    # word's per-batch rows are spread over many tasks.
    totals = running_sum(per_batch, "word", ("batch_id",), "_n", "count",
                         slice_expr=F.floor(F.col("batch_id") / BATCH_STRIDE))
    return totals.select("batch_id", "word", "count")


def word_count_updates_job(spark: SparkSession, tables_dir: str, out_root: str,
                           batch_size: int = 10000) -> None:
    write_changelog(word_count_updates(spark, tables_dir, batch_size),
                    f"{out_root.rstrip('/')}/{COUNTS_OUT}")


def latest_uppercase_updates(spark: SparkSession, tables_dir: str,
                             batch_size: int = 10000) -> DataFrame:
    """Changelog of the latest upper-cased value per key over fixed micro-batches.

    Records with a null key or value are left out before batching.
    """
    recs = (text_records(spark, tables_dir)
            .where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("partition_id", "log_offset", "key", "value"))
    batched = sequenced_records(recs, batch_size)
    latest = batched.groupBy("batch_id", "key").agg(latest_struct(LOG_ORDER, ("value",)).alias("_w"))
    return latest.select("batch_id", "key", F.upper("_w.value").alias("value"))


def latest_uppercase_updates_job(spark: SparkSession, tables_dir: str, out_root: str,
                                 batch_size: int = 10000) -> None:
    """Write each batch's changed keys as ``key: value`` lines, one folder per batch."""
    updates = latest_uppercase_updates(spark, tables_dir, batch_size)
    lines = updates.select("batch_id", F.concat_ws(": ", "key", "value").alias("line"))
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").text(f"{out_root.rstrip('/')}/lines"))


def shared_output_topic_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Run the copy and the upper-case job into one shared output topic.

    Each appends to its own part of the topic, so they may also run side by side.
    """
    copy_records_job(spark, tables_dir, out_root)
    uppercase_values_job(spark, tables_dir, out_root)


def shared_output_topic(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Both jobs' records as read back from the shared topic folder."""
    out_root = out_root or scratch_dir(spark, "shared-output")
    shared_output_topic_job(spark, tables_dir, out_root)
    return spark.read.parquet(f"{out_root.rstrip('/')}/{TEXT_COPY}").select(
        "job", "partition_id", "log_offset", "created_at", "key", "value")


# Reference SQL (DuckDB over the tables as views) for the jobs above.

COPY_RECORDS_SQL = f"""
SELECT 'text.copy' AS topic, partition_id, log_offset, created_at, key, value FROM {_q.TEXT}
"""
UPPERCASE_VALUES_SQL = f"""
SELECT partition_id, log_offset, created_at, key, {_q.upper_full('value')} AS value FROM {_q.TEXT}
"""
LOWERCASE_VALUES_SQL = f"""
SELECT partition_id, log_offset, key, {_q.lower_full('value')} AS value FROM {_q.TEXT}
"""
SPLIT_LINES_SQL = f"""
SELECT partition_id, log_offset, key, pos, word FROM ({_q.tokens(_q.TEXT, 'value')})
"""
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({_q.LOWER_WORDS}) GROUP BY word
"""
RUNNING_COUNT_SQL = f"""
SELECT partition_id, log_offset, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY log_offset, partition_id, pos) AS count
FROM ({_q.LOWER_WORDS})
"""
RECORD_COUNT_BY_KEY_SQL = f"""
SELECT key, count(*) AS count FROM {_q.TEXT} WHERE key IS NOT NULL GROUP BY key
"""
FIRST_WORD_COUNT_SQL = f"""
SELECT first_word, count(*) AS count
FROM (SELECT ({_q.split_words(_q.lower_full('value'))})[1] AS first_word FROM {_q.TEXT})
WHERE first_word IS NOT NULL GROUP BY first_word
"""
WORD_COUNT_UNICODE_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT UNNEST(regexp_extract_all({_q.lower_full('value')}, '[\\p{{L}}\\p{{M}}\\p{{N}}_]+')) AS word
      FROM {_q.TEXT})
GROUP BY word
"""
WORD_COUNT_BY_KEY_SQL = f"""
SELECT key, word, count(*) AS count FROM ({_q.LOWER_WORDS}) WHERE key IS NOT NULL GROUP BY key, word
"""
ENCODE_WORD_COUNTS_SQL = f"""
SELECT encode(word) AS key, unhex(lpad(hex(count(*)), 16, '0')) AS value
FROM ({_q.LOWER_WORDS}) GROUP BY word
"""
_BATCHED_TEXT = f"""(SELECT *, (row_number() OVER (ORDER BY log_offset, partition_id) - 1) // 10000 AS batch_id
FROM {_q.TEXT})"""
WORD_COUNT_UPDATES_SQL = f"""
SELECT batch_id, word,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS count
FROM ({_q.tokens(_BATCHED_TEXT, _q.lower_full('value'), 'batch_id')})
GROUP BY batch_id, word
"""
_BATCHED_WRITES = f"""(SELECT *, (row_number() OVER (ORDER BY log_offset, partition_id) - 1) // 10000 AS batch_id
FROM {_q.WRITES})"""
LATEST_UPPERCASE_UPDATES_SQL = f"""
SELECT batch_id, key, {_q.upper_full('value')} AS value
FROM ({_q.latest_rows(_BATCHED_WRITES, 'batch_id, key')})
"""
SHARED_OUTPUT_TOPIC_SQL = f"""
SELECT 'copy' AS job, partition_id, log_offset, created_at, key, value FROM {_q.TEXT}
UNION ALL
SELECT 'upper' AS job, partition_id, log_offset, created_at, key, {_q.upper_full('value')} AS value FROM {_q.TEXT}
"""

"""Restart jobs: commit positions, unread records, lag, and resumed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import latest_struct, top_k
from recordflow.operators.offsets import committed_positions as positions_op
from recordflow.operators.offsets import consumer_lag as consumer_lag_op
from recordflow.operators.offsets import lost_before_read as lost_before_read_op
from recordflow.operators.offsets import records_after_commits
from recordflow.operators.ordered import running_max_before
from recordflow.operators.state import upsert
from recordflow.operators.words import word_occurrences
from recordflow.plans import duckdb_sql as _q
from recordflow.session import scratch_dir
from recordflow.sources.schemas import COUNTS_OUT, SCHEMAS
from recordflow.sources.sinks import latest_commit, read_output, read_snapshot, write_changelog, write_snapshot
from recordflow.sources.tables import distinct_records, read_table

WORDCOUNT_APP = "wordcount-app"
TABLE_APP = "table-app"


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "committed_offsets")


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input topics with keys as text (int keys in decimal)."""
    text = read_table(spark, tables_dir, "text_records").select(
        "topic", "partition_id", "log_offset", "key", "value")
    ints = read_table(spark, tables_dir, "int_records").select(
        "topic", "partition_id", "log_offset", F.col("key").cast("string").alias("key"), "value")
    return text.unionByName(ints)


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart position per app, topic and partition from the commit log."""
    return positions_op(commits(spark, tables_dir))


def unread_records(spark: SparkSession, tables_dir: str, app_id: str = WORDCOUNT_APP) -> DataFrame:
    """Distinct records the app must still read after a restart."""
    return records_after_commits(all_records(spark, tables_dir), commits(spark, tables_dir),
                                 app_id).select("topic", "partition_id", "log_offset", "key", "value")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and partition: last offset, restart offset and unread records."""
    ids = all_records(spark, tables_dir).select("topic", "partition_id", "log_offset")
    return consumer_lag_op(ids, commits(spark, tables_dir))


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current word counts of an earlier run from its changelog.

    The last update per word in log order is current; a null count there is a
    tombstone and removes the word.
    """
    log = read_table(spark, tables_dir, "count_changelog")
    last = log.groupBy("word").agg(latest_struct(("log_offset", "partition_id"), ("count",)).alias("_w"))
    return (last.select("word", F.col("_w.count").alias("count"))
            .where(F.col("count").isNotNull()))


def new_text_records(spark: SparkSession, tables_dir: str, app_id: str) -> DataFrame:
    recs = read_table(spark, tables_dir, "text_records")
    return records_after_commits(recs, commits(spark, tables_dir), app_id, committed_topics_only=False)


def word_count_resumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored counts plus the words of records read after the last commit.

    Restored and new counts meet in one aggregation (a union, not a join):
    restored rows carry their count, new word occurrences carry 1.
    """
    restored = compact_changelog(spark, tables_dir).select("word", F.col("count").alias("_n"))
    new = (word_occurrences(new_text_records(spark, tables_dir, WORDCOUNT_APP), lower=True, keep=())
           .select("word", F.lit(1).cast("bigint").alias("_n")))
    return restored.unionByName(new).groupBy("word").agg(F.sum("_n").cast("bigint").alias("count"))


def next_run(spark: SparkSession, tables_dir: str, root: str, app_id: str, until: DataFrame | None = None) -> tuple[int, DataFrame, DataFrame]:
    """What a restarted job over the text topic has to do next.

    Returns the number of the run, its new records, and the positions to write
    as snapshot ``<root>/positions`` once its outputs are there; a run that ends
    before that is repeated under the same number.  The first run under ``root``
    starts from the commit log of ``tables_dir``, or without a commit from the
    first record.  Every partition's end is fixed before records are read, so
    what arrives meanwhile is left for the next run.  ``until`` (partition_id, next_offset)
    sets earlier ends; partitions that it does not list are left for the next run as a whole.
    """
    last = latest_commit(spark, f"{root}/positions")
    run = 0 if last is None else last[0] + 1
    known = commits(spark, tables_dir) if last is None else read_snapshot(
        spark, f"{root}/positions", SCHEMAS["committed_offsets"])
    starts = positions_op(known.where(F.col("app_id") == app_id)).select(
        "topic", "partition_id", F.col("restart_offset").alias("end"))
    records = read_table(spark, tables_dir, "text_records")
    ends = records.groupBy("topic", "partition_id").agg((F.max("log_offset") + 1).alias("end"))
    if until is not None:
        ends = ends.join(until, "partition_id").select("topic", "partition_id", F.least("end", "next_offset").alias("end"))
    fixed = scratch_dir(spark, "end-offsets")
    starts.union(ends).groupBy("topic", "partition_id").agg(F.max("end").alias("end")).write.parquet(fixed)
    ends = spark.read.parquet(fixed)
    new = (records_after_commits(records, known, app_id, committed_topics_only=False)
           .join(ends, ["topic", "partition_id"]).where(F.col("log_offset") < F.col("end")).drop("end"))
    positions = ends.select(F.lit(app_id).alias("app_id"), "topic", "partition_id",
                            F.col("end").alias("committed_offset"), F.current_timestamp().alias("committed_at"))
    return run, new, positions


def resumed_counts(spark: SparkSession, tables_dir: str, out_root: str, before: int | None = None) -> DataFrame:
    """Word counts after all runs of :func:`word_count_resumed_job`, or after those before run ``before``."""
    log = read_output(spark, f"{out_root.rstrip('/')}/{COUNTS_OUT}", "word string, count bigint, batch_id bigint")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    restored = compact_changelog(spark, tables_dir).withColumn("batch_id", F.lit(-1).cast("bigint"))
    last = restored.unionByName(log).groupBy("word").agg(latest_struct(("batch_id",), ("count",)).alias("_w"))
    return last.select("word", F.col("_w.count").alias("count"))


def word_count_resumed_job(spark: SparkSession, tables_dir: str, out_root: str, until: DataFrame | None = None) -> DataFrame:
    """Count the records since the last run, publish the words they changed, and commit the new positions.

    ``out_root`` is this job's own folder.  A rerun goes on from what it finds there.
    ``until`` may end this run earlier than the topic does (see :func:`next_run`).
    """
    base = out_root.rstrip("/")
    run, new, positions = next_run(spark, tables_dir, base, WORDCOUNT_APP, until)
    added = (word_occurrences(new, lower=True, keep=())
             .groupBy("word").agg(F.count(F.lit(1)).alias("_n")))
    updates = added.join(resumed_counts(spark, tables_dir, base, run), "word", "left").select(
        "word", (F.coalesce("count", F.lit(0)) + F.col("_n")).cast("bigint").alias("count"))
    write_changelog(updates, f"{base}/{COUNTS_OUT}", run)
    write_snapshot(positions, f"{base}/positions", run)
    return positions


def restored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table as an earlier job left it."""
    return read_table(spark, tables_dir, "store_snapshot").select(
        "key", "value", F.col("source_partition").alias("partition_id"),
        F.col("source_offset").alias("log_offset"))


def upper_writes_of(records: DataFrame) -> DataFrame:
    """The records that write to a keyed table, with upper-cased values."""
    return (records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("key", F.upper("value").alias("value"), "partition_id", "log_offset"))


def resume_uppercase_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the table snapshot, then apply the records after the table job's commits.

    Snapshot entries always come before new records; untouched snapshot keys
    keep their stored value and source position.
    """
    new = upper_writes_of(new_text_records(spark, tables_dir, TABLE_APP))
    return upsert(restored_table(spark, tables_dir), new).select("key", "value", "partition_id", "log_offset")


def resume_uppercase_table_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Bring the table up to date and commit it with its positions; a rerun goes on from there."""
    base = out_root.rstrip("/")
    run, new, positions = next_run(spark, tables_dir, base, TABLE_APP)
    table = restored_table(spark, tables_dir)
    if run:
        table = read_snapshot(spark, f"{base}/table", table.schema, run - 1)
    table = upsert(table, upper_writes_of(new)).select("key", "value", "partition_id", "log_offset")
    write_snapshot(table, f"{base}/table", run)
    write_snapshot(positions, f"{base}/positions", run)


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` keys per input topic by distinct records, with their share of the topic.

    A skew report: the keys a keyed job would concentrate in one task.  Null
    keys are counted as a key of their own (``key`` null).
    """
    recs = all_records(spark, tables_dir).dropDuplicates(["topic", "partition_id", "log_offset"])
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    # Totals from the per-key counts, so the records are read and shuffled once.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = top_k(per_key, ["topic"], [F.col("records").desc(), F.col("key").asc_nulls_first()], k)
    return (ranked.join(totals, "topic")
            .select("topic", "rank", "key", "records",
                    F.round(F.col("records") / F.col("_total"), 6).alias("share")))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records produced earlier than a record before them in their topic partition.

    Per topic partition in offset order, a record is late when its
    ``created_at`` is below the latest ``created_at`` of the records before
    it; ``late_by_seconds`` is the gap.  Covers both input topics.
    """
    cols = ["topic", "partition_id", "log_offset", "created_at"]
    rows = (read_table(spark, tables_dir, "text_records").select(*cols)
            .unionByName(read_table(spark, tables_dir, "int_records").select(*cols)))
    recs = rows.withColumn("_part", F.struct("topic", "partition_id"))
    # Copies share partition and offset; they are dropped inside the operator's shuffle.
    seen = running_max_before(recs, "_part", ("log_offset",), "created_at", "_seen",
                              cuts_from=rows.select("log_offset"), drop_copies=True)
    gap = (F.unix_micros("_seen") - F.unix_micros("created_at")) / F.lit(1e6)
    return (seen.where(F.col("created_at") < F.col("_seen"))
            .select("topic", "partition_id", "log_offset", "created_at",
                    F.col("_seen").alias("seen_created_at"), gap.alias("late_by_seconds")))


def records_with_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both input topics, copies included, and whether time-based retention still keeps them, as ``kept``.

    For a topic whose catalog policy is ``delete`` with ``retention_hours``
    set, a record is kept when its ``created_at`` is at most that many hours
    before the topic's newest record.  Topics without such a policy (compact,
    unlimited retention, or not in the catalog) keep every record.
    The limits, one row per topic, are broadcast, so no topic's records are gathered in one task.
    """
    cols = ["topic", "partition_id", "log_offset", "created_at"]
    recs = (read_table(spark, tables_dir, "text_records").select(*cols)
            .unionByName(read_table(spark, tables_dir, "int_records").select(*cols)))
    newest = recs.groupBy("topic").agg(F.max("created_at").alias("_newest"))
    policy = (read_table(spark, tables_dir, "topic_catalog")
              .where((F.lower(F.trim("cleanup_policy")) == "delete") & F.col("retention_hours").isNotNull())
              .select("topic", "retention_hours"))
    limits = newest.join(policy, "topic").select(
        "topic", (F.unix_micros("_newest") - F.col("retention_hours").cast("bigint") * 3_600_000_000)
        .alias("_oldest_kept"))
    kept = F.col("_oldest_kept").isNull() | (F.unix_micros("created_at") >= F.col("_oldest_kept"))
    return recs.join(F.broadcast(limits), "topic", "left").select(*cols, kept.alias("kept"))


def retained_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the input topics that time-based retention still keeps."""
    return distinct_records(records_with_retention(spark, tables_dir).where("kept").drop("kept"))


def lost_before_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and partition, the unread records that retention has deleted, those that remain, and where the job resumes."""
    return lost_before_read_op(records_with_retention(spark, tables_dir), commits(spark, tables_dir))


def changelog_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the text topic, the first offset whose words the changelog of a restarted count does not have yet."""
    return (read_table(spark, tables_dir, "changelog_positions").groupBy(F.col("partition_id").cast("int").alias("partition_id"))
            .agg(F.max("next_offset").alias("next_offset")))


def changelog_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of the uncommitted records: its occurrences, those that the changelog covers, and the difference."""
    new = new_text_records(spark, tables_dir, WORDCOUNT_APP).join(changelog_ends(spark, tables_dir), "partition_id", "left")
    covered = new.withColumn("covered", F.coalesce(F.col("log_offset") < F.col("next_offset"), F.lit(False)))
    counts = word_occurrences(covered, lower=True, keep=("covered",)).groupBy("word").agg(
        F.count(F.lit(1)).alias("uncommitted"), F.count(F.when(F.col("covered"), 1)).alias("published"))
    return counts.select("*", (F.col("uncommitted") - F.col("published")).alias("lag"))


def word_count_restart_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates of a word count that is restarted twice.

    The first restart reads up to where the changelog positions end and commits what it has counted; the second goes on from its changelog and positions.
    """
    root = scratch_dir(spark, "restart-chain")
    word_count_resumed_job(spark, tables_dir, root, changelog_ends(spark, tables_dir))
    word_count_resumed_job(spark, tables_dir, root)
    log = read_output(spark, f"{root}/{COUNTS_OUT}", "word string, count bigint, batch_id bigint")
    return log.select((F.col("batch_id") + 1).cast("int").alias("restart"), "word", "count")


# Reference SQL (DuckDB over the tables as views) for the jobs above.

_ALL_RECORDS = """(SELECT DISTINCT topic, partition_id, log_offset, key, value FROM text_records
UNION SELECT DISTINCT topic, partition_id, log_offset, CAST(key AS VARCHAR), value FROM int_records)"""

COMMITTED_POSITIONS_SQL = _q.restart_positions()
UNREAD_RECORDS_SQL = f"""
SELECT topic, partition_id, log_offset, key, value
FROM {_q.records_after('wordcount-app', _ALL_RECORDS)}
WHERE topic IN (SELECT topic FROM committed_offsets WHERE app_id = 'wordcount-app')
"""
CONSUMER_LAG_SQL = f"""
WITH ids AS (SELECT DISTINCT topic, partition_id, log_offset FROM {_ALL_RECORDS}),
parts AS (SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS end_offset
          FROM ids GROUP BY topic, partition_id),
grid AS (SELECT a.app_id, p.topic, p.partition_id, p.end_offset,
                coalesce(c.restart_offset, p.first_offset) AS restart_offset
         FROM (SELECT DISTINCT app_id, topic FROM committed_offsets) a
         JOIN parts p ON a.topic = p.topic
         LEFT JOIN ({_q.restart_positions()}) c
           ON c.app_id = a.app_id AND c.topic = p.topic AND c.partition_id = p.partition_id)
SELECT g.app_id, g.topic, g.partition_id, g.end_offset, g.restart_offset,
       (SELECT count(*) FROM ids i WHERE i.topic = g.topic AND i.partition_id = g.partition_id
          AND i.log_offset >= g.restart_offset) AS unread
FROM grid g
"""
COMPACT_CHANGELOG_SQL = f"""
SELECT word, count FROM ({_q.latest_rows('count_changelog', 'word')}) WHERE count IS NOT NULL
"""
WORD_COUNT_RESUMED_SQL = f"""
WITH restored AS ({COMPACT_CHANGELOG_SQL}),
new_words AS (SELECT word, count(*) AS n FROM ({_q.tokens(
    _q.records_after('wordcount-app', "(SELECT DISTINCT * FROM text_records)"),
    _q.lower_full('value'))}) GROUP BY word)
SELECT coalesce(r.word, n.word) AS word, CAST(coalesce(r.count, 0) + coalesce(n.n, 0) AS BIGINT) AS count
FROM restored r FULL OUTER JOIN new_words n ON r.word = n.word
"""
RESUME_UPPERCASE_TABLE_SQL = f"""
WITH new AS (SELECT key, {_q.upper_full('value')} AS value, partition_id, log_offset, 1 AS gen
             FROM {_q.records_after('table-app', _q.WRITES)}),
snap AS (SELECT key, value, source_partition AS partition_id, source_offset AS log_offset, 0 AS gen
         FROM store_snapshot)
SELECT key, value, partition_id, log_offset
FROM ({_q.latest_rows("(SELECT * FROM new UNION ALL SELECT * FROM snap)", 'key',
                      'gen DESC, log_offset DESC, partition_id DESC')})
"""
HOT_KEYS_SQL = f"""
WITH recs AS ({_ALL_RECORDS[1:-1]}),
per_key AS (SELECT topic, key, count(*) AS records FROM recs GROUP BY topic, key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC NULLS FIRST) AS rank
           FROM per_key)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.records,
       round(r.records / t.total, 6) AS share
FROM ranked r JOIN (SELECT topic, count(*) AS total FROM recs GROUP BY topic) t ON r.topic = t.topic
WHERE r.rank <= 10
"""
LATE_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, partition_id, log_offset, created_at FROM text_records
              UNION SELECT DISTINCT topic, partition_id, log_offset, created_at FROM int_records),
seen AS (SELECT *, max(created_at) OVER (PARTITION BY topic, partition_id ORDER BY log_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_created_at
         FROM recs)
SELECT topic, partition_id, log_offset, created_at, seen_created_at,
       (epoch_us(seen_created_at) - epoch_us(created_at)) / 1e6 AS late_by_seconds
FROM seen WHERE created_at < seen_created_at
"""
RETAINED_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, partition_id, log_offset, created_at FROM text_records
              UNION SELECT DISTINCT topic, partition_id, log_offset, created_at FROM int_records),
limits AS (SELECT r.topic, max(epoch_us(r.created_at)) - CAST(c.retention_hours AS BIGINT) * 3600000000 AS oldest
           FROM recs r JOIN topic_catalog c ON r.topic = c.topic
           WHERE lower(trim(c.cleanup_policy)) = 'delete' AND c.retention_hours IS NOT NULL
           GROUP BY r.topic, c.retention_hours)
SELECT r.topic, r.partition_id, r.log_offset, r.created_at
FROM recs r LEFT JOIN limits l ON r.topic = l.topic
WHERE l.oldest IS NULL OR epoch_us(r.created_at) >= l.oldest
"""
_RETENTION = f"""(
WITH kept AS ({RETAINED_RECORDS_SQL})
SELECT i.topic, i.partition_id, i.log_offset, k.topic IS NOT NULL AS kept
FROM (SELECT DISTINCT topic, partition_id, log_offset FROM {_ALL_RECORDS}) i LEFT JOIN kept k USING (topic, partition_id, log_offset))"""
LOST_BEFORE_READ_SQL = f"""
SELECT a.app_id, r.topic, r.partition_id, count(*) FILTER (unread AND NOT kept) AS lost, count(*) FILTER (unread AND kept) AS remaining,
       min(log_offset) FILTER (unread AND kept) AS resume_offset
FROM (SELECT a.app_id, r.*, r.log_offset >= coalesce(c.restart_offset, r.log_offset) AS unread
      FROM (SELECT DISTINCT app_id, topic FROM committed_offsets) a JOIN {_RETENTION} r ON a.topic = r.topic
      LEFT JOIN ({_q.restart_positions()}) c ON c.app_id = a.app_id AND c.topic = r.topic AND c.partition_id = r.partition_id) r
JOIN (SELECT DISTINCT app_id FROM committed_offsets) a ON a.app_id = r.app_id
GROUP BY a.app_id, r.topic, r.partition_id
"""
_COVERED_WORDS = _q.tokens(f"""(SELECT n.*, coalesce(n.log_offset < c.next_offset, false) AS covered
  FROM {_q.records_after('wordcount-app', "(SELECT DISTINCT * FROM text_records)")} n
  LEFT JOIN (SELECT partition_id, max(next_offset) AS next_offset FROM changelog_positions GROUP BY partition_id) c ON c.partition_id = n.partition_id)""",
                           _q.lower_full("value"), "covered")
CHANGELOG_LAG_SQL = f"""
SELECT word, count(*) AS uncommitted, count(*) FILTER (covered) AS published, count(*) FILTER (NOT covered) AS lag FROM ({_COVERED_WORDS}) GROUP BY word
"""
WORD_COUNT_RESTART_CHAIN_SQL = f"""
WITH restored AS ({COMPACT_CHANGELOG_SQL}),
lags AS (SELECT l.*, coalesce(r.count, 0) AS base FROM ({CHANGELOG_LAG_SQL}) l LEFT JOIN restored r ON r.word = l.word)
SELECT 1 AS restart, word, CAST(base + published AS BIGINT) AS count FROM lags WHERE published > 0
UNION ALL
SELECT 2, word, CAST(base + uncommitted AS BIGINT) FROM lags WHERE lag > 0
"""

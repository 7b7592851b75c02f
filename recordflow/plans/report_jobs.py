"""Reports over the text topic: trending words, hourly metrics, and raw records joined with the table of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import top_k
from recordflow.operators.ordered import running_max_before
from recordflow.operators.words import word_occurrences
from recordflow.plans import duckdb_sql as _q
from recordflow.plans.codec_jobs import raw_topic
from recordflow.plans.table_jobs import writes
from recordflow.sources.codecs import decode_text
from recordflow.sources.schemas import RAW_TEXT
from recordflow.sources.tables import distinct_records, distinct_stored_records, read_table


def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` words whose share of the day's words rose most over the day before.

    Shares are compared as whole numbers: on one day all rises have the same denominator, the product of both days' totals.
    """
    records = distinct_stored_records(read_table(spark, tables_dir, "text_records")).withColumn("day", F.to_date("created_at"))
    counts = word_occurrences(records, keep=("day",)).groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    # Every count also stands for the day after, so one grouping brings both days together.
    shifted = counts.select("day", "word", "count", F.lit(0).cast("bigint").alias("previous_count")).union(
        counts.select(F.date_add("day", 1), "word", F.lit(0).cast("bigint"), "count"))
    both = shifted.groupBy("day", "word").agg(F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count"))
    totals = both.groupBy("day").agg(F.sum("count").alias("_all"), F.greatest(F.sum("previous_count"), F.lit(1)).alias("_before"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    words = both.where("count > 0").join(totals, "day").withColumn(
        "_rise", whole("count") * whole("_before") - whole("previous_count") * whole("_all"))
    rise = F.col("count") / F.col("_all") - F.col("previous_count") / F.col("_before")
    return top_k(words, ["day"], [F.col("_rise").desc(), F.col("word")], k).select("day", "rank", "word", "count", "previous_count", rise.alias("rise"))


def hourly_summaries(records: DataFrame) -> DataFrame:
    """One row per UTC hour: the number of records and mergeable sketches of their keys and value lengths.

    The key sketch has 2^14 registers (standard error 0.8%); the length sketch errs by less than 0.5% in rank.
    """
    return records.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("key", 14).alias("keys"),
        F.kll_sketch_agg_bigint(F.length("value").cast("bigint"), 800).alias("lengths"), F.count("value").alias("values"))


def metrics_of_spans(summaries: DataFrame, spans: tuple[int, ...] = (1, 24)) -> DataFrame:
    """Per hour and span, the metrics of the ``span`` hours that end with that hour, from the hours' summaries alone."""
    hours = summaries.select("hour")
    back = F.explode(F.flatten(F.array(*[F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda h: F.struct(F.lit(span).alias("span"), h.alias("h"))) for span in spans])))
    covered = (summaries.select("*", back.alias("at")).withColumn("span", F.col("at.span"))
               .withColumn("hour", F.timestamp_seconds(F.unix_timestamp("hour") + 3600 * F.col("at.h"))))
    merged = covered.join(hours, "hour", "left_semi").groupBy("hour", "span").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"), F.sum("values").alias("values"))
    return merged.select("hour", "span", "records", "keys", *[
        F.when(F.col("values") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))).alias(f"length_p{round(100 * q)}") for q in (0.5, 0.95, 0.99)])


def hourly_topic_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct keys and value lengths of the text topic per hour and per 24 hours up to it."""
    return metrics_of_spans(hourly_summaries(distinct_records(read_table(spark, tables_dir, "text_records"))))


def hourly_topic_metrics_job(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Store the summaries, one per hour, and the report made from what was stored."""
    base = out_root.rstrip("/")
    hourly_summaries(distinct_records(read_table(spark, tables_dir, "text_records"))).write.parquet(f"{base}/summaries")
    metrics_of_spans(spark.read.parquet(f"{base}/summaries")).write.parquet(f"{base}/metrics")


def values_at(questions: DataFrame, table_writes: DataFrame) -> DataFrame:
    """``questions`` (key, created_at, log_offset, partition_id, ...) with ``held``: what the keyed table held for their key then.

    ``table_writes`` has key, created_at, log_offset, partition_id and value.  Both are merged in the order of time, writes before
    questions of the same moment; the last write before a question is the largest so far.  ``held`` is that write, or null.
    """
    time = F.unix_micros("created_at").alias("_time")
    write = F.struct("created_at", "log_offset", "partition_id", "value")
    asked = questions.select("key", time, F.lit(1).alias("_kind"), "log_offset", "partition_id", F.struct(*questions.columns).alias("_question"))
    rows = asked.unionByName(table_writes.select("key", time, F.lit(0).alias("_kind"), "log_offset", "partition_id", write.alias("_write")), allowMissingColumns=True)
    merged = running_max_before(rows.where("key IS NOT NULL"), "key", ("_time", "_kind", "log_offset", "partition_id"), "_write", "held", drop_copies=True)
    found = merged.where("_kind = 1").select("_question.*", "held")
    return found.unionByName(questions.where("key IS NULL"), allowMissingColumns=True)


def enrich_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw text record with the upper-cased value that the keyed table held for its key when it was created."""
    records = decode_text(raw_topic(spark, tables_dir, RAW_TEXT)).drop("topic")
    held = values_at(records, writes(spark, tables_dir).select("key", "created_at", "log_offset", "partition_id", "value"))
    return held.select("partition_id", "log_offset", "created_at", "key", "value",
                       F.upper("held.value").alias("table_value"), F.col("held.created_at").alias("table_created_at"))


# Reference SQL (DuckDB over the tables as views).
TRENDING_WORDS_SQL = f"""
WITH words AS (SELECT day, word, count(*) AS n FROM ({_q.tokens(
    "(SELECT DISTINCT partition_id, log_offset, value, CAST(created_at AS DATE) AS day FROM text_records)", _q.lower_full("value"), "day")})
  GROUP BY day, word),
totals AS (SELECT day, sum(n)::HUGEINT AS total FROM words GROUP BY day),
rises AS (
  SELECT w.day, w.word, w.n, coalesce(p.n, 0) AS p, t.total AS t, coalesce(b.total, 1) AS b
  FROM words w JOIN totals t USING (day) LEFT JOIN totals b ON b.day = w.day - 1 LEFT JOIN words p ON p.day = w.day - 1 AND p.word = w.word)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n AS count, p AS previous_count, n / t - p / b AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n * b - p * t DESC, word) AS rank FROM rises) WHERE rank <= 20
"""

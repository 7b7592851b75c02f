"""Jobs that write topics: all outputs of the raw topics in one go, and a topic moved to another number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.partitioner import partition_of
from recordflow.functions.text import split_words
from recordflow.functions.wire import bytes_to_int, int_to_bytes, long_to_bytes, utf8_decode, utf8_encode
from recordflow.operators.ordered import running_count
from recordflow.operators.words import word_occurrences
from recordflow.plans.codec_jobs import raw_records
from recordflow.plans.routing_jobs import route_records
from recordflow.session import scratch_dir
from recordflow.sources.schemas import COUNTS_OUT, RAW_INTS, RAW_TEXT, TEXT_COPY, TEXT_WORDS
from recordflow.sources.tables import distinct_stored_records, read_table
from recordflow.streaming.kafka import write_kafka

OUTPUT = ("job", "topic", "partition_id", "log_offset", "pos", "key", "value")


def output(job: str, topic: str, pos: Column, key: Column, value: Column) -> Column:
    return F.struct(F.lit(job).alias("job"), F.lit(topic).alias("topic"), pos.cast("int").alias("pos"), utf8_encode(key).alias("key"), utf8_encode(value).alias("value"))


def publish_job_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output records, in wire form, of the jobs copy, upper, split, count and parity over the raw topics.

    Every record is read and decoded once and stored; one pass over the stored text makes the outputs of copy, upper and split.
    """
    raw = distinct_stored_records(raw_records(spark, tables_dir).where(F.col("topic").isin(RAW_TEXT, RAW_INTS)))
    is_int = F.col("topic") == RAW_INTS
    both = raw.select("topic", "partition_id", "log_offset", F.when(~is_int, utf8_decode("key")).alias("key"), utf8_decode("value").alias("value"),
                      F.when(is_int & (F.length("key") == 4), bytes_to_int("key")).alias("int_key"), (F.col("key").isNull() | (F.length("key") == 4)).alias("key_ok"))
    path = scratch_dir(spark, "decoded-records")
    both.write.parquet(path)
    decoded = spark.read.schema(both.schema).parquet(path)

    text = decoded.where(F.col("topic") == RAW_TEXT).select("partition_id", "log_offset", "key", "value")
    key, value, zero = F.col("key"), F.col("value"), F.lit(0)
    words = F.transform(F.coalesce(split_words("value"), F.array().cast("array<string>")), lambda word, i: output("split", TEXT_WORDS, i, key, word))
    fanned = text.select("partition_id", "log_offset", F.explode(F.concat(F.array(
        output("copy", TEXT_COPY, zero, key, value), output("upper", TEXT_COPY, zero, key, F.upper(value))), words)).alias("o"))
    counted = running_count(word_occurrences(text, keep=("partition_id", "log_offset")), "word", ("log_offset", "partition_id", "pos"), cuts_from=text)
    routed = route_records(decoded.where((F.col("topic") == RAW_INTS) & F.col("key_ok")).select(
        "partition_id", "log_offset", F.col("int_key").alias("key"), "value"))
    return (fanned.select("partition_id", "log_offset", "o.*").select(*OUTPUT)
            .union(counted.select(F.lit("count"), F.lit(COUNTS_OUT), "partition_id", "log_offset", "pos", utf8_encode("word"), long_to_bytes("count")))
            .union(routed.select(F.lit("parity"), "topic", "partition_id", "log_offset", zero, int_to_bytes("key"), utf8_encode("value"))))


def publish_job_outputs_job(spark: SparkSession, tables_dir: str, out_root: str, broker: str | None = None) -> None:
    """Write the outputs to ``<out_root>/topic=.../job=...``, or to the topics of a ``broker`` (host:port)."""
    outputs = publish_job_outputs(spark, tables_dir)
    if broker:
        write_kafka(outputs, broker)
    else:
        outputs.write.mode("append").partitionBy("topic", "job").parquet(out_root)


def repartition_topic(spark: SparkSession, tables_dir: str, partitions: int = 24) -> DataFrame:
    """The text topic in another number of partitions, each key where producers will write it from then on.

    Records without a key go to their partition modulo the new number.  New offsets run from 0 in the order of the old ones.
    """
    records = read_table(spark, tables_dir, "text_records").drop("topic")
    place = F.coalesce(partition_of(F.col("key"), partitions), F.col("partition_id") % partitions).alias("new_partition")
    numbered = running_count(records.select(place, "*"), "new_partition", ("log_offset", "partition_id"), "_n",
                             cuts_from=records.select("log_offset"), drop_copies=True)
    return numbered.select("new_partition", (F.col("_n") - 1).alias("new_offset"), "partition_id", "log_offset", "created_at", "key", "value")


def repartition_topic_job(spark: SparkSession, tables_dir: str, out_root: str, partitions: int = 24) -> None:
    """Write the topic with one folder per new partition."""
    repartition_topic(spark, tables_dir, partitions).write.partitionBy("new_partition").parquet(out_root)

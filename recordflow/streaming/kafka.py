"""Thin adapter between broker topics and the record envelope.

Spark's Kafka source delivers ``key``/``value`` as bytes with ``topic``,
``partition``, ``offset`` and ``timestamp``; these helpers rename them to the
envelope (``partition_id``, ``log_offset``, ``created_at``) so every job and
codec applies unchanged, and write enveloped records back.  ``KafkaSource``
can be passed to any streaming job in place of a folder source.  They need the
``spark-sql-kafka`` package on the classpath and a reachable broker; the rest
of the library runs on Parquet folders without either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.codecs import decode_int_keyed, decode_text
from recordflow.streaming.jobs import each_once


def read_kafka(spark: SparkSession, servers: str, topics: str, streaming: bool = True,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw records (bytes) of one or more comma-separated topics."""
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = (reader.option("kafka.bootstrap.servers", servers).option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select("topic", F.col("partition").alias("partition_id"),
                     F.col("offset").alias("log_offset"), F.col("timestamp").alias("created_at"),
                     "key", "value")


def write_kafka(df: DataFrame, servers: str, checkpoint: str | None = None,
                topic: str | None = None):
    """Write encoded records (binary key/value) to ``topic`` or each row's ``topic``."""
    out = df.select(*[c for c in ("topic", "key", "value") if c in df.columns])
    if df.isStreaming:
        w = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("checkpointLocation", checkpoint))
        if topic:
            w = w.option("topic", topic)
        return w.start()
    w = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        w = w.option("topic", topic)
    w.save()
    return None


@dataclass
class KafkaSource:
    """A broker topic as the source of a streaming job (see ``recordflow.streaming.jobs``).

    Records are decoded into the envelope the jobs expect: ``key_format``
    ``string`` or ``int`` (4-byte big-endian) and UTF-8 values with invalid
    bytes replaced.  Records whose int key has the wrong length are left out.
    """
    servers: str
    topics: str
    key_format: str = "string"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    dedupe: bool = True
    every: str | None = None

    def read(self, spark: SparkSession, dedupe: bool | None = None, aggregated: bool = False) -> DataFrame:
        raw = read_kafka(spark, self.servers, self.topics, True, self.starting_offsets,
                         self.max_offsets_per_trigger)
        if self.key_format == "int":
            df = decode_int_keyed(raw).where("key_ok").drop("key_ok")
        else:
            df = decode_text(raw)
        keep_one = self.dedupe if dedupe is None else dedupe
        return each_once(df, aggregated) if keep_one else df

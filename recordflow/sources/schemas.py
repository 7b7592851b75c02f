"""Declared schemas of the topic dumps and side tables.

Readers always pass these schemas, so nothing is inferred from the files and a
stream can start before any file exists.
"""

from pyspark.sql import types as T

TEXT_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

INT_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("key", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])

RAW_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

TOPIC_CATALOG = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("key_format", T.StringType(), False),
    T.StructField("value_format", T.StringType(), False),
    T.StructField("cleanup_policy", T.StringType(), False),
    T.StructField("retention_hours", T.IntegerType(), True),
    T.StructField("created_at", T.TimestampType(), False),
])

COMMITTED_OFFSETS = T.StructType([
    T.StructField("app_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])

STORE_SNAPSHOT = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("source_partition", T.IntegerType(), False),
    T.StructField("source_offset", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
])

COUNT_CHANGELOG = T.StructType([
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("word", T.StringType(), False),
    T.StructField("count", T.LongType(), True),
])

CHANGELOG_POSITIONS = T.StructType([
    T.StructField("partition_id", T.LongType(), False),
    T.StructField("next_offset", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
])

SCHEMAS = {
    "text_records": TEXT_RECORDS,
    "int_records": INT_RECORDS,
    "raw_records": RAW_RECORDS,
    "topic_catalog": TOPIC_CATALOG,
    "committed_offsets": COMMITTED_OFFSETS,
    "store_snapshot": STORE_SNAPSHOT,
    "count_changelog": COUNT_CHANGELOG,
    "changelog_positions": CHANGELOG_POSITIONS,
}

# Topic names used by the jobs.
TEXT_INPUT = "text.input"
INTS_INPUT = "ints.input"
TEXT_COPY = "text.copy"
TEXT_WORDS = "text.words"
COUNTS_OUT = "counts.out"
INTS_EVEN = "ints.even"
INTS_ODD = "ints.odd"
RAW_TEXT = "raw.text"
RAW_INTS = "raw.ints"

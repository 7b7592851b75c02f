"""Streams over several micro-batches end where the batch jobs end.

The sf0.01 topic tables are landed as four files by offset range, in order,
and every streaming job reads them one file per micro-batch; the final
results must equal the batch reference SQL.
"""

import pytest
from pyspark.sql import functions as F

from recordflow.plans import routing_jobs, table_jobs, text_jobs
from recordflow.sources.tables import read_table
from recordflow.streaming import jobs
from recordflow.streaming.jobs import StreamSource
from tests.compare import diff, duck

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """Folders holding each table as PARTS files, oldest offsets first."""
    out = {}
    for table in ("text_records", "int_records"):
        inbox = str(tmp_path_factory.mktemp(f"inbox-{table}"))
        df = read_table(spark, sf001, table)
        ranged = df.repartitionByRange(PARTS, "log_offset", "partition_id").withColumn(
            "_part", F.spark_partition_id()).persist()
        for i in range(PARTS):
            (ranged.where(F.col("_part") == i).drop("_part").coalesce(1)
             .write.mode("append").parquet(inbox))
        ranged.unpersist()
        out[table] = inbox
    return out


def source(landed, table="text_records"):
    return StreamSource(landed[table], table=table, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_copy_and_upper(spark, landed, con, tmp_path):
    jobs.copy_stream(spark, source(landed), str(tmp_path / "c"))
    got = spark.read.parquet(str(tmp_path / "c" / "text.copy"))
    assert diff(got, con, text_jobs.COPY_RECORDS_SQL) is None
    jobs.uppercase_stream(spark, source(landed), str(tmp_path / "u"))
    got = spark.read.parquet(str(tmp_path / "u" / "text.copy"))
    assert diff(got, con, text_jobs.UPPERCASE_VALUES_SQL) is None


def test_split_and_word_count(spark, landed, con, tmp_path):
    jobs.split_stream(spark, source(landed), str(tmp_path / "s"))
    got = spark.read.parquet(str(tmp_path / "s" / "text.words"))
    assert diff(got, con, text_jobs.SPLIT_LINES_SQL) is None
    q = jobs.word_count_stream(spark, source(landed), str(tmp_path / "w"))
    assert q.lastProgress["batchId"] >= PARTS - 1
    got = jobs.compact(spark, str(tmp_path / "w" / "counts.out"), "word", "count")
    assert diff(got, con, text_jobs.WORD_COUNT_SQL) is None
    log = spark.read.parquet(str(tmp_path / "w" / "counts.out"))
    assert log.select("batch_id").distinct().count() == PARTS


def test_running_count(spark, landed, con, tmp_path):
    jobs.running_count_stream(spark, source(landed), str(tmp_path / "r"))
    got = spark.read.parquet(str(tmp_path / "r" / "counts.out")).select(
        "partition_id", "log_offset", "pos", "word", "count")
    assert diff(got, con, text_jobs.RUNNING_COUNT_SQL) is None


def test_latest_table_and_process(spark, landed, con, tmp_path):
    jobs.latest_uppercase_stream(spark, source(landed), str(tmp_path / "l"))
    got = jobs.compact(spark, str(tmp_path / "l" / "changelog"), "key", "value")
    assert diff(got, con, table_jobs.LATEST_UPPERCASE_SQL) is None
    assert diff(jobs.read_latest_state(spark, str(tmp_path / "l")), con,
                table_jobs.LATEST_UPPERCASE_SQL) is None
    jobs.uppercase_table_stream(spark, source(landed), str(tmp_path / "t"))
    assert diff(jobs.read_table_state(spark, str(tmp_path / "t")), con,
                table_jobs.UPPERCASE_TABLE_SQL) is None
    jobs.process_by_key_stream(spark, source(landed), str(tmp_path / "p"))
    got = spark.read.parquet(str(tmp_path / "p" / "out")).select(
        "key", "partition_id", "log_offset", "value", "replaced")
    assert diff(got, con, table_jobs.PROCESS_BY_KEY_SQL) is None


def test_route(spark, landed, con, tmp_path):
    watch = jobs.BatchMetrics()
    spark.streams.addListener(watch)
    q = jobs.route_parity_stream(spark, source(landed, "int_records"), str(tmp_path / "x"))
    got = spark.read.parquet(str(tmp_path / "x" / "topics")).select(
        "topic", "partition_id", "log_offset", "key", "value")
    assert diff(got, con, routing_jobs.ROUTE_BY_PARITY_SQL) is None
    metrics = watch.of(q, "parity")
    spark.streams.removeListener(watch)
    seen = sum(m["seen"] for m in metrics)
    assert len(metrics) == PARTS and seen == con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM int_records)").fetchone()[0]

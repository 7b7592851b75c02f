"""All job outputs at once equal the single jobs; keys move to the partitions where producers send them."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.functions.partitioner import murmur2, partition_of
from recordflow.functions.wire import int_to_bytes, utf8_encode
from recordflow.plans import codec_jobs, output_jobs


@pytest.fixture(scope="module")
def outputs(spark, data_root):
    return output_jobs.publish_job_outputs(spark, f"{data_root}/odd").persist()


def same(a, b):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    return rows(a) == rows(b)


def test_outputs_equal_the_single_jobs(spark, data_root, outputs):
    tables = f"{data_root}/odd"
    place = ["partition_id", "log_offset"]
    copied = codec_jobs.copy_raw_text(spark, tables)
    assert same(outputs.where("job = 'copy'").select(*place, "key", "value"), copied.select(*place, "key", "value"))
    upper = copied.select(*place, "key", utf8_encode(F.upper(F.col("value").cast("string"))))
    assert same(outputs.where("job = 'upper'").select(*place, "key", "value"), upper)
    words = outputs.where("job = 'split'").select(*place, F.col("key").cast("string"), "pos", F.col("value").cast("string"))
    assert same(words, codec_jobs.split_lines_raw(spark, tables))
    routed = codec_jobs.route_raw_by_parity(spark, tables).select("topic", *place, int_to_bytes("key").alias("key"), utf8_encode("value").alias("value"))
    assert same(outputs.where("job = 'parity'").select(routed.columns), routed)


def test_counts_run_without_gaps_to_the_total(spark, data_root, outputs):
    counts = defaultdict(list)
    for r in outputs.where("job = 'count'").orderBy("log_offset", "partition_id", "pos").collect():
        counts[bytes(r.key).decode()].append(int.from_bytes(r.value, "big"))
    assert all(c == list(range(1, len(c) + 1)) for c in counts.values())
    assert {w: c[-1] for w, c in counts.items()} == {r.word: r["count"] for r in codec_jobs.word_count_raw(spark, f"{data_root}/odd").collect()}


def test_jobs_share_a_topic_folder(spark, data_root, tmp_path):
    output_jobs.publish_job_outputs_job(spark, f"{data_root}/odd", str(tmp_path / "out"))
    shared = spark.read.parquet(str(tmp_path / "out")).where("topic = 'text.copy'").groupBy("job").count().collect()
    assert {r.job for r in shared} == {"copy", "upper"} and len({r["count"] for r in shared}) == 1


def test_hash_and_partition_of_keys(spark):
    assert murmur2(np.frombuffer(b"acct-00000007", np.uint8).reshape(1, -1))[0] & 0x7FFFFFFF == 2075874069
    keys = spark.createDataFrame([("acct-00000007",), ("",), (None,)], "key string")
    assert [r[0] for r in keys.select(partition_of(F.col("key"), 24)).collect()] == [21, 9, None]


def test_repartitioned_topic_keeps_order(spark, data_root):
    rows = output_jobs.repartition_topic(spark, f"{data_root}/odd", 5).collect()
    partitions, keys = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r.log_offset, r.partition_id)):
        partitions[r.new_partition].append(r.new_offset)
        keys[r.key].add(r.new_partition)
        assert r.key is not None or r.new_partition == r.partition_id % 5
    assert all(offsets == list(range(len(offsets))) for offsets in partitions.values())
    assert all(len(places) == 1 for key, places in keys.items() if key is not None)

"""Streaming jobs: micro-batches, restarts, retried batches and copies."""

import datetime as dt

from pyspark.sql import functions as F

from recordflow.sources.schemas import TEXT_RECORDS
from recordflow.streaming import jobs
from recordflow.streaming.jobs import StreamSource

T0 = dt.datetime(2026, 11, 1)


def land(spark, inbox, rows):
    """Append one new file of text records to the folder a stream reads."""
    spark.createDataFrame(rows, TEXT_RECORDS).coalesce(1).write.mode("append").parquet(inbox)


def rec(offset, key, value, partition=0):
    return ("text.input", partition, offset, T0, key, value)


BATCH0 = [rec(0, "a", "x y x"), rec(1, "b", "y"), rec(2, "a", "x")]
BATCH1 = [rec(3, "b", "z x")]
BATCH2 = [rec(4, "a", "x")]


def test_word_count_changelog_and_restart(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, BATCH0)
    land(spark, inbox, BATCH1)
    jobs.word_count_stream(spark, src, root)
    log = spark.read.parquet(f"{root}/counts.out")
    per_batch = {(r.batch_id, r.word): r["count"] for r in log.collect()}
    assert per_batch == {(0, "x"): 3, (0, "y"): 2, (1, "x"): 4, (1, "z"): 1}
    assert {r.word: r["count"] for r in jobs.read_count_state(spark, root, 0).collect()} == {"x": 3, "y": 2}
    land(spark, inbox, BATCH2 + [BATCH0[0]])  # a new record and a late copy of an old one
    jobs.word_count_stream(spark, src, root)
    final = {r.word: r["count"] for r in jobs.compact(spark, f"{root}/counts.out", "word", "count").collect()}
    assert final == {"x": 5, "y": 2, "z": 1}


def test_running_count_across_batches_and_restart(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, BATCH0)
    land(spark, inbox, BATCH1)
    jobs.running_count_stream(spark, src, root)
    land(spark, inbox, BATCH2)
    jobs.running_count_stream(spark, src, root)
    out = spark.read.parquet(f"{root}/counts.out").orderBy("log_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in out] == [
        ("x", 1), ("y", 1), ("x", 2), ("y", 2), ("x", 3), ("z", 1), ("x", 4), ("x", 5)]


def test_copy_stream_exactly_once(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, BATCH0 + [BATCH0[1]])
    jobs.copy_stream(spark, src, root)
    land(spark, inbox, BATCH1 + [BATCH0[2]])
    jobs.copy_stream(spark, src, root)
    out = spark.read.parquet(f"{root}/text.copy")
    assert sorted(r.log_offset for r in out.collect()) == [0, 1, 2, 3]


def test_table_versions_per_batch(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, [rec(5, "a", "late"), rec(1, "b", "two")])
    land(spark, inbox, [rec(2, "a", "early"), rec(3, None, "x"), rec(6, "b", "Four")])
    jobs.uppercase_table_stream(spark, src, root)
    first = {r.key: r.value for r in jobs.read_table_state(spark, root, 0).collect()}
    last = {r.key: (r.value, r.log_offset) for r in jobs.read_table_state(spark, root).collect()}
    assert first == {"a": "LATE", "b": "TWO"}
    assert last == {"a": ("LATE", 5), "b": ("FOUR", 6)}


def test_latest_and_process_by_key_streams(spark, tmp_path):
    inbox = str(tmp_path / "in")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, [rec(0, "a", "one"), rec(1, "b", "two")])
    land(spark, inbox, [rec(2, "a", "three"), rec(4, "a", "three"), rec(5, "b", "Four")])
    latest_root, proc_root = str(tmp_path / "latest"), str(tmp_path / "proc")
    jobs.latest_uppercase_stream(spark, src, latest_root)
    got = {r.key: r.value for r in jobs.compact(spark, f"{latest_root}/changelog", "key", "value").collect()}
    assert got == {"a": "THREE", "b": "FOUR"}
    held = {r.key: r.value for r in jobs.read_latest_state(spark, latest_root).collect()}
    assert held == got
    assert {r.key: r.value for r in jobs.read_latest_state(spark, latest_root, 0).collect()} == \
        {"a": "ONE", "b": "TWO"}
    lines = spark.read.text(f"{latest_root}/lines").collect()
    assert sorted(r.value for r in lines if r.batch_id == 1) == ["a: THREE", "b: FOUR"]
    jobs.process_by_key_stream(spark, src, proc_root)
    out = {r.log_offset: r.replaced for r in spark.read.parquet(f"{proc_root}/out").collect()}
    assert out == {0: None, 1: None, 2: "ONE", 4: "THREE", 5: "TWO"}


def test_route_stream_metrics(spark, tmp_path):
    from recordflow.sources.schemas import INT_RECORDS
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    rows = [("ints.input", 0, i, T0, k, "MiXed") for i, k in enumerate([0, 1, -1, None, -3])]
    spark.createDataFrame(rows, INT_RECORDS).coalesce(1).write.parquet(inbox)
    watch = jobs.BatchMetrics()
    spark.streams.addListener(watch)
    q = jobs.route_parity_stream(spark, StreamSource(inbox, table="int_records"), root)
    m = watch.of(q, "parity")
    spark.streams.removeListener(watch)
    assert m and m[-1]["seen"] == 5 and m[-1]["dropped"] == 2
    out = spark.read.parquet(f"{root}/topics")
    assert out.where(F.col("topic") == "ints.even").count() == 2


def test_materialize_a_user_aggregate_resumes(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, [rec(0, "a", "x"), rec(1, "b", "y"), rec(2, "a", "z")])
    per_key = src.read(spark).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    jobs.materialize(per_key, "records_per_key", root)
    land(spark, inbox, [rec(3, "a", "w")])
    jobs.materialize(src.read(spark).groupBy("key").agg(F.count(F.lit(1)).alias("records")),
                     "records_per_key", root)
    got = {r.key: r.records for r in jobs.compact(spark, f"{root}/changelog", "key", "records").collect()}
    assert got == {"a": 3, "b": 1}


def test_continuous_mode_keeps_reading_new_files(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "job")
    land(spark, inbox, BATCH0)
    q = jobs.copy_stream(spark, StreamSource(inbox, every="1 second"), root)
    try:
        q.processAllAvailable()
        land(spark, inbox, BATCH1 + [BATCH0[0]])
        q.processAllAvailable()
    finally:
        q.stop()
    out = spark.read.parquet(f"{root}/text.copy")
    assert sorted(r.log_offset for r in out.collect()) == [0, 1, 2, 3]


def _retry_last_batch(root):
    """Forget that the last micro-batch was committed, so a restart runs it again."""
    import os
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_retried_batches_rewrite_the_same_outputs(spark, tmp_path):
    inbox = str(tmp_path / "in")
    src = StreamSource(inbox, max_files_per_trigger=1)
    land(spark, inbox, BATCH0)
    land(spark, inbox, BATCH1 + BATCH2)
    runs = {
        "rc": (jobs.running_count_stream, lambda r: spark.read.parquet(f"{r}/counts.out")),
        "wc": (jobs.word_count_stream, lambda r: spark.read.parquet(f"{r}/counts.out")),
        "proc": (jobs.process_by_key_stream, lambda r: spark.read.parquet(f"{r}/out")),
        "table": (jobs.uppercase_table_stream, lambda r: jobs.read_table_state(spark, r)),
        "latest": (jobs.latest_uppercase_stream, lambda r: spark.read.parquet(f"{r}/changelog")),
    }
    for name, (job, output) in runs.items():
        root = str(tmp_path / name)
        job(spark, src, root)
        first = sorted(output(root).collect())
        assert _retry_last_batch(root) == 1
        job(spark, src, root)
        assert sorted(output(root).collect()) == first, name


def test_a_batch_without_keys_changes_nothing(spark, tmp_path):
    inbox = str(tmp_path / "in")
    land(spark, inbox, [rec(0, None, "x"), rec(1, None, None)])
    land(spark, inbox, [rec(2, "a", "one")])
    src = StreamSource(inbox, max_files_per_trigger=1)
    latest, table, steps = (str(tmp_path / n) for n in ("latest", "table", "steps"))
    jobs.latest_uppercase_stream(spark, src, latest)
    assert [tuple(r) for r in jobs.compact(spark, f"{latest}/changelog", "key", "value").collect()] == [("a", "ONE")]
    jobs.uppercase_table_stream(spark, src, table)
    assert [r.value for r in jobs.read_table_state(spark, table).collect()] == ["ONE"]
    jobs.process_by_key_stream(spark, src, steps)
    assert [(r.value, r.replaced) for r in spark.read.parquet(f"{steps}/out").collect()] == [("ONE", None)]


def test_streams_over_an_empty_topic_return_no_rows(spark, tmp_path):
    from recordflow.sources.schemas import INT_RECORDS
    from recordflow.streaming import queries
    spark.createDataFrame([], TEXT_RECORDS).write.parquet(str(tmp_path / "text_records.parquet"))
    spark.createDataFrame([], INT_RECORDS).write.parquet(str(tmp_path / "int_records.parquet"))
    for name in [n for n in dir(queries) if n.endswith("_stream")]:
        assert getattr(queries, name)(spark, str(tmp_path)).collect() == [], name

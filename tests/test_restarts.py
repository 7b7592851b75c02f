"""Batch jobs that are run again as their topic grows."""

import datetime as dt
from collections import Counter

import pytest

from recordflow.plans import offset_jobs, table_jobs
from recordflow.sources.schemas import SCHEMAS
from recordflow.sources.sinks import read_snapshot

T0 = dt.datetime(2026, 11, 1)
# Made-up records, landed in three parts; one is landed twice.
PARTS = [[(0, "a", "x y"), (1, "b", "x")], [(1, "b", "x"), (2, "a", "y z"), (3, None, "x")], [(4, "b", "new")]]


def add(spark, tables, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{tables}/{name}.parquet")


@pytest.mark.parametrize("committed", [None, 1])
def test_reruns_continue_where_the_last_run_ended(spark, tmp_path, committed):
    tables, counts, table, steps = (str(tmp_path / n) for n in ("tables", "counts", "table", "steps"))
    apps = (offset_jobs.WORDCOUNT_APP, offset_jobs.TABLE_APP)
    add(spark, tables, "committed_offsets",
        [] if committed is None else [(app, "text.input", 0, committed, T0) for app in apps])
    add(spark, tables, "count_changelog", [(0, 0, T0, "x", 5)])
    add(spark, tables, "store_snapshot", [("a", "OLD", 0, 900, T0), ("c", "KEPT", 0, 901, T0)])
    for part in PARTS:
        add(spark, tables, "text_records", [("text.input", 0, o, T0, k, v) for o, k, v in part])
        offset_jobs.word_count_resumed_job(spark, tables, counts)
        offset_jobs.resume_uppercase_table_job(spark, tables, table)
        table_jobs.process_by_key_job(spark, tables, steps)
    read = {o: v for part in PARTS for o, _, v in part if o >= (committed or 0)}
    want = Counter(w for v in read.values() for w in v.split()) + Counter(x=5)
    assert {r.word: r["count"] for r in offset_jobs.resumed_counts(spark, tables, counts).collect()} == want
    last = spark.read.parquet(f"{counts}/counts.out/batch_id=2").collect()
    assert [(r.word, r["count"]) for r in last] == [("new", 1)]
    held = read_snapshot(spark, f"{table}/table", "key string, value string").collect()
    assert {r.key: r.value for r in held} == {"a": "Y Z", "b": "NEW", "c": "KEPT"}
    out = spark.read.parquet(f"{steps}/out").collect()
    assert sorted((r.log_offset, r.replaced) for r in out) == [(0, None), (1, None), (2, "X Y"), (4, "X")]

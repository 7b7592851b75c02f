"""User steps and folds per key: the same on tables and on streams, also for a key that holds most records.  Values are made up."""

import datetime as dt
import zlib
from collections import defaultdict
from random import Random

from recordflow.operators.folds import Fold, fold_by_key
from recordflow.operators.steps import run_step
from recordflow.plans import step_jobs
from recordflow.streaming import holds
from recordflow.streaming.jobs import StreamSource
from recordflow.streaming.steps import read_steps, step_stream
from tests.tables import T0, write_table
from tests.test_streaming import land


def records(n=600, seed=1):
    draw, clock = Random(seed), T0
    rows = []
    for i in range(n):
        clock += dt.timedelta(seconds=draw.choice([0, 5, 50, 150]))
        late = dt.timedelta(seconds=draw.choice([0, 0, 0, 400]))
        rows.append(("text.input", i % 2, 3 * i, clock - late, draw.choice(["hot"] * 6 + ["a", "b", "", None]), draw.choice(["x", "Y", "é", None])))
    return rows


def passed_records(rows, seconds=120):
    held, out = {}, []
    for row in sorted(set(rows), key=lambda r: (r[1], r[2])):
        _, partition, _, at, key, value = row
        last = held.get((partition, key))
        if key is None or last is None or value != last[0] or abs((at - last[1]).total_seconds()) > seconds:
            held[partition, key] = (value, at)
            out.append(row[1:])
    return out


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: r[:2])


def test_retries_on_a_table_and_on_a_restarted_stream(spark, tmp_path):
    rows, inbox, root = records(), str(tmp_path / "in"), str(tmp_path / "job")
    expected = passed_records(rows)
    assert 0 < len(expected) < len(rows)
    write_table(spark, str(tmp_path), "text_records", rows + rows[:50])
    once = step_jobs.drop_producer_retries(spark, str(tmp_path))
    assert order(once.collect()) == expected
    again = run_step(once, step_jobs.retry_filter(), step_jobs.RECORD, step_jobs.PASSED, step_jobs.PARTITION_KEY)
    assert order(again.collect()) == expected
    for part in (rows[:200], rows[150:400], rows[400:]):
        land(spark, inbox, part)
        step_stream(spark, StreamSource(inbox), root, step_jobs.retry_filter(), step_jobs.RECORD, step_jobs.PASSED, step_jobs.PARTITION_KEY)
    assert order(read_steps(spark, root, step_jobs.RECORD).collect()) == expected


def test_folds_equal_a_loop(spark, tmp_path):
    rows = records(seed=2)
    loop = defaultdict(lambda: (0, 0))
    for _, partition, _, _, key, value in rows:
        n, c = loop[partition, key]
        loop[partition, key] = n + 1, (1000003 * c + (0 if value is None else 1 + zlib.crc32(value.encode()))) % 2147483647
    write_table(spark, str(tmp_path), "text_records", rows[::-1] + rows[:50])
    found = step_jobs.key_checksums(spark, str(tmp_path)).collect()
    assert {(r.partition_id, r.key): (r.records, r.checksum) for r in found} == dict(loop) and len(found) == len(loop)
    ab = spark.createDataFrame([(0, 1, "k", "a"), (0, 5, "k", "b")], "partition_id int, log_offset bigint, key string, value string")
    assert fold_by_key(ab, step_jobs.CHECKSUM, ["partition_id", "key"]).first()["checksum"] == 1593508295


def test_a_fold_of_ones_own(spark):
    rows = [(o, "k" if o % 4 else "other", str(o % 10)) for o in range(300)]
    joined = Fold("line string", lambda line, record: ((line[0] if line else "") + record.value,), lambda a, b: (a[0] + b[0],))
    found = fold_by_key(spark.createDataFrame(rows, "log_offset bigint, key string, value string").repartition(5), joined, ["key"], slices=7)
    assert {r.key: r.line for r in found.collect()} == {k: "".join(v for _, key, v in rows if key == k) for k in ("k", "other")}


def test_held_updates_do_not_depend_on_restarts(spark, tmp_path):
    rows, clock, opened, expected = records(seed=3), {}, {}, []
    for _, partition, offset, at, key, value in sorted(rows, key=lambda r: (r[1], r[2])):
        clock[partition] = max(at, clock.get(partition, at))
        if key is None or value is None:
            continue
        held = opened.get((partition, key))
        if held is None or clock[partition] >= held["at"] + dt.timedelta(seconds=900):
            opened[partition, key] = held = {"at": clock[partition], "first": offset, "n": 0}
            expected.append(held)
        held.update(last=(partition, offset, key, value.upper()), n=held["n"] + 1)
    expected = sorted((*h["last"], h["first"], h["n"]) for h in expected)
    for name, parts in (("one", [rows]), ("three", [rows[:100], rows[100:350], rows[350:]])):
        inbox, root = str(tmp_path / f"in-{name}"), str(tmp_path / name)
        for part in parts:
            land(spark, inbox, part)
            holds.merge_updates_stream(spark, StreamSource(inbox), root, 900)
        assert sorted(map(tuple, holds.read_holds(spark, root).collect())) == expected
    published = spark.read.parquet(f"{root}/updates")
    assert 0 < published.count() < len(expected) and published.dropDuplicates(["partition_id", "log_offset"]).count() == published.count()

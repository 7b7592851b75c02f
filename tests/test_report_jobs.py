"""Hourly metrics within their bounds, and values as of a time, against plain Python."""

import datetime as dt
from collections import defaultdict

from recordflow.plans import report_jobs
from tests.compare import duck

HOUR = dt.timedelta(hours=1)


def test_metrics_stay_within_their_bounds(spark, data_root):
    hours = defaultdict(list)
    for _, _, at, key, length in duck(f"{data_root}/sf0.01").execute(
            "SELECT DISTINCT partition_id, log_offset, created_at::timestamp, key, length(value) FROM text_records").fetchall():
        hours[at.replace(minute=0, second=0, microsecond=0)].append((key, length))
    found = report_jobs.hourly_topic_metrics(spark, f"{data_root}/sf0.01").collect()
    assert sorted((r.hour, r.span) for r in found) == sorted((h, s) for h in hours for s in (1, 24))
    for r in found:
        rows = [row for back in range(r.span) for row in hours.get(r.hour - back * HOUR, ())]
        keys, lengths = {k for k, _ in rows} - {None}, [n for _, n in rows if n is not None]
        assert r.records == len(rows) and abs(r["keys"] - len(keys)) <= max(2, 0.05 * len(keys))
        for q, length in ((0.5, r.length_p50), (0.95, r.length_p95), (0.99, r.length_p99)):
            if lengths:
                assert length in lengths and sum(n <= length for n in lengths) >= (q - 0.01) * len(lengths)
                assert sum(n < length for n in lengths) <= (q + 0.01) * len(lengths)
            else:
                assert length is None


def test_values_as_of_a_time(spark, data_root):
    con, written = duck(f"{data_root}/odd"), defaultdict(list)
    for key, *write in con.execute("""SELECT DISTINCT key, epoch_us(created_at), log_offset, partition_id, value FROM text_records
                                      WHERE key IS NOT NULL AND value IS NOT NULL""").fetchall():
        written[key].append(write)
    found = {(r.partition_id, r.log_offset): (r.key, r.table_value) for r in report_jobs.enrich_raw_text(spark, f"{data_root}/odd").collect()}
    raw = con.execute("SELECT DISTINCT partition_id, log_offset, epoch_us(created_at), key FROM raw_records WHERE topic = 'raw.text'").fetchall()
    assert len(raw) == len(found) and any(value for _, value in found.values())
    for partition, offset, at, key in raw:
        key = None if key is None else key.decode("utf-8", "replace")
        last = max((w for w in written.get(key, ()) if w[0] <= at), default=None)
        assert found[partition, offset] == (key, last and last[3].upper())

"""Copies on streams: dropped however late, with a state that stays small."""

import zlib

import numpy as np

from recordflow.streaming import jobs
from recordflow.streaming.copies import SLICE, first_time
from tests.test_streaming import land, rec


def test_late_copies_are_dropped(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "out")
    source = jobs.StreamSource(inbox, max_files_per_trigger=1)
    rows = [rec(o, "k" if o % 3 else None, None if o % 5 == 0 else f"v{o}", o % 2) for o in [*range(20), 70_000, 10 ** 12]]
    land(spark, inbox, rows[:12] + rows[:3])
    jobs.copy_stream(spark, source, root)
    land(spark, inbox, rows[5:])
    land(spark, inbox, rows)
    jobs.copy_stream(spark, source, root)
    out = spark.read.parquet(f"{root}/text.copy").select("partition_id", "log_offset", "created_at", "key", "value").collect()
    assert sorted(map(tuple, out), key=lambda r: r[1]) == sorted((r[1:] for r in rows), key=lambda r: r[1])


def test_a_gapless_slice_takes_next_to_no_state():
    seen = np.zeros(SLICE, bool)
    assert first_time(np.array([5, 3, 5]), seen).tolist() == [True, True, False]
    assert first_time(np.arange(SLICE), seen).sum() == SLICE - 2
    assert len(zlib.compress(np.packbits(seen).tobytes())) < 100

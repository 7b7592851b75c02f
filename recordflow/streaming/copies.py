"""Exact copy removal on streams, with a state that hardly grows.

A topic partition's offsets run on with few gaps, so what has been seen is kept as one bit per offset, in slices of 65,536
offsets.  A slice that has been read has nearly all bits set and compresses to a few bytes, while a state with one entry per
record would grow for ever.  Slices also spread a busy partition over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

SLICE = 1 << 16


def first_time(offsets: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` come for the first time; ``seen``, one flag per offset of the slice, is brought up to date."""
    at = offsets % SLICE
    new = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
    seen[at] = True
    return new


def without_copies(stream: DataFrame) -> DataFrame:
    """Every record of a stream once, however late a row that repeats its topic, partition and offset arrives."""
    def once(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        bits = zlib.decompress(state.get[0]) if state.exists else bytes(SLICE // 8)
        seen = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for rows in chunks:
            yield rows[first_time(rows["log_offset"].to_numpy(), seen)][columns]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    columns = stream.columns
    return (stream.withColumn("_slice", F.floor(F.col("log_offset") / SLICE)).groupBy("topic", "partition_id", "_slice")
            .applyInPandasWithState(once, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout))

"""The partition to which producers with default settings send a key: 32-bit MurmurHash2 of its bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED, FACTOR = np.uint32(0x9747B28C), np.uint32(0x5BD1E995)


def murmur2(keys: np.ndarray) -> np.ndarray:
    """Hashes of keys of equal length, one per row of bytes."""
    size = keys.shape[1]
    whole = size - size % 4
    h = np.full(len(keys), SEED ^ np.uint32(size))
    for word in np.ascontiguousarray(keys[:, :whole]).view("<u4").T:
        word = word * FACTOR
        h = h * FACTOR ^ (word ^ word >> 24) * FACTOR
    if size > whole:
        rest = np.zeros((len(keys), 4), np.uint8)
        rest[:, :size - whole] = keys[:, whole:]
        h = (h ^ rest.view("<u4")[:, 0]) * FACTOR
    h = (h ^ h >> 13) * FACTOR
    return h ^ h >> 15


def partition_of(key: Column, partitions: int) -> Column:
    """Partition of a string key among ``partitions``; null for null."""
    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        distinct = keys.cast(pa.binary()).dictionary_encode()
        found = distinct.dictionary.to_pylist()
        sizes, places = np.array([len(k) for k in found], np.int64), np.zeros(len(found), np.int32)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            rows = np.frombuffer(b"".join(found[i] for i in same), np.uint8).reshape(len(same), size)
            places[same] = (murmur2(rows) & 0x7FFFFFFF) % partitions
        return pa.array(places).take(distinct.indices)

    return place(key)

"""Drop lines that an earlier document already has.

Only hashes of lines are shuffled: range-partitioned and sorted by hash, document and position, they pass by
as a stream in which the first document of every hash keeps its lines.  What comes back is a
compressed bitmap per document that says which lines stay; texts are joined with it once.
A hash may spread over several partitions, so one very common line is no burden to any of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.storage import saved
from recordflow.session import default_partitions

BLANKS = b" \t\n\r\x0b\x0c"
# Documents without id sort last and count as one.
NO_ID = (1 << 63) - 1


def line_hashes(least_chars: int):
    """Per line of at least ``least_chars`` code points, stripped and with A-Z in lower case: two halves of its hash, and where it is."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                hashes, rows, positions = [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    for position, line in enumerate((text or "").encode("utf-8", "replace").lower().split(b"\n")):
                        key = line.strip(BLANKS)
                        if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars):
                            hashes.append(blake2b(key, digest_size=16).digest())
                            rows.append(row)
                            positions.append(position)
                halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({
                    "high": halves[:, 0].copy(), "low": halves[:, 1].copy(), "doc": part["doc"].take(pa.array(rows, pa.int64())),
                    "text_key": part["text_key"].take(pa.array(rows, pa.int64())), "position": pa.array(positions, pa.int32())})
    return emit


def stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted hashes, the lines whose hash an earlier document has.

    The first and the last hash of a partition may go on in its neighbours.  Lines that seem to be first there are
    marked ``open`` and returned too, with their hash, for a comparison across partitions.
    """
    key = first = start = None
    for batch in batches:
        if not len(batch):
            continue
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc"))
        new = np.r_[(high[0], low[0]) != key, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        begins = np.maximum.accumulate(np.where(new, np.arange(len(doc)), -1))
        of_first = np.where(begins < 0, doc[0] if first is None else first, doc[begins])
        start = (high[0], low[0]) if start is None else start
        opening = (high == start[0]) & (low == start[1]) & (doc == of_first)
        chosen = np.flatnonzero((doc != of_first) | opening)
        yield pa.RecordBatch.from_pydict({c: batch[c].take(pa.array(chosen)) for c in ("high", "low", "doc", "text_key", "position")} | {"open": opening[chosen]})
        key, first = (high[-1], low[-1]), of_first[-1]
    if key is not None:
        yield pa.RecordBatch.from_pydict({"high": [key[0]], "low": [key[1]], "doc": [first], "text_key": pa.array([None], pa.int64()),
                                          "position": pa.array([None], pa.int32()), "open": [True]})


def keep_bitmap(positions: list[int]) -> bytes:
    """A compressed bit per line, 1 if it stays; lines after the last bit stay."""
    bits = np.ones(max(positions) // 8 * 8 + 8, np.uint8)
    bits[positions] = 0
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)


def drop_repeated_lines(documents: DataFrame, least_chars: int = 10) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and n_lines (before) and n_dropped (columns of that name are replaced).

    A line that at least two documents have, ignoring ASCII case and white space around it, stays only
    in the one with the smallest doc_id.  Shorter lines always stay.  A null or empty text
    is one empty line and becomes empty.  Documents without doc_id come last and count as one.
    """
    doc, text_key = F.coalesce("doc_id", F.lit(NO_ID)), F.xxhash64("text")
    lines = documents.select(doc.alias("doc"), text_key.alias("text_key"), "text").mapInArrow(
        line_hashes(least_chars), "high long, low long, doc long, text_key long, position int")
    order = ["high", "low", "doc", "text_key", "position"]
    parts = default_partitions(documents.sparkSession)
    found = saved(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        stream_repeats, "high long, low long, doc long, text_key long, position int, open boolean"), "repeated-lines")
    opened = found.where("open")
    firsts = opened.groupBy("high", "low").agg(F.min("doc").alias("first"))
    late = opened.join(firsts, ["high", "low"]).where("doc > first AND position IS NOT NULL")
    repeated = found.where("NOT open").select("doc", "text_key", "position").union(late.select("doc", "text_key", "position"))

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        return pa.array([keep_bitmap(p) for p in positions.to_pylist()], pa.binary())

    keeps = repeated.groupBy("doc", "text_key").agg(F.collect_set("position").alias("positions")).select(
        F.col("doc").alias("keep_doc"), F.col("text_key").alias("keep_text"), bitmap("positions").alias("keep_bits"))

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, bits in zip(texts.to_pylist(), bitmaps.to_pylist()):
            lines = (text or "").split("\n")
            stays = np.ones(len(lines), bool)
            if bits:
                told = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")[:len(lines)]
                stays[:len(told)] = told
            out.append(("\n".join(line for line, stay in zip(lines, stays) if stay), len(lines), int((~stays).sum())))
        names = [("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], t) for i, (_, t) in enumerate(names)], [n for n, _ in names])

    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.join(keeps, (doc == F.col("keep_doc")) & (text_key == F.col("keep_text")), "left")
    return joined.select(*others, apply("text", "keep_bits").alias("kept_lines")).select(*others, "kept_lines.*")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the checksum of what stays of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

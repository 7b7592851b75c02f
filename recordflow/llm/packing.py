"""Pack tokenized documents into training sequences of fixed capacity: harmonic packing.

Pieces are sorted into classes by how many of them fit: class k holds lengths up to capacity / k and
fills every sequence with exactly k pieces.  So no search for room is needed, and every
worker packs its documents alone in one pass, with a few open sequences in memory.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tiktoken import Encoding

END_ID = 1
# How byte-level tokenizers part a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Classes from this one on take pieces as they are; in larger ones, what exceeds a full share is cut off.
WHOLE_FROM = 16
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones mean themselves, those from 256 on the rest."""
    shown = [b for b in range(33, 256) if chr(b).isprintable()]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(tokenizer_json: str) -> Encoding:
    """Turns texts into the ids of a byte-level BPE, given as a tokenizer file; one for all tasks of a worker process.

    Names of special tokens in a text become those tokens.  Ids have to follow the order of the merges.
    """
    tokenizer = json.loads(tokenizer_json)
    vocabulary, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    merged = [vocabulary["".join(m).replace(" ", "")] for m in merges]
    if tokenizer["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("the tokenizer must be a byte-level BPE whose ids follow its merges")
    bytes_of = byte_characters()
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the largest full shares of one, and a short rest."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        share = capacity // left
        size = left if share >= WHOLE_FROM or left == capacity // share else capacity // (share + 1)
        lengths.append(size)
        left -= size
    return lengths


class Packer:
    """Open sequences of one worker.  A piece is (document, start, ids, document's tokens)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, defaultdict(list)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, tokens in pieces:
            yield doc, start, ids, tokens, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for size in cut_lengths(len(ids), self.capacity):
            waiting = self.open[self.capacity // size]
            waiting.append((doc, start, ids[start:start + size].copy(), len(ids)))
            start += size
            if len(waiting) == self.capacity // size:
                yield from self.close(waiting)
                waiting.clear()

    def rest(self) -> Iterator[tuple]:
        """What waits in unfilled classes, end to end."""
        line, room = [], self.capacity
        for doc, start, ids, tokens in (piece for waiting in self.open.values() for piece in waiting):
            while len(ids):
                line.append((doc, start, ids[:room], tokens))
                start, ids, room = start + len(line[-1][2]), ids[room:], room - len(line[-1][2])
                if not room:
                    yield from self.close(line)
                    line, room = [], self.capacity
        if line:
            yield from self.close(line)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in the document, and where in which sequence.

    Every document ends with token 1; a null text is empty and has that token alone.  ``ids`` has the
    piece's tokens unless ``with_ids`` is off.  Rows that repeat a doc_id are packed like any other.  Sequence ids
    are unique, and the same again if the table is read in the same partitions.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, tokens, sequence, offset = zip(*pieces) if pieces else [()] * 6
        columns = {"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()), "length": pa.array(map(len, ids), pa.int64()),
                   "ids_crc32": pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()), "doc_tokens": pa.array(tokens, pa.int64()),
                   "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())}
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32))
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                encoded = (encoder(shared.value).encode_to_numpy(t or "", allowed_special="all") for t in part["text"].to_pylist())
                yield rows([piece for doc, ids in zip(part["doc_id"].to_pylist(), encoded)
                            for piece in packer.add(doc, np.append(ids, np.uint32(END_ID)).astype("<u4"))])
        yield rows(list(packer.rest()))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE + ", ids array<int>" * with_ids)


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names, as text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of all documents lies in sequences of 2048."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer(), with_ids=False)

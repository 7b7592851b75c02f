"""Encode documents as byte-level BPE tokens, and decode them again, with every distinct word encoded only once.

A split pattern cuts texts into words.  Documents are read in blocks; a block lists its distinct words and writes its
documents as numbers in that list.  The lists of all blocks are shuffled by a hash of the words, so that equal words meet, are
encoded once, and return to their blocks, where they take the places of the numbers.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.storage import saved_in_buckets
from recordflow.session import default_partitions

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after which a block is full: what one task holds at a time.
BLOCK = 32_000_000
BLOCK_ROWS = "block long, doc_ids array<long>, lengths array<int>, places binary, buckets binary, bucket int, words array<string>"


def token_bytes(ranks: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: on each line a token in base64 and its id."""
    return {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}


@cache
def encoder(ranks: str):
    """One for all tasks of a worker process."""
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=token_bytes(ranks), special_tokens={})


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: first the low bytes of all, then the next ones, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T)
    return pa.compress(planes, "zstd", asbytes=True)


def unpacked(places: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(places, 4 * n, "zstd"), "u1").reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class Block:
    """Some documents, and their distinct words numbered as they come."""

    def __init__(self, key: int):
        self.key, self.chars, self.doc_ids, self.places = key, 0, [], []
        self.numbers = defaultdict(count().__next__)

    def add(self, doc_id: int | None, text: str, split) -> None:
        words = split(text)
        self.doc_ids.append(doc_id)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.chars += len(text)

    def rows(self, buckets: int) -> Iterator[pa.RecordBatch]:
        """One row for all documents, and one for the words of each bucket, to which a word's hash assigns it.

        A bucket lists its words by number, so the buckets of all words suffice to find the numbers again.
        """
        schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("places", pa.binary()),
                            ("buckets", pa.binary()), ("bucket", pa.int32()), ("words", pa.list_(pa.string()))])
        bucket = np.fromiter((crc32(word.encode()) % buckets for word in self.numbers), np.int32, len(self.numbers))
        if self.doc_ids:
            yield pa.RecordBatch.from_pylist([{"block": self.key, "doc_ids": self.doc_ids, "lengths": list(map(len, self.places)),
                                               "places": packed(np.concatenate(self.places)), "buckets": packed(bucket)}], schema)
        order = np.argsort(bucket, kind="stable").astype(np.int32)
        found, starts = np.unique(bucket[order], return_index=True)
        ends, n = pa.array([*starts, len(order)], pa.int32()), len(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, self.key)), *[pa.nulls(n, t) for t in schema.types[1:5]], pa.array(found), pa.ListArray.from_arrays(
            ends, pa.array(self.numbers, pa.string()).take(pa.array(order)))], schema=schema)


def word_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of ``documents``: rows with doc_ids, lengths and places of their documents and the buckets of all words, and rows with the words of a bucket."""
    buckets = default_partitions(documents.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, find = count(TaskContext.get().partitionId() << 33), regex.compile(SPLIT).findall
        block = Block(next(keys))
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                block.add(doc, text.as_py() or "", find)
                if block.chars >= BLOCK:
                    yield from block.rows(buckets)
                    pa.default_memory_pool().release_unused()
                    block = Block(next(keys))
        yield from block.rows(buckets)
        # Worker processes live on after a task, beside those of the next stage.
        del block
        pa.default_memory_pool().release_unused()

    return saved_in_buckets(documents.select("doc_id", "text").mapInArrow(split, BLOCK_ROWS), "block", "word-blocks")


class Encoded(dict):
    """Ids of words, each encoded when it is first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        ids = self[word] = self.encode(word)
        return ids


def encode_words(words: DataFrame, ranks: str) -> DataFrame:
    """``words`` (block, bucket, words) with ids, and how many each word has, instead of the words.

    All lists of a bucket come one after another, so a word is encoded once, and only a bucket's words are held.
    """
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, bucket, known = encoder(shared.value).encode_ordinary, None, {}
        for batch in batches:
            for i, this in enumerate(batch["bucket"].to_pylist()):
                if this != bucket:
                    bucket, known = this, Encoded(tokens)
                ids = list(map(known.__getitem__, batch["words"][i].as_py()))
                yield pa.RecordBatch.from_pydict({"block": batch["block"].slice(i, 1), "bucket": batch["bucket"].slice(i, 1), "sizes": pa.array(
                    [list(map(len, ids))], pa.list_(pa.int32())), "ids": pa.array([list(chain.from_iterable(ids))], pa.list_(pa.int32()))})

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block long, bucket int, sizes array<int>, ids array<int>")


def put_in_place(words: pa.Table, documents: pa.Table) -> pa.Table:
    """The token ids of a block's documents, from those of its words."""
    words = words.sort_by("bucket")
    sizes, ids = (pa.array(words[c].combine_chunks().flatten(), pa.int32()) for c in ("sizes", "ids"))
    listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes.to_numpy()]), pa.int32()), ids)
    done = []
    for doc_ids, lengths, places, buckets in zip(*(documents[c].to_pylist() for c in ("doc_ids", "lengths", "places", "buckets"))):
        ids = listed.take(pa.array(np.argsort(np.argsort(unpacked(buckets, len(listed)), kind="stable"))))
        ends = np.cumsum([0, *lengths])
        places = unpacked(places, int(ends[-1]))
        # Some documents at a time, so that no more than their tokens are held twice.
        for at in range(0, len(doc_ids), 256):
            cut = ends[at:at + 257]
            found = ids.take(pa.array(places[cut[0]:cut[-1]]))
            starts = found.offsets.to_numpy()[cut - cut[0]]
            done.append(pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids[at:at + 256], pa.int64()), "ids": pa.ListArray.from_arrays(
                pa.array(starts - starts[0], pa.int32()), found.flatten())}))
    del words, documents, sizes, listed, ids
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(done)


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) of every row of ``documents`` (doc_id, text), by the vocabulary in ``ranks``.  A null text has no tokens."""
    blocks = word_blocks(documents)
    words = encode_words(blocks.where("words IS NOT NULL").select("block", "bucket", "words"), ranks)
    texts = blocks.where("doc_ids IS NOT NULL").select("block", "doc_ids", "lengths", "places", "buckets")
    return words.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(put_in_place, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``bytes``, what the ids stand for.

    The ids are joined with the table of tokens where they are: it has one row per token of the vocabulary and is broadcast.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = token_bytes(shared.value)
        table = dict(zip(vocabulary.values(), vocabulary))
        tokens = pa.array([table.get(i) for i in range(max(table) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part["ids"]
                found = tokens.take(ids.flatten())
                _, offsets, data = found.buffers()
                starts = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
                joined = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts.tobytes()), data])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, joined], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, bytes binary")


def default_ranks() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    ranks = default_ranks()
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))

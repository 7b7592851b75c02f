"""Fingerprints that stay alike under edits: randomised embedding of edit distance into Hamming distance.

A walk reads a text from left to right.  At every step shared random bits, drawn by step and character, say whether
it moves on to the next character or stays.  Two texts walk alike until they differ, and soon
fall into step again after an insertion or deletion, so few edits change few of the characters seen per step.  A fingerprint
keeps one random bit of the character seen at evenly spaced steps.  The spacing is a power of two that grows with the text,
so texts of different lengths still share steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import default_partitions

KINDS = 256
PERIOD = 4096
LEAST_BITS = 256
BAND_BITS = 16
# Characters in one block of texts that walk together.
BLOCK = 1 << 21
_draws = np.random.default_rng(4)
# Steps a walk spends on a character, by kind of character and step; and the bit it shows.
STAYS = _draws.geometric(0.5, (KINDS, PERIOD)).clip(1, 32).astype(np.uint32).ravel()
BITS = _draws.integers(0, 2, (KINDS, PERIOD), np.uint8)
NO_ID = (1 << 63) - 1


def fingerprints(texts: list[str]) -> list[str]:
    """``spacing:number of bits:bits`` for each text, bits in hexadecimal and the spacing as a power of two; ``0:`` for an empty one."""
    out = ["0:"] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    while order:
        group = order[:max(1, BLOCK // len(texts[order[0]]))]
        order = order[len(group):]
        lengths = np.array([len(texts[i]) for i in group])
        kinds = np.zeros((lengths[0], len(group)), np.uint32)
        for column, i in enumerate(group):
            points = np.frombuffer(texts[i].encode("utf-32-le", "replace"), np.uint32)
            kinds[:len(points), column] = (points * np.uint32(0x9E3779B1)) >> np.uint32(24)
        rows = kinds * np.uint32(PERIOD)
        steps = np.empty_like(kinds)
        now = np.zeros(len(group), np.uint32)
        walking = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        for at, n in enumerate(walking.tolist()):
            here = now[:n]
            steps[at, :n] = here
            here += STAYS.take(rows[at, :n] + (here & (PERIOD - 1)))
        for column, i in enumerate(group):
            spacing = 0
            while int(now[column]) >> spacing >= 2 * LEAST_BITS:
                spacing += 1
            seen = np.arange(0, now[column], 1 << spacing, np.uint32)
            walk = steps[:lengths[column], column]
            shown = kinds[np.searchsorted(walk, seen, "right") - 1, column]
            bits = BITS[shown, (seen * np.uint32(0x85EBCA6B)) >> np.uint32(20)]
            out[i] = f"{spacing}:{len(bits)}:{np.packbits(bits, bitorder='little').tobytes().hex()}"
    return out


def unpack(fingerprint: str) -> tuple[int, np.ndarray]:
    spacing, _, rest = fingerprint.partition(":")
    n, _, bits = rest.partition(":")
    return int(spacing), np.unpackbits(np.frombuffer(bytes.fromhex(bits), np.uint8), bitorder="little")[:int(n or 0)]


def likeness(one: str, other: str) -> float:
    """From 0 for unrelated texts, which agree in half of the bits, to 1 for equal ones."""
    if one == other:
        return 1.0
    (a, a_bits), (b, b_bits) = unpack(one), unpack(other)
    a_bits, b_bits = a_bits[::1 << max(0, b - a)], b_bits[::1 << max(0, a - b)]
    n, most = min(len(a_bits), len(b_bits)), max(len(a_bits), len(b_bits))
    return max(0.0, (2 * int((a_bits[:n] == b_bits[:n]).sum()) - n) / most) if n else 0.0


def similar_texts(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (doc_id, like, likeness) from ``prints`` (doc_id, fingerprint): documents and the first one they resemble in a band.

    Runs of bits are bands, at each text's own spacing and the next wider one.  In every band that several texts share,
    each is compared with the smallest doc_id; pairs alike by at least ``least`` are returned.  Rows without doc_id are left out.
    """
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, names = [], []
            for doc, fingerprint in zip(batch["doc_id"].to_pylist(), batch["fingerprint"].to_pylist()):
                spacing, bits = unpack(fingerprint)
                for wider in (0, 1):
                    used = bits[::1 << wider]
                    for at in range(0, max(1, len(used) - BAND_BITS + 1), BAND_BITS):
                        docs.append(doc)
                        names.append(f"{spacing + wider}:{at}:{used[at:at + BAND_BITS].tobytes().hex()}")
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs, pa.int64()), "band": pa.array(names, pa.string())})

    @F.arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(likeness, one.to_pylist(), other.to_pylist()), pa.float64())

    prints = prints.select("doc_id", "fingerprint").where("doc_id IS NOT NULL")
    banded = prints.mapInArrow(bands, "doc_id long, band string")
    pairs = banded.join(banded.groupBy("band").agg(F.min("doc_id").alias("like")), "band").where("like < doc_id").select("doc_id", "like").distinct()
    both = pairs.join(prints, "doc_id").join(prints.select(F.col("doc_id").alias("like"), F.col("fingerprint").alias("other")), "like")
    return both.select("doc_id", "like", alike("fingerprint", "other").alias("likeness")).where(F.col("likeness") >= least).distinct()


def with_next(documents: DataFrame) -> DataFrame:
    """(slice, tail, doc, text), sorted so that each document's successor by doc_id is the next row of its slice.

    Documents are dealt out by ranges of doc_id.  The first one of a range is also the successor of the
    last one before it, so a copy of it (``tail``) ends that range; the very first one ends the last range.
    Rows without doc_id come last; rows that share one are ordered by a hash of their text.
    """
    doc = F.coalesce("doc_id", F.lit(NO_ID))
    parts = default_partitions(documents.sparkSession)
    cuts = np.unique(np.array(documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts), np.float64)).astype(np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    firsts = {r["slice"]: r["first"] for r in documents.select(doc.alias("doc")).groupBy(range_of("doc").alias("slice")).agg(F.min("doc").alias("first")).collect()}
    used = sorted(firsts)
    before = {firsts[s]: used[i - 1] for i, s in enumerate(used)}
    place = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map().cast("map<bigint,int>")
    dealt = documents.select(doc.alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.explode(F.filter(F.array(F.struct(range_of("doc").alias("slice"), F.lit(False).alias("tail")),
                                        F.struct(F.try_element_at(place, F.col("doc")).alias("slice"), F.lit(True).alias("tail"))),
                                lambda to: to["slice"].isNotNull())).alias("to"))
    return dealt.select("to.*", "doc", "doc_id", "text").repartition(parts, "slice").sortWithinPartitions("slice", "tail", "doc", F.xxhash64("text"))


def edited(text: str, after: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the next one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + after[:quarter]


def compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256
    held: list[tuple] = []

    def out(rows: list[tuple]) -> pa.RecordBatch:
        """Results of all rows but the last, whose successor is still to come."""
        texts = [r[3] for r in rows]
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        prints = fingerprints(texts + changed)
        mine, theirs = prints[:len(texts)], prints[len(texts):]
        found = [(doc_id, len(text), sha256(new.encode("utf-8", "replace")).hexdigest(), own, other, likeness(own, other), likeness(own, after))
                 for (slice_, tail, doc_id, text), (next_slice, *_), new, own, other, after in zip(rows, rows[1:], changed, mine, theirs, mine[1:])
                 if not tail and slice_ == next_slice]
        names = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
                 "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(names.values())], list(names))

    size = 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64)
            held += zip(*(part[c].to_pylist() for c in ("slice", "tail", "doc_id", "text")))
            size += sum(len(r[3]) for r in held[-len(part):])
            # Many texts walk together at the price of the longest.
            if size > 8 * BLOCK:
                yield out(held)
                held, size = held[-1:], 0
    if held:
        yield out(held)


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy with its last quarter overwritten, and how alike they are."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_next(documents).select("slice", "tail", "doc_id", "text").mapInArrow(
        compare_with_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

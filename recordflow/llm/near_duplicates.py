"""Near-duplicate documents by SetSketch.

A document is its set of distinct word shingles.  Its sketch has a register per hash function:
the smallest exponentially distributed hash of the set on a logarithmic scale, truncated
to 16 bits.  Sketches of parts merge by the larger register, and the share of equal registers follows the Jaccard
similarity.  Groups of registers (bands) that agree propose pairs; the likelihood of
both sketches given the set sizes rejects most of the false ones; full sets decide on the rest.

Texts with equal sets are one node from the start, and inside a band all nodes are first compared with one only, the
likely original.  Where that leaves a band in several components, the rest is compared block by block inside of
tasks, which return only links that join components.  So no table of pairs ever grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.storage import saved
from recordflow.llm.words import WordHashes, words

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
# Most texts, and about most shingles, in a block of a cluster.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
# The sketch's scale: registers are 1 - log(smallest hash) to this base, and RATE spreads the hashes.
BASE, RATE = 1.001, 20.0
_draws = np.random.default_rng(20)
FACTORS = _draws.integers(1, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
MASKS = _draws.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingle_set(tokens: list[bytes], length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    if not tokens:
        return np.zeros(0, np.uint64)
    word = hashes.of(tokens)
    n = max(1, len(word) - length + 1)
    mixed = np.full(n, min(length, len(word)), np.uint64)
    for i in range(min(length, len(word))):
        mixed = (mixed ^ word[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers (set, register) of consecutive sets; ``starts`` are their first positions in ``elements``."""
    high = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.empty((REGISTERS, len(starts)), np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((high ^ MASKS[i]) * FACTORS[i], starts)
    smallest = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(">u2")


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (128-bit name of the set) and its registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(words(t), shingle_words, hashes) for t in part["text"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                found = np.full(len(sets), None, object)
                if (full := np.flatnonzero(sizes)).size:
                    # A few thousand elements at a time stay in the processor's cache.
                    ends = np.cumsum(sizes[full])
                    for group in np.split(full, np.flatnonzero(np.diff(ends // 16384)) + 1):
                        rows = registers(np.concatenate([sets[i] for i in group]), np.cumsum(sizes[group]) - sizes[group])
                        found[group] = [r.tobytes() for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": sizes.astype(np.int64),
                    "set_key": pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "registers": pa.array(found, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, registers binary")


def likely(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may have this similarity, by the likelihood of both registers given the set sizes.

    The likelihood has a single peak, so its slope tells on which side the peak lies.  It is taken five standard errors below the
    threshold: the estimate alone loses no pair.
    """
    similarity = max(0.0, percent / 100 - 5 * (0.25 / REGISTERS) ** 0.5)
    scale = (BASE - 1) / BASE
    more, fewer = (one > other).sum(1), (one < other).sum(1)
    u = n_one / (n_one + n_other)
    v = 1 - u
    x = [np.maximum(y, 1e-9) for y in (u - v * similarity, v - u * similarity)]
    p = [-np.log1p(-y * scale) / np.log(BASE) for y in x]
    d = [scale / (1 - y * scale) / np.log(BASE) for y in x]
    slope = (REGISTERS - more - fewer) * (v * d[0] + u * d[1]) / np.maximum(1 - p[0] - p[1], 1e-9) - more * v * d[0] / p[0] - fewer * u * d[1] / p[1]
    return (slope >= 0) & (100 * np.minimum(n_one, n_other) >= percent * np.maximum(n_one, n_other))


def likely_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), ">u2").reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
                yield batch.filter(pa.array(likely(one, other, batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), percent))).select(["a", "b"])

    return pairs.mapInArrow(keep, "a long, b long")


def links_between(percent: int):
    """Compare two blocks of a cluster, or one with itself: links that join components, each found once."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, block, n = (table[c].to_numpy() for c in ("node", "block", "n"))
        registers_of = np.frombuffer(b"".join(table["registers"].to_pylist()), ">u2").astype(np.uint16).reshape(-1, REGISTERS)
        shingles, starts = table["shingles"].combine_chunks(), table["shingles"].combine_chunks().offsets.to_numpy()
        elements = shingles.values.to_numpy()
        component = table["component"].to_numpy().copy()
        right = np.flatnonzero(block == table["high"][0].as_py())
        found = []
        for i in np.flatnonzero(block == table["low"][0].as_py()):
            others = right[component[right] != component[i]]
            others = others[likely(registers_of[i][None], registers_of[others], n[i], n[others], percent)]
            if not len(others):
                continue
            mine = elements[starts[i]:starts[i + 1]]
            theirs = np.concatenate([elements[starts[j]:starts[j + 1]] for j in others])
            hits = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            common = np.add.reduceat(hits, np.cumsum(n[others]) - n[others], dtype=np.int64)
            for j in others[100 * common >= percent * (n[i] + n[others] - common)]:
                if component[i] != component[j]:
                    found.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if 100 * common shingles >= percent * all shingles of the two; component_id is the
    smallest doc_id reachable over links.  Null and blank texts have no shingles and no links.
    Rows that share a doc_id are versions of one document, linked if any of them is.  Rows
    without doc_id are linked with nothing and kept; their component_id is null.
    """
    texts = documents.select("doc_id", "text")
    sketched = saved(sketch_documents(texts, shingle_words), "sketches")
    nodes = saved(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "nodes")
    width = 2 * BAND_REGISTERS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width)))))
    banded = nodes.select("node", band.alias("band"))

    def full_sets(wanted: DataFrame) -> DataFrame:
        """(node, shingles) of the documents in ``wanted`` (doc_id), shingles sorted."""
        def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    yield pa.RecordBatch.from_pydict({"node": part["doc_id"], "shingles": pa.array(
                        [np.sort(shingle_set(words(t), shingle_words, hashes).view(np.int64)) for t in part["text"].to_pylist()], pa.list_(pa.int64()))})

        needed = saved(wanted.distinct(), "documents-to-compare")
        sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(full, "node long, shingles array<long>")
        return saved(sets.where("size(shingles) > 0"), "full-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that the full sets confirm."""
        sides = [nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"registers_{x}")) for x in "ab"]
        hopeful = saved(likely_pairs(pairs.join(sides[0], "a").join(sides[1], "b"), percent).distinct(), "likely-pairs")
        sets = full_sets(hopeful.select(F.explode(F.array("a", "b")).alias("doc_id")))
        both = hopeful.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return saved(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct(), "confirmed-links")

    def linked_across(open_bands: DataFrame) -> DataFrame:
        """Links between components that bands (band, node, component) hold together.

        Bands that overlap form a cluster, which is cut into blocks of bounded size; every two blocks meet in one task.
        """
        least = open_bands.groupBy("band").agg(F.min("node").alias("a"))
        clusters = connected_components(open_bands.join(least, "band").select("a", F.col("node").alias("b"))).select("node", F.col("component").alias("cluster"))
        members = open_bands.select("node", "component").distinct().join(clusters, "node").join(full_sets(open_bands.select(F.col("node").alias("doc_id"))), "node")
        members = saved(members.join(nodes.select("node", "registers").dropDuplicates(["node"]), "node").withColumn("n", F.size("shingles").cast("long")), "cluster-members")
        blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
        dealt = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return saved(dealt.select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component", "n", "registers", "shingles")
                     .repartition("cluster", "low", "high").groupBy("cluster", "low", "high").applyInArrow(links_between(percent), "a long, b long"), "links-across")

    # In most bands, the text that others were copied from has what most copies have: it is the best one to compare with.
    shared = saved(banded.join(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band"), "shared-bands")
    fame = shared.groupBy("node").agg(F.sum("members").alias("fame"))
    famed = shared.join(fame, "node").select("band", "node", F.struct(-F.col("fame"), "node").alias("rank"))
    leaders = famed.groupBy("band").agg(F.min("rank").alias("first")).select("band", F.col("first.node").alias("leader"))
    pairs = famed.join(leaders, "band").where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    first = linked(pairs.distinct())
    grouped = saved(connected_components(first), "first-components")
    placed = shared.select("band", "node").join(grouped, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where(
        "low < high AND members > 2").select("band")
    open_bands = saved(placed.join(split, "band"), "split-bands")
    links = first.union(linked_across(open_bands))
    components = connected_components(links)
    named = nodes.select("set_key", "node").join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("of_set"))
    by_set = sketched.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    return by_set.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles that agree by 80 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)

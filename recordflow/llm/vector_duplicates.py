"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.  Inverted lists hold, per label and pivot, the
vectors that name the pivot.  Two vectors that share at least two pivots are compared by cosine; nearly parallel ones always do.
A long list is cut into blocks that meet in pairs, so no task gets a whole list, and only counts and one link per
vector and block leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.storage import saved

NEAREST = 8
SHARED = 2
BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1; by the largest component first, so that no square is lost or overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, rows: int, least: int = 64, most: int = 1024, apart: float = 0.8) -> list[list[float]]:
    """A sample of vectors, chosen by hash: one in fifty, but from ``least`` to ``most``.

    Of pivots whose cosine is above ``apart`` only one stays: in a dense group, the order of many close pivots would be chance.
    """
    chosen = vectors.select("embedding", F.xxhash64("embedding").alias("h")).orderBy("h", "embedding").limit(min(most, max(least, rows // 50)))
    kept: dict[int, list[np.ndarray]] = {}
    out = []
    for row in chosen.collect():
        point = unit(np.array([row["embedding"]], np.float64))[0]
        others = kept.setdefault(len(point), [])
        if not others or (np.array(others) @ point).max() <= apart:
            others.append(point)
            out.append(row["embedding"])
    return out


def describe(vectors: DataFrame, pivots: list[list[float]]) -> DataFrame:
    """Add ``pivots``: the numbers of the nearest pivots, nearest first.

    Where fewer than two pivots have a vector's dimension, all such vectors name the same two numbers and so meet in full.
    """
    by_size: dict[int, list[int]] = {}
    for i, pivot in enumerate(pivots):
        by_size.setdefault(len(pivot), []).append(i)
    shared = vectors.sparkSession.sparkContext.broadcast(
        {size: (np.array(i), unit(np.array([pivots[j] for j in i], np.float64))) for size, i in by_size.items() if len(i) >= SHARED})

    @F.arrow_udf("array<int>")
    def nearest(embeddings: pa.Array) -> pa.Array:
        sizes = embeddings.value_lengths().to_numpy()
        out = np.full(len(sizes), None, object)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            numbers, points = shared.value.get(int(size), (None, None))
            if numbers is None:
                found = np.tile(np.arange(SHARED), (len(rows), 1))
            else:
                mine = unit(embeddings.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), size))
                found = numbers[np.argsort(-(mine @ points.T), axis=1, kind="stable")[:, :NEAREST]]
            for row, near in zip(rows, found):
                out[row] = near.astype(np.int32)
        return pa.array(out, pa.list_(pa.int32()))

    return vectors.withColumn("pivots", nearest("embedding"))


def links_in_block(least: float, n_pivots: int):
    """Compare two blocks of a list, or one with itself: per linked vector, how many links it has and the smallest id they lead to."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, block = table["vec_id"].to_numpy(), table["block"].to_numpy()
        pivot, low, high = (table[c][0].as_py() for c in ("pivot", "low", "high"))
        vectors = unit(np.array(table["embedding"].to_pylist(), np.float64))
        names = np.zeros((len(ids), n_pivots), np.float32)
        near = np.array(table["pivots"].to_pylist())
        np.put_along_axis(names, near, 1, axis=1)
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = (names[a] @ names[b].T >= SHARED) & (vectors[a] @ vectors[b].T >= least) & (ids[a][:, None] != ids[b])
        if pivot:
            # A pair counts only in the list of the first pivot that both name.
            linked &= names[a, :pivot] @ names[b, :pivot].T == 0
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows, columns)]
        left, right = ids[a][rows], ids[b][columns]
        left_root, right_root = left.copy(), right.copy()
        while len(left):
            new_left = np.minimum(left_root, np.where(linked, right_root, np.iinfo(np.int64).max).min(1))
            new_right = np.minimum(right_root, np.where(linked, new_left[:, None], np.iinfo(np.int64).max).min(0))
            if (new_left == left_root).all() and (new_right == right_root).all():
                break
            left_root, right_root = new_left, new_right
        counts = [linked.sum(1)] + [linked.sum(0)] * (low != high)
        ids, roots = (left, left_root) if low == high else (np.r_[left, right], np.r_[left_root, right_root])
        return pa.table({"vec_id": ids, "links": np.concatenate(counts).astype(np.int64), "root": roots})
    return compare


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Per distinct row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors with the same label and a cosine of at least ``least`` are linked; component_id is the smallest vec_id reachable.
    Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do rows without label or vec_id.
    Rows repeated in full are one vector.  Different rows that share a vec_id are versions of one vector and share its links.
    """
    rows = saved(embeddings.select("vec_id", "embedding", "label").distinct(), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    pivots = choose_pivots(usable, usable.count())
    listed = saved(describe(usable, pivots), "described-vectors").withColumn("pivot", F.explode("pivots")).withColumn("size", F.size("embedding"))
    key = ["label", "size", "pivot"]
    blocks = listed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    dealt = listed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "embedding", "pivots")
    # The joins before may have left a whole list in one partition.
    found = saved(dealt.repartition(*key, "low", "high").groupBy(*key, "low", "high").applyInArrow(
        links_in_block(least, max(SHARED, len(pivots))), "vec_id long, links long, root long"), "vector-links")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    joined = rows.select("vec_id").join(totals, "vec_id", "left").join(components, "vec_id", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label whose cosine is at least 0.98."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

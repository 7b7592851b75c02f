"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

Each block is described by the tags and names of its ancestors and by the shape of its text.  The model also learns how
main text and surroundings follow each other; Viterbi decoding finds the best labels for a page as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.page_blocks import Block, labelled_pages, page_blocks

BUCKETS = 1 << 14
# Elements that say what they hold, besides those that carry a name.
TELLING = {"article", "main", "nav", "header", "footer", "aside", "form", "section", "dialog", "figure", "menu", "address"}


@lru_cache(maxsize=50_000)
def bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


@lru_cache(maxsize=20_000)
def path_features(path: tuple) -> tuple[int, ...]:
    """Buckets for the ancestors of a block, in particular the nearest telling ones."""
    telling = [(tag, names) for tag, names in path if names or tag in TELLING]
    found = {"always", f"leaf {path[-1][0] if path else ''}", f"depth {min(3, len(telling))}"}
    for tag, names in path:
        found.add(f"in {tag}")
        found.update(f"named {n}" for n in names)
    if telling:
        tag, names = telling[-1]
        found.add(f"nearest {tag}")
        found.update(f"nearest named {n}" for n in names)
        found.add(f"nearest {tag} in {telling[-2][0] if len(telling) > 1 else ''}")
    return tuple(map(bucket, sorted(found)))


def text_features(block: Block) -> list[int]:
    """Buckets for the shape of the text, and for the first words of a short one."""
    length, linked = len(block.text), block.linked / len(block.text)
    found = [shape_bucket(min(9, length.bit_length()), min(4, int(linked * 4.99))), bucket("sentence" if block.text[-1] in ".!?:;" else "no sentence")]
    return found if length >= 100 else found + [bucket(w.strip(".,:!?")) for w in block.text.lower().split(None, 8)[:8]]


@cache
def shape_bucket(length: int, linked: int) -> int:
    return bucket(f"length {length}, linked {linked}")


class ChainModel:
    """Weights of features by label (0 surroundings, 1 main text) and of label pairs."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs
        self.by_label = weights.T.tolist()
        self.of_path = lru_cache(maxsize=20_000)(lambda path: self.score(path_features(path)))

    def score(self, features: Iterable[int]) -> tuple[float, float]:
        other, main = self.by_label
        return sum([other[f] for f in features]), sum([main[f] for f in features])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page (Viterbi)."""
        scores = [[x + y for x, y in zip(self.of_path(b.path), self.score(text_features(b)))] for b in blocks]
        (a, b), back = (self.pairs[:2].tolist(), [])
        best = scores[0] if scores else []
        for here in scores[1:]:
            froms = [0 if best[0] + a[k] >= best[1] + b[k] else 1 for k in (0, 1)]
            best = [best[f] + (a, b)[f][k] + here[k] for k, f in enumerate(froms)]
            back.append(froms)
        labels = [int(best[1] > best[0])] if best else []
        for froms in reversed(back):
            labels.append(froms[labels[-1]])
        return labels[::-1]


def train(pages: list[str], steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> ChainModel:
    """Maximum likelihood on labelled pages, by gradient steps over all of them at once."""
    chains = [c for c in map(page_blocks, pages) if c]
    longest = max(map(len, chains))
    features = [(n * longest + t, f) for n, chain in enumerate(chains) for t, block in enumerate(chain) for f in (*path_features(block.path), *text_features(block))]
    cells, names = np.array(features).T
    truth = np.zeros((len(chains), longest), np.int64)
    there = np.zeros((len(chains), longest), bool)
    for n, chain in enumerate(chains):
        truth[n, :len(chain)] = [b.label or 0 for b in chain]
        there[n, :len(chain)] = True
    gold = np.eye(2)[truth] * there[..., None]
    follows = there[:, 1:, None, None]
    gold_pairs = (gold[:, :-1, :, None] * gold[:, 1:, None, :]).sum((0, 1))
    # Weights of features, and of pairs of labels in the last two rows, with the running means of their gradients (Adam).
    weights = np.zeros((BUCKETS + 2, 2))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        pairs = weights[-2:]
        emitted = np.stack([np.bincount(cells, weights[names, k], truth.size) for k in (0, 1)], 1).reshape(*truth.shape, 2)
        forward, backward = np.zeros_like(emitted), np.zeros_like(emitted)
        forward[:, 0] = emitted[:, 0]
        for t in range(1, longest):
            forward[:, t] = np.where(there[:, t, None], np.logaddexp(*(forward[:, t - 1, k, None] + pairs[k] for k in (0, 1))) + emitted[:, t], forward[:, t - 1])
            u = longest - t
            backward[:, u - 1] = np.where(there[:, u, None], np.logaddexp(*(pairs[:, k] + (emitted[:, u, k] + backward[:, u, k])[:, None] for k in (0, 1))), backward[:, u])
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        expected = np.exp(forward + backward - total) * there[..., None]
        joint = np.exp(forward[:, :-1, :, None] + pairs + (emitted + backward)[:, 1:, None, :] - total[..., None]) * follows
        slope = np.concatenate([np.stack([np.bincount(names, (gold - expected)[..., k].ravel()[cells], BUCKETS) for k in (0, 1)], 1), gold_pairs - joint.sum((0, 1))])
        slope = slope / there.sum() - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights[:-2], weights[-2:])


def main_text(html: Column, model: ChainModel, spark: SparkSession) -> Column:
    """The main text of a page: its blocks in order, one a line.  Null and pages without main text give an empty text."""
    shared = spark.sparkContext.broadcast((model.weights, model.pairs))

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        decoder = ChainModel(*shared.value)
        return pa.array((text_of(page_blocks(page.as_py()), decoder) for page in pages), pa.string())

    return extract(html)


def text_of(blocks: list[Block], model: ChainModel) -> str:
    return "\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    text = main_text(F.col("html"), train(labelled_pages()), spark)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))

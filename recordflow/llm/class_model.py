"""Brown class-based bigram language model.

Every training word belongs to a class.  Exchange clustering on the most frequent words gives the classes a start.  Then all
words choose, in rounds, the class that makes the texts most likely given the classes of their neighbours.  A text's
probability is that of its sequence of classes times that of each word within its class.

Word counts, neighbours and classes stay distributed tables.  Only the counts of class next to class are gathered, and the
classes of frequent words, a table of bounded size, are broadcast; those of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from recordflow.llm.language import held_out_part
from recordflow.llm.storage import saved, saved_in_buckets
from recordflow.session import default_partitions

CLASSES = 32
FIRST_WORDS = 1000
ROUNDS = 3
TABLE_WORDS = 150_000
# Bytes of text that a task splits into words at once.
PIECE = 1 << 24
# The end of a text, which no word can be.
END = b""
PRIOR = 0.5
# Counts that are sent together, and the rows that they are sent in.
BLOCK = 512 * 2 * CLASSES
BLOCKS = "block int, counts binary"
# Of the blocks' type, since adding up is ten times slower where numpy has to convert.
ONE = np.int32(1)
# Slight preferences by neighbouring class, which part words that would otherwise all choose the same empty class.
LEANINGS = 1e-3 * np.random.default_rng(5).random((2 * CLASSES, CLASSES))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that their texts take a few megabytes at a time."""
    for batch in batches:
        rows = max(1, len(batch) * PIECE // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words and ends of the texts, and where each text begins and the last one stops; A-Z become lower case."""
    ended = pc.binary_join_element_wise(texts, "\n", "", null_handling="replace")
    # Behind the last white space stands an empty string, the end.
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(ended)))
    return found.flatten().cast(pa.binary()), np.r_[0, np.cumsum(found.value_lengths().to_numpy())]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each piece of a partition."""
    for piece in pieces(batches):
        counts = pc.value_counts(tokens_of(piece["text"])[0])
        yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])


def ids_of(tokens: pa.Array) -> np.ndarray:
    """57-bit names of words, which leave room for a side and a class."""
    hashes = b"".join([blake2b(word, digest_size=8).digest() for word in tokens.to_pylist()])
    return (np.frombuffer(hashes, "<u8") >> np.uint64(7)).astype(np.int64)


@F.arrow_udf(LongType())
def word_id(found: pa.Array) -> pa.Array:
    return pa.array(ids_of(found))


def in_table(texts: pa.Array, frequent: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Where each text begins and the last one stops, and the places in ``frequent`` of all words and ends, -1 for other words.

    The different other words follow, and which of them each -1 stands for.
    """
    tokens, bounds = tokens_of(texts)
    tokens = tokens.dictionary_encode()
    # Each different word is looked up once.
    places, used = pc.index_in(tokens.dictionary, frequent).fill_null(-1).to_numpy(), tokens.indices.to_numpy()
    codes, others = places[used], places < 0
    return bounds, codes, tokens.dictionary.filter(pa.array(others)), (np.cumsum(others) - 1)[used[codes < 0]]


def code_texts(texts: DataFrame, frequent: pa.Array) -> DataFrame:
    """Each text as the places in ``frequent`` of its words and its end (codes); -1 stands for other words, whose ids follow in order (rare)."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bounds, codes, others, which = in_table(piece["text"], shared.value)
            ends = np.searchsorted(np.flatnonzero(codes < 0), bounds)
            yield pa.RecordBatch.from_pydict({"codes": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), codes),
                                              "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids_of(others)[which])})

    return texts.mapInArrow(code, "codes array<int>, rare array<long>")


def rare_words(coded: DataFrame, end: int) -> tuple[DataFrame, DataFrame]:
    """Neighbours of all words beyond the table: a row of codes per word (id, before, after), and (neighbour, id, side) where both are beyond it."""
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.r_[np.int32(end), batch["codes"].flatten().to_numpy()]
            at = np.flatnonzero(codes < 0)
            yield pa.RecordBatch.from_pydict({"id": batch["rare"].flatten(), "before": codes[at - 1], "after": codes[at + 1]})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["rare"].flatten().to_numpy(), np.flatnonzero(batch["codes"].flatten().to_numpy() < 0)
            first = np.flatnonzero(np.diff(at) == 1)
            a, b = ids[first], ids[first + 1]
            yield pa.RecordBatch.from_pydict({"neighbour": np.r_[b, a], "id": np.r_[a, b], "side": np.repeat(np.int32([0, CLASSES]), len(first))})

    parts = default_partitions(coded.sparkSession)
    found = coded.mapInArrow(occurrences, "id long, before int, after int").repartition(parts, "id")
    found = found.groupBy("id").agg(F.collect_list("before").alias("before"), F.collect_list("after").alias("after"))
    linked = coded.mapInArrow(links, "neighbour long, id long, side int").repartition(parts, "neighbour")
    return saved_in_buckets(found, "id", "rare-words"), saved_in_buckets(linked, "neighbour", "rare-links")


def in_blocks(total: np.ndarray) -> pa.RecordBatch:
    """A task's counts, cut into compressed blocks, so that few and small rows are shuffled."""
    blocks = np.pad(total, (0, -len(total) % BLOCK)).reshape(-1, BLOCK)
    return pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()),
                                       "counts": [pa.compress(b, "zstd", asbytes=True) for b in blocks]})


def from_block(counts: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts.as_buffer(), BLOCK * np.dtype(kind).itemsize, "zstd"), kind)


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            total[block] = total.get(block, np.int64(0)) + from_block(counts, np.int32)
    yield pa.RecordBatch.from_pydict({"block": pa.array(total, pa.int32()), "counts": pa.array([pa.compress(b, "zstd", asbytes=True) for b in total.values()], pa.binary())})


def summed(parts: DataFrame) -> DataFrame:
    return parts.repartition("block").mapInArrow(add_blocks, BLOCKS)


def first_classes(coded: DataFrame, first: np.ndarray, end: int) -> np.ndarray:
    """Classes of the most frequent words, in the order of their places in ``first``, from how they follow each other."""
    size = len(first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size**2, np.int32)
        for batch in batches:
            codes = np.r_[end, batch["codes"].flatten().to_numpy()]
            near = (codes >= 0) & (codes < size)
            both = np.flatnonzero(near[:-1] & near[1:])
            np.add.at(total, codes[both] * size + codes[both + 1], ONE)
        yield in_blocks(total)

    rows = summed(coded.select("codes").mapInArrow(count, BLOCKS)).toArrow().sort_by("block")
    matrix = np.concatenate([from_block(x) for x in rows["counts"]])[:size**2].reshape(size, size)
    return exchange_classes(matrix[np.ix_(first, first)].astype(float))


def count_neighbours(coded: DataFrame, rare: DataFrame, groups: np.ndarray, end: int, only_classes: bool) -> DataFrame:
    """Blocks with how often words of each class follow a word of the table (cells from 0) or precede it (cells from CLASSES).

    The last block, or the only one if ``only_classes``, has how often each class follows each other one.  ``groups`` are the classes of the table's words, with -1 for
    none and at the end; ``rare`` has the other words with class, neighbours and the cells of neighbours beyond the table.
    """
    shared = coded.sparkSession.sparkContext.broadcast(groups)
    steps = 0 if only_classes else -(-(len(groups) - 1) * 2 * CLASSES // BLOCK) * BLOCK

    def in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = shared.value, np.zeros(steps + BLOCK, np.int32)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                codes = np.r_[end, batch["codes"].slice(at, 1024).flatten().to_numpy()]
                classes = group[codes]
                a, b, before, after = codes[:-1], codes[1:], classes[:-1], classes[1:]
                if not only_classes:
                    np.add.at(total, (a * 2 * CLASSES + after)[(a >= 0) & (after >= 0)], ONE)
                    np.add.at(total, (b * 2 * CLASSES + CLASSES + before)[(b >= 0) & (before >= 0)], ONE)
                total[steps:] += np.bincount((before * CLASSES + after)[(before >= 0) & (after >= 0)], minlength=BLOCK).astype(np.int32)
        yield in_blocks(total)

    def of_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = shared.value, np.zeros(steps + BLOCK, np.int32)
        for batch in batches:
            classes = batch["class"].to_numpy().astype(np.int64)
            for column, side in (("before", 0), ("after", CLASSES)):
                word, codes = listed(batch[column])
                word, codes = word[codes >= 0], codes[codes >= 0]
                own, other = classes[word], group[codes]
                if not only_classes:
                    np.add.at(total, codes * 2 * CLASSES + side + own, ONE)
                step = own * CLASSES + other if side else other * CLASSES + own
                np.add.at(total, steps + step[other >= 0], ONE)
            word, cells = listed(batch["cells"])
            np.add.at(total, (steps + classes[word] * CLASSES + cells)[cells < CLASSES], ONE)
        if total.any():
            yield in_blocks(total)

    found = coded.select("codes").mapInArrow(in_texts, BLOCKS)
    return summed(found.union(rare.where("class >= 0").mapInArrow(of_rare, BLOCKS)))


def listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of all entries of a column of lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy().astype(np.int64)


def gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(was: np.ndarray, starts: np.ndarray, cell: np.ndarray, n: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word makes the texts most likely, all others staying where they are.

    ``was`` has the present class of each word, -1 for none; its neighbours are in ``cell`` and ``n`` from its place in ``starts`` on.
    """
    sides = np.concatenate([table.T, table])
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(cell)]))
    inside = np.arange(CLASSES) == was[:, None]

    def more(x: np.ndarray, add: np.ndarray, own: np.ndarray) -> np.ndarray:
        rest = x - own * add
        return gain(rest + add) - gain(rest)

    value = np.add.reduceat(more(sides[cell], n[:, None], inside[word]), starts)
    for side, totals in ((cell < CLASSES, table.sum(1)), (cell >= CLASSES, table.sum(0))):
        value -= more(totals, np.bincount(word, n * side, len(starts))[:, None], inside)
    # Where classes are equally good, a word stays, and new words with the same neighbours go the same way.
    return (value + np.add.reduceat(LEANINGS[cell], starts) + 0.1 * inside).argmax(1)


def next_classes(ids: np.ndarray, was: np.ndarray, counts: np.ndarray, table: np.ndarray, turn: int) -> np.ndarray:
    """Classes after a turn, from the ``counts`` of each word's cells: words without a class choose, and of the others one half in each turn.

    If all moved at once, words that attract each other would only change places.
    """
    met, filled = counts.any(1), counts > 0
    filled[~met, 0] = True
    word, cell = np.nonzero(filled)
    best = best_classes(was, np.searchsorted(word, np.arange(len(ids))), cell, counts[word, cell].astype(float), table)
    # A word that has met no class yet starts anywhere.
    return np.where((was < 0) | (ids % 2 == turn % 2), np.where(met, best, ids % CLASSES), was)


def choose_frequent(near: DataFrame, ids: np.ndarray, groups: np.ndarray, table: np.ndarray, turn: int) -> np.ndarray:
    """The next classes of the table's words, from the blocks in ``near``."""
    shared, size = near.sparkSession.sparkContext.broadcast((ids, groups)), BLOCK // (2 * CLASSES)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                own, was = (x[block * size:min((block + 1) * size, len(ids))] for x in shared.value)
                found = next_classes(own, was, from_block(counts).reshape(size, -1)[:len(own)], table, turn)
                yield pa.RecordBatch.from_pydict({"place": block * size + np.arange(len(own)), "class": found})

    return near.mapInArrow(choose, "place long, class long").toArrow().sort_by("place")["class"].to_numpy()


def choose_rare(rare: DataFrame, groups: np.ndarray, table: np.ndarray, turn: int) -> DataFrame:
    """(id, class): the next classes of the words beyond the table."""
    shared = rare.sparkSession.sparkContext.broadcast(groups)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                cells = []
                for column, side in (("after", 0), ("before", CLASSES)):
                    word, codes = listed(part[column])
                    group = shared.value[codes]
                    cells.append((word * 2 * CLASSES + side + group)[group >= 0])
                word, cell = listed(part["cells"])
                cells.append(word * 2 * CLASSES + cell)
                counts = np.bincount(np.concatenate(cells), minlength=len(part) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                found = next_classes(part["id"].to_numpy(), part["class"].to_numpy(), counts, table, turn)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "class": found.astype(np.int32)})

    return rare.mapInArrow(choose, "id long, class int")


def learn_classes(texts: DataFrame, frequent: pa.Array) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(id, class) of all words, the classes of the ``frequent`` ones, and how often each class follows each other one."""
    spark, ids, end = texts.sparkSession, ids_of(frequent), frequent.index(END).as_py()
    coded = saved(code_texts(texts, frequent), "coded-texts")
    words_beyond, links = rare_words(coded, end)
    first = np.argsort(ids[:FIRST_WORDS])
    groups = np.full(len(ids) + 1, -1)
    groups[first] = first_classes(coded, first, end)
    # Handing many null lists to Python is slow, empty ones are not.
    no_cells = F.array().cast("array<int>")
    rare = words_beyond.select("*", F.lit(-1).alias("class"), no_cells.alias("cells"))
    for turn in range(ROUNDS + 1):
        near = saved(count_neighbours(coded, rare, groups, end, turn == ROUNDS), "neighbours")
        last = 0 if turn == ROUNDS else -(-len(ids) * 2 * CLASSES // BLOCK)
        table = from_block(near.where(F.col("block") == last).toArrow()["counts"][0])[:CLASSES**2].reshape(CLASSES, CLASSES).astype(float)
        if turn == ROUNDS:
            break
        chosen = choose_rare(rare, groups, table, turn)
        # Later turns join by id, so their tasks hold whole buckets already.
        classes = saved_in_buckets(chosen if turn else chosen.repartition(default_partitions(spark), "id"), "id", "classes")
        groups = np.r_[choose_frequent(near.where(F.col("block") < last), ids, groups, table, turn), -1]
        cells = links.join(classes.withColumnRenamed("id", "neighbour"), "neighbour").select("id", (F.col("side") + F.col("class")).alias("cell"))
        cells = cells.repartition(default_partitions(spark), "id").groupBy("id").agg(F.collect_list("cell").alias("cells"))
        rare = words_beyond.join(classes, "id").join(saved_in_buckets(cells, "id", "rare-neighbours"), "id", "left").withColumn("cells", F.coalesce("cells", no_cells))
    different, at = np.unique(ids, return_index=True)
    known = spark.createDataFrame(pa.table({"id": different, "class": groups[at].astype(np.int32)}))
    return classes.join(F.broadcast(known), "id", "left_anti").union(known), groups[:-1], table


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of each unit by the exchange algorithm: each in turn moves to the class that makes the texts most likely."""
    order = np.argsort(-pairs.sum(1), kind="stable")
    chosen = np.empty(len(pairs), np.int64)
    chosen[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[chosen]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            was, itself = chosen[unit], pairs[unit, unit]
            after, before = (np.bincount(chosen, line, classes) for line in (pairs[unit], pairs[:, unit]))
            after[was] -= itself
            before[was] -= itself
            table[was] -= after
            table[:, was] -= before
            table[was, was] -= itself
            # What each class would gain: its row and column of the table, the cell in both, and its totals.
            # The totals of all classes count this unit as a neighbour, wherever it goes.
            rows, columns, own = gain(table + after) - gain(table), gain(table.T + before) - gain(table.T), table.diagonal()
            value = rows.sum(1) - rows.diagonal() + columns.sum(1) - columns.diagonal() + gain(own + after + before + itself) - gain(own)
            for totals, more in ((table.sum(1) + before, after), (table.sum(0) + after, before)):
                value -= gain(totals + more.sum() + itself) - gain(totals)
            best = int(value.argmax())
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            chosen[unit] = best
            moved += best != was
        if not moved:
            break
    return chosen


@dataclass
class ClassModel:
    """What scoring needs: the distributed words with count and class, and tables of bounded size (log10 throughout)."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: pa.Array
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    transitions: np.ndarray
    # Of each class: the total that its words' counts are shares of.
    totals: np.ndarray
    # The class of unseen words, that with the most different ones.
    unseen: int


def frequent_words(counts: DataFrame, most: int) -> tuple[pa.Array, np.ndarray]:
    """The most frequent words, up to ``most``, in order, and always the end; the least count that they need is read off a histogram."""
    step = F.floor(F.log2("n") * 16).alias("step")
    least, total = 0, 0
    for row in sorted(counts.groupBy(step).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            least = row["step"] + 1
            break
    rows = counts.select("word", "n", step).where((F.col("step") >= least) | (F.length("word") == 0)).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return pa.array(rows["word"].to_pylist(), pa.binary()), rows["n"].to_numpy()


def train(texts: DataFrame) -> ClassModel:
    """Learn from all rows of ``texts`` (text); null is an empty text."""
    texts = texts.select("text")
    counts = texts.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    counts = saved(counts.withColumn("id", word_id("word")), "word-counts")
    frequent, frequent_counts = frequent_words(counts, TABLE_WORDS)
    if not len(frequent):
        flat = np.full((CLASSES, CLASSES), -np.log10(CLASSES))
        return ClassModel(counts.withColumn("class", F.lit(0)), 0, 0, frequent, frequent_counts, np.zeros(0, np.int64), flat, np.full(CLASSES, np.log10(PRIOR)), 0)
    classes, frequent_classes, table = learn_classes(texts, frequent)
    counts = saved(counts.join(classes, "id").select("word", "n", "id", "class"), "word-classes")
    inside = np.zeros((CLASSES, 2))
    for row in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        inside[row[0]] = row[1:]
    unseen = int(inside[:, 1].argmax())
    totals = inside[:, 0] + PRIOR * (inside[:, 1] + (np.arange(CLASSES) == unseen))
    table += PRIOR
    return ClassModel(counts, int(inside[:, 0].sum()), int(inside[:, 1].sum()), frequent, frequent_counts, frequent_classes,
                      np.log10(table / table.sum(1, keepdims=True)), np.log10(np.maximum(totals, PRIOR)), unseen)


def score(texts: DataFrame, model: ClassModel) -> DataFrame:
    """``texts`` (text and others) without text, with n_tokens, n_known, base_score and score.

    base_score is the log10 probability by single word counts, score that by classes; null is an empty text.  A text without
    words has the end as its only token.
    """
    others = [c for c in texts.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score", "rare", "row")]
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((model.frequent, model.frequent_counts, model.frequent_classes))
    tables = context.broadcast((model.transitions, model.totals))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, counts, classes), (transitions, totals) = shared.value, tables.value
        # The last one stands for words beyond the table.
        by_count, classes = np.r_[np.log10(counts + PRIOR), 0], np.r_[classes, -1].astype(np.int64)
        # Steps from or to words beyond the table count later.
        steps, shares = np.pad(transitions, (0, 1)), np.r_[totals, 0]
        end = classes[frequent.index(END).as_py()]
        for piece in pieces(batches):
            bounds, known, words, which = in_table(piece["text"], frequent)
            starts, n_tokens = bounds[:-1], np.diff(bounds)
            group = classes[known]
            # Before each text stands the end of another one.
            before, after = np.r_[end, group[:-1]], np.r_[group[1:], CLASSES]
            after[bounds[1:] - 1] = CLASSES
            missing = np.flatnonzero(known < 0)
            ends = np.searchsorted(missing, bounds)
            base = np.add.reduceat(by_count[known], starts)
            path = base + np.add.reduceat(steps[before, group] - shares[group], starts)
            spots = [pa.array(x, pa.int32()) for x in (missing - np.repeat(starts, np.diff(ends)), before[missing], after[missing])]
            rare = pa.StructArray.from_arrays([*spots, words.take(pa.array(which))], ["at", "before", "after", "word"])
            yield pa.RecordBatch.from_pydict({c: piece[c] for c in others} | {
                "n_tokens": n_tokens, "n_known": n_tokens - np.diff(ends), "base_score": base, "score": path,
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)})

    @F.arrow_udf("double")
    def rare_steps(found: pa.Array) -> pa.Array:
        """Sum of what the classes of a text's rare words, in order, add to its score."""
        transitions, totals = tables.value
        rows, sums = found.flatten(), np.zeros(len(found))
        before, after, group = (rows.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("before", "after", "class"))
        # Next to a rare word stands the one before it in the list.
        before = np.where(before < 0, np.r_[0, group[:-1]], before)
        value = transitions[before, group] - totals[group] + np.where((after >= 0) & (after < CLASSES), transitions[group, after % CLASSES], 0)
        np.add.at(sums, np.repeat(np.arange(len(found)), found.value_lengths().to_numpy()), value)
        return pa.array(sums)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*others).schema)
    partial = saved(texts.select(*others, "text").mapInArrow(look_up, f"{kinds}, n_tokens long, n_known long, base_score double, score double, rare array<struct<at:int,before:int,after:int,word:binary>>")
                    .withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    # Words beyond the table: their counts and classes are joined.
    rest = partial.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(model.counts.hint("shuffle_hash"), "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("more"),
        F.array_sort(F.collect_list(F.struct("at", "before", "after", F.coalesce("class", F.lit(model.unseen)).alias("class")))).alias("path"))
    rest = rest.select("row", "more_known", "more", rare_steps("path").alias("steps"))
    more = F.coalesce("more", F.lit(0.0))
    return partial.join(rest, "row", "left").select(
        *others, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more - F.col("n_tokens") * float(np.log10(model.tokens + PRIOR * (model.distinct + 1)))).alias("base_score"),
        (F.col("score") + more + F.coalesce("steps", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is for a model of four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = held_out_part(F.col("doc_id"), 5, 1)
    model = train(documents.where(~held_out))
    scored = score(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

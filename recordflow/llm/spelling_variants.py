"""Group words that are spelled almost alike under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the other.  Every word has pairs of
adjacent characters (grams), and one edit touches at most one of two grams that do not overlap.  So each word chooses two
such pivots among its rarest grams, and near words are found where a pivot meets the rare grams (the prefix) of another word
of fitting length at a fitting position.  What is found is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.storage import saved
from recordflow.session import default_partitions

RUN = re.compile("[a-zA-ZÀ-ÿ]+")
# One misspelling for about so many distinct words of a document.
NOISE = 97
# A prefix holds so many of a word's rarest grams that two of them do not overlap.
PREFIX = 3


def noisy(prefix: int, run: bytes) -> str:
    """The run, without one of its characters if its checksum says so; ``prefix`` is the checksum of what precedes it."""
    h, word = crc32(run, prefix), run.decode()
    if h % NOISE:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words in ``documents`` (doc_id, text) that are long and frequent enough.

    Words are runs of Latin letters with A-Z in lower case.  About one in a hundred distinct words of a document loses a
    character, chosen by a checksum of doc_id and word, which gives every corpus some misspellings to find.
    Null texts have no words, and texts without doc_id are taken as they are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def found() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                # On bytes, lower() knows only ASCII, as wanted here.
                runs = Counter(RUN.findall((text.as_py() or "").encode().lower().decode()))
                if doc is None:
                    counts.update(runs)
                    continue
                start = crc32(b"%d:" % doc)
                for run, n in runs.items():
                    counts[noisy(start, run.encode())] += n
                if len(counts) > 200_000:
                    yield found()
        yield found()

    every = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return every.groupBy("word").agg(F.sum("n").alias("n")).where((F.length("word") >= least_length) & (F.col("n") >= least_count))


def pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Positions of the two grams that do not overlap and are rarest together, of (position, frequency) by position.

    Dynamic programming from left to right: the cheapest way to have chosen one gram, and two, so far.
    """
    one, two = [(float("inf"), -1)], (float("inf"), -1, -1)
    for i, (at, cost) in enumerate(grams):
        # The best single gram among those that end before this one.
        before = max((k for k in range(i) if grams[k][0] + 2 <= at), default=-1) + 1
        two = min(two, (one[before][0] + cost, one[before][1], at))
        one.append(min(one[-1], (cost, at)))
    return list(two[1:])


def letter_bits(word: str) -> int:
    """Which letters the word has, and which more than once, in 64 bits: one edit changes two of them at most."""
    bits = 0
    for letter in word:
        one = 1 << (ord(letter) & 31)
        bits |= one << 32 if bits & one else one
    return bits - (bits >> 63 << 64)


def rare_grams(words: DataFrame) -> DataFrame:
    """Per word: ``prefix``, positions of its rarest grams; ``pivots``, two of them; ``last``, the frequency rank where the
    prefix ends; and ``bits``, its letters."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram")
    # Words are runs of at most 90 different letters, so there are at most 8,100 grams.
    frequencies = words.select(gram).groupBy("gram").agg(F.count("*").alias("n")).collect()
    ranks = words.sparkSession.sparkContext.broadcast(
        {gram: (rank, n) for rank, (gram, n) in enumerate(sorted(frequencies, key=lambda r: (r["n"], r["gram"])))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, prefixes, lasts = [], [], []
            for word in batch["word"].to_pylist():
                found = [ranks.value[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(rank for rank, _ in found)[PREFIX - 1]
                # The last gram may occur again: then all its places belong to the prefix.
                prefix = [i for i, (rank, _) in enumerate(found) if rank <= last]
                prefixes.append(prefix)
                chosen.append(pivots([(i, found[i][1]) for i in prefix]))
                lasts.append(last)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefixes, pa.list_(pa.int32())), pa.array(chosen, pa.list_(pa.int32())),
                                              pa.array(lasts, pa.int32()), pa.array(map(letter_bits, batch["word"].to_pylist()), pa.int64())],
                                             [*batch.schema.names, "prefix", "pivots", "last", "bits"])

    return words.select("word", "n").mapInArrow(choose, "word string, n long, prefix array<int>, pivots array<int>, last int, bits long")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words among ``words`` (word, n), once: a, a_n, b, b_n.

    Of two near words, the one whose prefix ends at the rarer gram has a pivot that the edit leaves alone, and that lies
    in the other's prefix.  If the edit comes after it, both words begin alike up to and with the pivot; if before, they
    end alike from the pivot on.  This and the lengths fix its position in the other word.
    """
    chosen = saved(rare_grams(words), "rare-grams")
    size = F.length("word")

    def parts(position, length):
        """The word up to and with the gram at ``position``, and from there on, for a partner of ``length``."""
        return F.array(F.struct(F.lit("begin").alias("side"), F.substring(F.col("word"), F.lit(1), position + 2).alias("part"), length.alias("size")),
                       F.struct(F.lit("end").alias("side"), F.substring(F.col("word"), position + 1, size).alias("part"), length.alias("size")))

    index = F.flatten(F.transform("prefix", lambda i: parts(i, size)))
    probes = F.flatten(F.transform("pivots", lambda i: F.concat(*[parts(i, size + longer) for longer in (-1, 0, 1)])))
    # Small tables may make many candidates, so their partitions are not merged by size.
    parts_key, spread = ["side", "part", "size"], default_partitions(words.sparkSession)
    a = chosen.select(F.explode(probes).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"), F.col("bits").alias("a_bits"))
    b = chosen.select(F.explode(index).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"), F.col("bits").alias("b_bits"))
    rarer = (F.col("a_last") < F.col("b_last")) | ((F.col("a_last") == F.col("b_last")) & (F.col("a") < F.col("b")))
    met = a.select("key.*", "a", "a_n", "a_last", "a_bits").repartition(spread, *parts_key).join(
        b.select("key.*", "b", "b_n", "b_last", "b_bits").repartition(spread, *parts_key).hint("merge"), parts_key)
    alike = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 2
    return met.where(alike & rarer & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead to, followed to the end.  They must not run in circles.

    Every round doubles the steps that have been followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n), each listed once: form, root, n, n_near, form_n.

    A word's form is its most frequent near word (of equal ones the first in code-point order), if that occurs at least twice
    as often; otherwise null.  ``root`` is where the forms lead from a word, and the word itself if it has none.
    Words have 5 characters or more.
    """
    pairs = saved(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = -F.col("best.less") >= 2 * F.col("n")
    forms = saved(found.select("word", "n_near", F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")), "word-forms")
    return (words.select("word", "n").join(forms, "word", "left").join(last_forms(forms.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def document_word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(saved(word_counts(spark.read.parquet(f"{tables_dir}/documents.parquet")), "word-counts"))

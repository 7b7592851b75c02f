"""Mix sources to target weights, to the word.

Every document gets a random but repeatable key.  Sorted by that key, the documents of a source
form a line of words; the mix takes the line as often as its target allows in full, and then
its beginning up to the exact word at which the target is met.  Where that cut lies
follows from sums per source and key range, so no source ever has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import saved
from recordflow.llm.words import WORD
from recordflow.session import default_partitions

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def text_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): a share of all words by weight.

    Weights repeat over the sources in code point order, null last.  A target above ``most_epochs``
    times its source stops there and the rest is shared again.  The table has one row per source.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(every) - 1) % len(weights)
    most = F.col("source_size") * most_epochs
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn("room", most / F.col("weight"))
    # From the scarcest source on: is its room below the level that those not yet full would share?
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after)
    full = ranked.withColumn("full", F.col("room") <= level)
    rest = (F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), most).otherwise(0)).over(whole)) / F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return full.select("source", "source_size", F.when(F.col("full"), most).otherwise(F.col("weight") * rest).cast("double").alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``documents`` with size, source_size, target and ``taken``: the words the mix takes of each, repeats counted.

    Rows equal in doc_id, source and text cannot be told apart and share what is taken of them evenly.
    Null text counts as empty, a null source as a source of its own.
    """
    slices = 4 * default_partitions(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("size", "source_size", "target", "taken", "mix_key")]
    keyed = documents.select(*columns, text_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("mix_key"))
    piece = F.floor((F.shiftright("mix_key", 1) / float(1 << 62) + 1) / 2 * slices).alias("slice")
    lines = saved(keyed.groupBy("source", piece, "mix_key", "size").agg(F.count("*").alias("copies")), "mixed-keys")
    length = F.col("size") * F.col("copies")
    sums = lines.groupBy("source", "slice").agg(F.sum(length).alias("length"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("length").alias("source_size")), weights, most_epochs)
    budgets = targets.withColumn("epochs", F.floor(F.round("target") / F.col("source_size"))).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    def cut(rows: DataFrame, within: list[str], order: str, amount: Column) -> DataFrame:
        """Of each source, the row in which the rest of its budget ends, and what is then left of it."""
        upto = F.sum(amount).over(Window.partitionBy(*within).orderBy(order))
        return rows.withColumn("left", F.col("rest") - (upto - amount)).where((F.col("left") >= 0) & (F.col("left") < amount))

    ends = cut(sums.join(budgets, sums["source"].eqNullSafe(budgets["source"])).drop(budgets["source"]), ["source"], "slice", F.col("length"))
    ends = ends.select(F.col("source").alias("end_source"), F.col("slice").alias("end_slice"), "source_size", "target", "epochs", F.col("left").alias("rest"))
    inside = lines.join(ends, lines["source"].eqNullSafe(ends["end_source"]) & (lines["slice"] == ends["end_slice"]))
    marks = saved(cut(inside, ["source"], "mix_key", length).select(
        F.col("source").alias("mark_source"), "source_size", "target", "epochs", F.col("mix_key").alias("end_key"),
        F.floor(F.col("left") / F.col("copies")).alias("end_words")), "mix-ends")
    last = F.when(F.col("mix_key") < F.col("end_key"), F.col("size")).when(F.col("mix_key") == F.col("end_key"), F.col("end_words")).otherwise(0)
    mixed = keyed.join(marks, keyed["source"].eqNullSafe(marks["mark_source"]), "left")
    return mixed.select(*columns, "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
                        F.when(F.col("size") > 0, F.col("epochs") * F.col("size") + last).otherwise(0).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix itself, in the columns of ``documents``: texts repeated as often as taken, the last of a source cut at its word."""
    mixed = mix_sources(documents).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = mixed.withColumn("words_kept", F.explode(F.transform(
        F.sequence(F.lit(1), times), lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size")))))
    pattern = F.concat(F.lit(r"\A[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){"), F.col("words_kept").cast("string"), F.lit("}+"))
    text = F.when(F.col("words_kept") == F.col("size"), F.col("text")).otherwise(F.coalesce(F.regexp_substr("text", pattern), F.col("text")))
    return copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of all sources takes of each document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")

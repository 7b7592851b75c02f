"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept, in the columns of the documents table, and is
written as Parquet before the next one reads it.  The last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import language, mixing, near_duplicates, packing, repeated_lines
from recordflow.llm.storage import saved


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (no text, or no letter in it) and fill in the language of those without a label."""
    model = language.train(docs)
    # Without any label there is no language to tell apart, and each text with a letter is in some language.
    if not model[0]:
        return docs.where(language.has_letter(F.col("text")))
    found = language.predict(spark, F.col("text"), model)["lang"]
    return docs.where(language.has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", found))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document already has."""
    cut = repeated_lines.drop_repeated_lines(docs.select("doc_id", "text", "lang", "source"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select("doc_id", "text", "lang", "source", "n_chars")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest doc_id.

    Rows are compared one by one: sources may number their documents alike, or not at all.
    """
    by_id = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = saved(by_id.withColumn("row", F.monotonically_increasing_id()), "rows")
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    copies = saved(found.where("NOT kept").select(F.col("doc_id").alias("row")), "copies")
    return rows.join(copies, "row", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or cut documents so that the sources meet their target weights."""
    return mixing.mixed_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", in_a_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

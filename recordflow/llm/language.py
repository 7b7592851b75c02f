"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters is hashed into a fixed number of buckets.  Training
counts buckets per language on Spark; the resulting matrix of log-probabilities has a fixed
size, is broadcast, and scores texts in numpy as a sparse product: only the buckets that
occur in a text are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
# Longest stretch of text whose n-grams are in memory at once.
STRETCH = 1 << 18


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all character n-grams of the text, one array per order and stretch."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(chars), STRETCH):
        part = chars[at:at + STRETCH + max(ORDERS) - 1]
        for order in ORDERS:
            n = min(STRETCH, len(part) - order + 1)
            if n > 0:
                mixed = np.full(n, order, np.uint32)
                for i in range(order):
                    mixed = (mixed ^ part[i:i + n]) * np.uint32(0x9E3779B1)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame, texts_per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix (bucket, language) of log-probabilities, priors in the last row.

    ``labelled`` has ``text`` and ``lang``; rows lacking either, or any letter, teach nothing.
    At most about ``texts_per_language`` different texts of each language are read, each once and chosen by
    a hash, so training costs the same on any corpus.  Languages are counted on all rows.
    """
    known = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text")
    key = F.xxhash64("text")
    counted = known.groupBy("lang", key.alias("key")).count().groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).collect()
    totals, different = ({r["lang"]: r[c] for r in counted} for c in ("rows", "texts"))
    if not totals:
        return [], np.zeros(((1 << BUCKET_BITS) + 1, 0), np.float32)
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / different[k]))])
    chosen = known.where(F.pmod(key, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                mine = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in gram_buckets(text):
                    mine += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, mine in counts.items():
            met = np.flatnonzero(mine)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(met), "bucket": met.astype(np.int32), "n": mine[met]})

    rows = chosen.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    column = np.array([languages.index(x) for x in rows["lang"].to_pylist()], np.int64)
    matrix[rows["bucket"].to_numpy(), column] = rows["n"].to_numpy()
    matrix[:-1] = np.log(matrix[:-1] + 0.1) - np.log(matrix[:-1].sum(0) + 0.1 * (1 << BUCKET_BITS))
    matrix[-1] = np.log([totals[k] / sum(totals.values()) for k in languages])
    return languages, matrix.astype(np.float32)


def predict(spark: SparkSession, text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Struct (lang, score) for a text column; score is the posterior probability of lang.

    A text that is null or has no letter gets ``und`` and 0; so does every text if no language was learned.
    """
    languages, matrix = model
    if not languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(matrix.T))

    @F.arrow_udf("struct<lang: string, score: double>")
    def posterior(texts: pa.Array) -> pa.Array:
        by_language = shared.value
        found = []
        for text in texts.to_pylist():
            total = by_language[:, -1].astype(np.float64)
            for buckets in gram_buckets(text or ""):
                total += [row.take(buckets).sum(dtype=np.float64) for row in by_language]
            best = int(total.argmax())
            found.append({"lang": languages[best], "score": float(1 / np.exp(total - total[best]).sum())})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.when(has_letter(text), posterior(text)).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def held_out_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept out of training: a fixed share, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = held_out_part(F.col("doc_id"), 4, 2)
    model = train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predict(spark, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

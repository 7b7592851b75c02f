"""Records to word occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import split_words


def word_occurrences(records: DataFrame, lower: bool = True, splitter=split_words,
                     keep=("partition_id", "log_offset", "key"),
                     word_col: str = "word") -> DataFrame:
    """One row per word of each record's value: ``keep`` columns, ``pos``, word.

    With ``lower`` the value is lower-cased before it is split (case mapping
    can change length and introduce separators, so the order matters).  A
    null value gives no rows.
    """
    cols = [c for c in keep if c in records.columns]
    # Lower-case once in a projection; the splitter refers to the result
    # several times.
    text = records.select(*cols, (F.lower("value") if lower else F.col("value")).alias("_text"))
    return text.select(*cols, F.posexplode(splitter(F.col("_text"))).alias("pos", word_col))

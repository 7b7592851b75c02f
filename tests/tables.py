"""Write small made-up topic tables for job tests."""

import datetime as dt

from recordflow.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 11, 1)


def text_rows(pairs, partition=0, start=0):
    """(key, value) pairs as text_records rows with consecutive offsets."""
    return [("text.input", partition, start + i, T0 + dt.timedelta(seconds=i), k, v)
            for i, (k, v) in enumerate(pairs)]


def write_table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")
    return folder

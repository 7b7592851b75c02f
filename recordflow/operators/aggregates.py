"""Keyed aggregates: grouping, counting, latest value, and sketches.

All aggregates here combine map-side before the shuffle (partial
aggregation), so a key that holds a large share of the records costs one
partial row per input partition, not one row per record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.tables import LOG_ORDER


def count_by_key(df: DataFrame, key_col: str = "key", count_col: str = "count",
                 skip_null_keys: bool = True) -> DataFrame:
    """64-bit count of records per key, repeats included."""
    if skip_null_keys:
        df = df.where(F.col(key_col).isNotNull())
    return df.groupBy(key_col).agg(F.count(F.lit(1)).alias(count_col))


def latest_struct(order=LOG_ORDER, payload=("value",)) -> Column:
    """``max(struct(order..., payload...))``: the payload of the last row in order."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    return F.max(F.struct(*fields))


def latest_by_key(df: DataFrame, key_col: str = "key", value_col: str = "value",
                  order=LOG_ORDER, keep_position: bool = False) -> DataFrame:
    """Last value per key in log order; the last write wins.

    Order is an explicit column list (log offset, then partition), never
    arrival, so shuffled input gives the same table.  Null keys are skipped.
    With ``keep_position`` the winner's order columns are returned too.
    """
    agg = (df.where(F.col(key_col).isNotNull())
             .groupBy(key_col).agg(latest_struct(order, (value_col,)).alias("_w")))
    cols = [F.col(key_col), F.col(f"_w.{value_col}").alias(value_col)]
    if keep_position:
        cols += [F.col(f"_w.o{i}").alias(c) for i, c in enumerate(order)]
    return agg.select(*cols)


def count_min_estimates(df: DataFrame, item_col: str, eps: float = 0.001,
                        delta: float = 0.001, estimate_col: str = "estimate") -> DataFrame:
    """Count-min sketch estimate of every item's count.

    The sketch has ``depth = ceil(ln(1/delta))`` rows of ``width =
    ceil(e/eps)`` counters; each item adds 1 to one counter per row, chosen
    by a seeded 64-bit hash.  The sketch is built by a partial aggregate
    whose size is fixed by ``eps`` and ``delta`` (never by the data), so it
    is broadcast back to look up each distinct item's counters.  An estimate
    is never below the true count and, with probability ``1 - delta`` per
    item, at most ``eps`` times the total count above it.  The item set is
    exact.
    """
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    item = F.col(item_col)
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")

    # Equal items are added up first, so the sketch is fed once per item and not once per occurrence.
    cells = (df.groupBy(item).agg(F.count(F.lit(1)).alias("_own")).select(item, "_own", rows)
             .withColumn("_cell", F.pmod(F.xxhash64("_row", item), F.lit(width))))
    # At most depth * width rows, fixed by eps and delta, never by the data.
    sketch = F.broadcast(cells.groupBy("_row", "_cell").agg(F.sum("_own").alias("_n")))
    # Items stay partitioned by item through the broadcast lookup, so taking
    # the minimum per item needs no further shuffle.  A counter holds at least the
    # item's own count; naming it lets both uses of the counts share one shuffle.
    return (cells.join(sketch, ["_row", "_cell"])
            .groupBy(item_col)
            .agg(F.min(F.greatest("_n", "_own")).cast("bigint").alias(estimate_col)))


def top_k(df: DataFrame, group_cols, order_cols, k: int, buckets: int = 64,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order_cols`` (Columns, e.g. descending).

    Two levels, so no task ranks a whole group: rows are first ranked within
    ``(group, hash bucket)`` and cut to ``k``; the survivors (at most
    ``buckets * k`` per group) are ranked within the group.  Ties are broken
    by the order columns as given, so list a unique column last.
    """
    groups = [F.col(c) for c in group_cols]
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c not in group_cols]), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
               .withColumn("_r", F.row_number().over(
                   Window.partitionBy(*groups, F.col("_bucket")).orderBy(*order_cols)))
               .where(F.col("_r") <= k).drop("_bucket", "_r"))
    return (first.withColumn(rank_col, F.row_number().over(
                Window.partitionBy(*groups).orderBy(*order_cols)))
            .where(F.col(rank_col) <= k))

"""Order-dependent per-key operators that stay balanced under hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, and one key may hold a third of a topic.  These operators cut the
rows into slices that are contiguous in the log order, compute each slice
locally per ``(slice, key)``, and stitch slices together with a small
per-``(slice, key)`` table whose windows see at most one row per slice.  No
task ever holds more than one slice of one key.

Slices come from approximate quantiles of the leading order column: a list of
``n - 1`` cut points (bounded by the slice count) is computed once, and each
row's slice is a pure function of its own value.  Every branch of the plan,
and every retried task, therefore agrees on the slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import default_partitions

SLICE = "_slice"


def cut_points(source: DataFrame, col: str, slices: int) -> list[int]:
    """``slices - 1`` integer cut points splitting ``col`` into equal-count ranges."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    qs = source.select(F.col(col).cast("double").alias("_q")).approxQuantile(
        "_q", probs, 1.0 / (4 * slices))
    return sorted({int(math.ceil(q)) for q in qs})


def with_slice(df: DataFrame, col: str, cuts: list[int]) -> DataFrame:
    """Add the index of the range ``col`` falls in: the number of cut points at or below it (null: 0).

    The cut points are an array searched in place, so the plan stays as small
    with tens of thousands of slices as with eight.
    """
    if not cuts:
        return df.withColumn(SLICE, F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="_at", outputCol=SLICE)
    placed = ranges.transform(df.withColumn("_at", F.col(col).cast("double")))
    return placed.withColumn(SLICE, F.coalesce(F.col(SLICE).cast("int"), F.lit(0))).drop("_at")


def _whole_row_extreme(local: DataFrame, fn, lead_fields: list, skip: Sequence[str]):
    """``fn(struct(lead_fields..., every other column))``.

    The side tables are aggregated from the same windowed rows as the main
    output.  Carrying every column in the aggregate's struct keeps the
    optimizer from pruning the side branch's columns, so both branches keep
    one identical subtree and the rows are shuffled once (the exchange is
    reused).  The side table has one row per slice, or per slice and key.
    """
    rest = [F.col(c).alias(f"_p_{c}") for c in local.columns if c not in skip]
    return fn(F.struct(*lead_fields, *rest))


def _sliced(df: DataFrame, order: Sequence[str], slices: int | None,
            cuts_from: DataFrame | None) -> DataFrame:
    n = slices or default_partitions(df.sparkSession)
    cuts = cut_points(cuts_from if cuts_from is not None else df, order[0], n)
    return with_slice(df, order[0], cuts)


def _without_copies(t: DataFrame, key: str | None, order: Sequence[str]) -> DataFrame:
    """Cluster rows by (slice[, key]) and drop copies there.

    Copies of a row share its key and its order columns, hence its slice, so
    they meet in the partition the window needs anyway: copy removal costs no
    shuffle of its own.
    """
    part = [SLICE] + ([key] if key else [])
    return _clustered(t, key).dropDuplicates(part + list(order))


def _clustered(t: DataFrame, key: str | None) -> DataFrame:
    """Cluster rows by (slice[, key]).

    With a key, hashing spreads the many (slice, key) pairs evenly.  By slice
    alone there are only as many groups as partitions, and hashing would
    leave some tasks with several slices and others empty; range
    partitioning on the slice index gives each task about one slice.
    Results depend only on slice values, never on where a slice is placed.
    """
    if key:
        return t.repartition(SLICE, key)
    n = t.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return t.repartitionByRange(int(n), SLICE)


def running_count(df: DataFrame, key: str, order: Sequence[str], count_col: str = "count",
                  base: DataFrame | None = None, slices: int | None = None,
                  cuts_from: DataFrame | None = None, drop_copies: bool = False) -> DataFrame:
    """Add ``count_col``: 1 plus the number of earlier rows of the same key in ``order``.

    ``order`` must be unique per row, its first column numeric, and ``key``
    non-null.  Per key the counts are 1..n without gaps.  ``base`` (columns:
    key, earlier total) adds an earlier total per key, as when a stream
    continues from its previous batch; it meets only the small per-slice
    table.  ``cuts_from`` is a cheaper frame with the same leading order
    column to take slice cut points from (default: ``df``).  With
    ``drop_copies``, rows equal in key and order columns count once.
    """
    t = _sliced(df, order, slices, cuts_from)
    if drop_copies:
        t = _without_copies(t, key, order)
    local = t.withColumn("_local", F.row_number().over(
        Window.partitionBy(SLICE, key).orderBy(*order)))
    if drop_copies:
        # Sizes come from the windowed rows: both branches then share one
        # subtree, so the rows (and their copy removal) are shuffled once.
        last = _whole_row_extreme(local, F.max, [F.col("_local").alias("n")], (SLICE, key))
        sizes = local.groupBy(SLICE, key).agg(last.alias("_last")).select(
            SLICE, key, F.col("_last.n").alias("_n"))
    else:
        # A map-side partial count shuffles only one row per (slice, key) and
        # input split: cheaper than sorting the rows a second time.
        sizes = t.groupBy(SLICE, key).agg(F.count(F.lit(1)).alias("_n"))
    prior = sizes.select(
        SLICE, key,
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy(SLICE)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_prior"))
    if base is not None:
        prior = (prior.join(base.select(F.col(base.columns[0]).alias(key),
                                        F.col(base.columns[1]).alias("_base")), key, "left")
                 .select(SLICE, key, (F.col("_prior") + F.coalesce("_base", F.lit(0))).alias("_prior")))
    return (local.join(prior, [SLICE, key])
                 .withColumn(count_col, (F.col("_prior") + F.col("_local")).cast("bigint"))
                 .drop(SLICE, "_local", "_prior"))


def neighbour_in_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                     direction: str = "next", prefix: str | None = None,
                     slices: int | None = None, cuts_from: DataFrame | None = None,
                     drop_copies: bool = False) -> DataFrame:
    """Add, per row, the ``cols`` of the next (or previous) row of the same key.

    Like ``lead``/``lag`` over ``Window.partitionBy(key).orderBy(order)``, null
    when there is no such row, but balanced under hot keys.  ``order`` must be
    unique per row, its first column numeric, and ``key`` non-null.  New
    columns are ``<prefix><col>``.  With ``drop_copies``, rows equal in key and
    order columns are one row.
    """
    nxt = direction == "next"
    prefix = prefix if prefix is not None else ("next_" if nxt else "prev_")
    shift = F.lead if nxt else F.lag
    t = _sliced(df, order, slices, cuts_from)
    if drop_copies:
        t = _without_copies(t, key, order)
    w = Window.partitionBy(SLICE, key).orderBy(*order)
    local = t.withColumn("_has", shift(F.lit(1)).over(w).isNotNull())
    for i, c in enumerate(cols):
        local = local.withColumn(f"_l{i}", shift(F.col(c)).over(w))
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(cols)]
    # Edges come from the windowed rows, so both branches share one shuffle.
    edge = _whole_row_extreme(local, F.min if nxt else F.max, fields, (SLICE, key))
    edges = local.groupBy(SLICE, key).agg(edge.alias("_edge"))
    bridge = edges.select(SLICE, key, shift("_edge").over(
        Window.partitionBy(key).orderBy(SLICE)).alias("_bridge"))
    out = local.join(bridge, [SLICE, key])
    for i, c in enumerate(cols):
        out = out.withColumn(prefix + c, F.when(F.col("_has"), F.col(f"_l{i}"))
                             .otherwise(F.col(f"_bridge.v{i}")))
    return out.drop(SLICE, "_has", "_bridge", *[f"_l{i}" for i in range(len(cols))])


def with_sequence(df: DataFrame, order: Sequence[str], seq_col: str = "seq",
                  slices: int | None = None, cuts_from: DataFrame | None = None,
                  drop_copies: bool = False) -> DataFrame:
    """Add ``seq_col``: the 0-based place of each row in the global ``order``.

    Each row's place within its slice, plus the number of rows in earlier
    slices, is its global place.  The slice-size table has one row per slice,
    a bound set by the slice count, so it is broadcast.  ``order`` must be
    unique per row and its first column numeric.  With ``drop_copies``, rows
    equal in the order columns are one row.
    """
    t = _sliced(df, order, slices, cuts_from)
    t = _without_copies(t, None, order) if drop_copies else _clustered(t, None)
    local = t.withColumn("_local", F.row_number().over(Window.partitionBy(SLICE).orderBy(*order)))
    last = _whole_row_extreme(local, F.max, [F.col("_local").alias("n")], (SLICE,))
    sizes = local.groupBy(SLICE).agg(last.alias("_last")).select(SLICE, F.col("_last.n").alias("_n"))
    starts = sizes.select(
        SLICE,
        F.coalesce(F.sum("_n").over(Window.orderBy(SLICE)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    return (local.join(F.broadcast(starts), SLICE)
                 .withColumn(seq_col, (F.col("_start") + F.col("_local") - 1).cast("bigint"))
                 .drop(SLICE, "_local", "_start"))


def running_sum(df: DataFrame, key: str, order: Sequence[str], value_col: str,
                out_col: str, slice_expr: Column | None = None, slices: int | None = None,
                cuts_from: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the key's rows up to this one in ``order``.

    Balanced like :func:`running_count`.  ``slice_expr`` may give the slice
    directly when the order column is dense, e.g. ``floor(batch_id / 1024)``;
    otherwise slices come from quantile cut points.
    """
    if slice_expr is not None:
        t = df.withColumn(SLICE, slice_expr)
    else:
        t = _sliced(df, order, slices, cuts_from)
    local = t.withColumn("_local", F.sum(value_col).over(
        Window.partitionBy(SLICE, key).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)))
    last = _whole_row_extreme(local, F.max, [F.col("_local").alias("n")], (SLICE, key))
    sizes = local.groupBy(SLICE, key).agg(last.alias("_last")).select(
        SLICE, key, F.col("_last.n").alias("_n"))
    prior = sizes.select(
        SLICE, key,
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy(SLICE)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_prior"))
    return (local.join(prior, [SLICE, key])
                 .withColumn(out_col, (F.col("_prior") + F.col("_local")).cast("bigint"))
                 .drop(SLICE, "_local", "_prior"))


def running_max_before(df: DataFrame, key: str, order: Sequence[str], value_col: str,
                       out_col: str, slices: int | None = None,
                       cuts_from: DataFrame | None = None, drop_copies: bool = False) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among the key's strictly earlier rows.

    Null for a key's first row.  Balanced like :func:`running_count`: the max
    over earlier rows of the same slice, combined with the max of each earlier
    slice of the key.  With ``drop_copies``, rows equal in key and order
    columns are one row.
    """
    t = _sliced(df, order, slices, cuts_from)
    if drop_copies:
        t = _without_copies(t, key, order)
    local = t.withColumn("_local", F.max(value_col).over(
        Window.partitionBy(SLICE, key).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)))
    top = _whole_row_extreme(local, F.max, [F.col(value_col).alias("m")], (SLICE, key))
    tops = local.groupBy(SLICE, key).agg(top.alias("_top")).select(
        SLICE, key, F.col("_top.m").alias("_m"))
    prior = tops.select(
        SLICE, key,
        F.max("_m").over(Window.partitionBy(key).orderBy(SLICE)
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    return (local.join(prior, [SLICE, key])
                 .withColumn(out_col, F.greatest("_local", "_prior"))
                 .drop(SLICE, "_local", "_prior"))

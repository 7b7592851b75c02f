"""Stateless record operators: map, flat-map, branch, route and peek.

All keep the record's other columns (topic, partition_id, log_offset, ...)
and run inside one stage with no shuffle, batch or streaming alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def map_values(df: DataFrame, expr, value_col: str = "value") -> DataFrame:
    """One record in, one out: replace the value with ``expr(value)``; key unchanged.

    ``expr`` is a function of the value column, or a ready Column.
    """
    new = expr(F.col(value_col)) if callable(expr) else expr
    return df.withColumn(value_col, new)


def flat_map_values(df: DataFrame, array_expr, value_col: str = "value",
                    out_col: str = "value", pos_col: str = "pos") -> DataFrame:
    """One record in, zero or more out, in order, each keeping the parent's columns.

    ``array_expr`` maps the value column to an array (or is a ready Column).
    ``pos_col`` is the 0-based place of the element in its parent; a null
    array gives no rows.
    """
    arr = array_expr(F.col(value_col)) if callable(array_expr) else array_expr
    keep = [c for c in df.columns if c not in (value_col, out_col, pos_col)]
    return df.select(*keep, F.posexplode(arr).alias(pos_col, out_col))


def branch_column(branches: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first predicate a row matches, or null when none does.

    A null predicate result counts as no match.
    """
    out = None
    for name, pred in branches:
        out = F.when(pred, F.lit(name)) if out is None else out.when(pred, F.lit(name))
    return out


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]],
           name_col: str = "branch") -> DataFrame:
    """Send each record to the first matching predicate; drop records matching none.

    Branches are disjoint by construction: a record goes only to the first
    predicate it satisfies, even when later ones match too.
    """
    return (df.withColumn(name_col, branch_column(branches))
              .where(F.col(name_col).isNotNull()))


def route(df: DataFrame, branches: Sequence[tuple[str, Column]],
          targets: dict, value_col: str = "value", topic_col: str = "topic",
          name_col: str = "branch") -> DataFrame:
    """Branch records, then give each branch its own value function and topic.

    ``targets`` maps a branch name to ``(value_fn, topic)``.  The result has a
    ``topic`` column, so one write can feed every destination in one pass.
    """
    routed = branch(df, branches, name_col)
    value = None
    topic = None
    for name, (fn, dest) in targets.items():
        cond = F.col(name_col) == name
        v = fn(F.col(value_col))
        value = F.when(cond, v) if value is None else value.when(cond, v)
        topic = F.when(cond, F.lit(dest)) if topic is None else topic.when(cond, F.lit(dest))
    return routed.withColumn(value_col, value).withColumn(topic_col, topic)


def peek(df: DataFrame, name: str | Observation, *metrics: Column) -> DataFrame:
    """Watch records without changing them by collecting in-flight metrics.

    Pass an :class:`Observation` on a batch frame (read its ``.get`` after an
    action); on a stream pass a name and read ``lastProgress`` observed
    metrics.  Metrics are aggregate Columns, e.g. ``F.count(F.lit(1))``.
    """
    return df.observe(name, *metrics)

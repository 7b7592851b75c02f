"""User folds over each key's records in log order, computed in parallel even within one key.

A fold reduces records to a summary and can join the summaries of two neighbouring stretches of the log.  The
log is cut into slices: every slice of a key is folded by itself, then the few summaries of a key are joined in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordered import SLICE, cut_points, with_slice
from recordflow.operators.steps import step_results
from recordflow.session import default_partitions


@dataclass(frozen=True)
class Fold:
    """``summary`` is the schema of a summary, a tuple.

    ``add(summary or None, record)`` takes in the next record, a named tuple of the input columns; ``join(earlier, later)`` puts two
    summaries together, so that joining equals folding all their records one after another.
    """
    summary: str
    add: Callable[[tuple | None, tuple], tuple]
    join: Callable[[tuple, tuple], tuple]


def fold_by_key(records: DataFrame, fold: Fold, keys: Sequence[str], order: Sequence[str] = ("log_offset",), slices: int | None = None) -> DataFrame:
    """``keys`` and the summary of all records of each key.

    Null keys make a group of their own.  ``order`` starts with a number; rows equal in ``keys`` and ``order`` are one record.
    """
    cuts = cut_points(records, order[0], slices or default_partitions(records.sparkSession))
    sliced = with_slice(records, order[0], cuts).withColumnRenamed(SLICE, "stretch").withColumn("group", F.struct(*keys)).drop(*(k for k in keys if k not in order))
    parts = step_results(sliced, lambda record, summary: ((), fold.add(summary, record)), "none int", fold.summary, ["stretch", "group"], order)
    parts = parts.where("left IS NOT NULL").select("left.*")

    def join(part: tuple, summary: tuple | None) -> tuple:
        return (), tuple(part[2:]) if summary is None else fold.join(summary, tuple(part[2:]))

    whole = step_results(parts, join, "none int", fold.summary, ["group"], ["stretch"])
    return whole.where("left IS NOT NULL").select("left.*").select("group.*", *parts.columns[2:])

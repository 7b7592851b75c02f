"""User code that goes through the records of each key in log order, with a state of its own.

A step is a function ``(record, state) -> (rows, state)``.  ``record`` is a named tuple of the input columns, ``state`` a
tuple or None for a key that is new or has none.  It returns the rows to emit and the state for the key's next record.
The same step runs on a table (:func:`run_step`) and on a stream (:func:`recordflow.streaming.steps.step_stream`).

Records are sorted by key and position and stream through the step in batches.  Only one batch and one state are in
memory, so a key may hold any share of the records; its records are taken one after another, as the step demands.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step = Callable[[tuple, tuple | None], tuple[Iterable[tuple], tuple | None]]


def step_results(records: DataFrame, step: Step, output: str, state: str, keys: Sequence[str], order: Sequence[str] = ("log_offset",),
                 states: DataFrame | None = None) -> DataFrame:
    """What ``step`` emits, and the state that it leaves for every key.

    ``output`` and ``state`` are the schemas of emitted rows and of the state.  Each row has either ``out``, an emitted row, or ``left``:
    ``keys`` and the state after the key's last record.  ``states`` (``keys`` and the columns of ``state``) holds earlier states.
    A record with a null among its keys has no state: the step sees it with None, and what it leaves is forgotten.  Rows equal in ``keys``
    and ``order`` are copies of one record.
    """
    keys, columns, fields = list(keys), records.columns, StructType.fromDDL(state).names
    held = records.withColumn("_state", F.lit(None).cast(f"struct<{state}>"))
    if states is not None:
        held = held.unionByName(states.select(*keys, F.struct(*fields).alias("_state")), allowMissingColumns=True)
    left = StructType([records.schema[k] for k in keys] + StructType.fromDDL(state).fields)
    result = StructType().add("out", StructType.fromDDL(output)).add("left", left)
    arrow = to_arrow_schema(result)
    record_type, names = namedtuple("Record", columns), StructType.fromDDL(output).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = at = now = None
        started = False
        for batch in batches:
            out, states_left = [], []
            rows = zip(*(batch[c].to_pylist() for c in columns)) if columns else ()
            for record, before in zip(map(record_type._make, rows), batch["_state"].to_pylist()):
                this = tuple(getattr(record, k) for k in keys)
                if not started or this != key:
                    if now is not None:
                        states_left.append((*key, *now))
                    key, at, now, started = this, None, None, True
                if before is not None:
                    now = tuple(before.values())
                    continue
                place = tuple(getattr(record, c) for c in order)
                if place != at:
                    at = place
                    rows_out, now = step(record, now)
                    out.extend(rows_out)
                    if None in key:
                        now = None
            yield batch_of(out, states_left)
        if now is not None:
            yield batch_of([], [(*key, *now)])

    def batch_of(out: list[tuple], states_left: list[tuple]) -> pa.RecordBatch:
        rows = chain(({"out": dict(zip(names, r)), "left": None} for r in out), ({"out": None, "left": dict(zip(left.names, r))} for r in states_left))
        return pa.RecordBatch.from_pylist(list(rows), arrow)

    # Records without a key need not meet, so they are spread by position.  Earlier states have none, and sort before their key's records.
    no_key = F.when(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)), F.col(order[0]))
    return held.repartition(*keys, no_key).sortWithinPartitions(*keys, *order).mapInArrow(run, result)


def run_step(records: DataFrame, step: Step, output: str, state: str, keys: Sequence[str], order: Sequence[str] = ("log_offset",)) -> DataFrame:
    """The rows that ``step`` emits for a table of records, all keys starting without a state."""
    return step_results(records, step, output, state, keys, order).where("out IS NOT NULL").select("out.*")

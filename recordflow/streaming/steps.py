"""The per-key user code of :mod:`recordflow.operators.steps` on a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.steps import Step, step_results
from recordflow.sources.keyed_tables import read_before, write_changes
from recordflow.sources.sinks import read_output, write_changelog
from recordflow.streaming.jobs import StreamSource, checkpoint_of, run_stream


def step_stream(spark: SparkSession, source: StreamSource, root: str, step: Step, output: str, state: str, keys: Sequence[str],
                order: Sequence[str] = ("log_offset",), name: str = "step"):
    """Run ``step`` over a stream; :func:`read_steps` reads what it emits.

    A micro-batch looks up the states of its own keys as they were committed by the batch before, and writes what the step emits
    and the states it leaves together.  A restart, or a second attempt at a batch, goes on from the same states.
    """
    base = root.rstrip("/")

    def batch(records: DataFrame, batch_id: int):
        session = records.sparkSession
        held = ", ".join(f"`{k}` {records.schema[k].dataType.simpleString()}" for k in keys) + f", {state}"
        records = records.persist()
        states = read_before(session, f"{base}/state", held, keys, batch_id, records.select(*keys).distinct())
        results = step_results(records, step, output, state, keys, order, states)
        write_changelog(results, f"{base}/steps", batch_id)
        written = session.read.schema(results.schema).parquet(f"{base}/steps/batch_id={batch_id}")
        write_changes(written.where("left IS NOT NULL").select("left.*"), f"{base}/state", batch_id, keys)
        records.unpersist()

    stream = source.read(spark).writeStream.option("checkpointLocation", checkpoint_of(root)).foreachBatch(batch)
    return run_stream(stream, name, source.every)


def read_steps(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The rows that a :func:`step_stream` under ``root`` has emitted so far; ``output`` is their schema."""
    rows = read_output(spark, f"{root.rstrip('/')}/steps", f"out struct<{output}>")
    return rows.where(F.col("out").isNotNull()).select("out.*")

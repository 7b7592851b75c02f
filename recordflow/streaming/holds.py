"""A keyed table's updates as a calmer stream: a key's updates are held back for a while, and only the last goes out.

Every topic partition has a clock, the latest creation time among its records so far.  A key's first write opens a hold; writes
join it until the clock has moved on by the hold time, and then the last of them is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordered import running_max_before
from recordflow.operators.steps import Step, step_results
from recordflow.sources.keyed_tables import read_before, read_version, write_changes
from recordflow.sources.sinks import read_output, write_changelog
from recordflow.streaming.jobs import StreamSource, checkpoint_of, run_stream

HELD = "log_offset bigint, value string, first_offset bigint, merged bigint"
HOLD = f"partition_id int, key string, {HELD}"
STATE = f"{HELD}, opened bigint, published boolean"
CLOCKS = "partition_id int, clock bigint"
KEYS = ("partition_id", "key")


def hold_step(hold_micros: int) -> Step:
    """Joins a write to its key's open hold, or emits that hold and opens a new one."""
    def step(record: tuple, hold: tuple | None) -> tuple:
        if hold is not None and record.clock < hold[4] + hold_micros:
            return (), (record.log_offset, record.value, hold[2], hold[3] + 1, hold[4], False)
        done = () if hold is None or hold[5] else ((record.partition_id, record.key, *hold[:4]),)
        return done, (record.log_offset, record.value, record.log_offset, 1, record.clock, False)

    return step


def merge_updates_stream(spark: SparkSession, source: StreamSource, root: str, hold_seconds: float = 3600):
    """Publish each hold's last update once its time is over; :func:`read_holds` also lists those still open.

    Holds and clocks are committed with every micro-batch, so a restart goes on with them.
    """
    base, hold = root.rstrip("/"), int(hold_seconds * 1_000_000)
    held_schema = f"partition_id int, key string, {STATE}"

    def batch(records: DataFrame, batch_id: int):
        session = records.sparkSession
        records = records.select("partition_id", "log_offset", "key", "value", F.unix_micros("created_at").alias("_created")).persist()
        clocks = read_before(session, f"{base}/clocks", CLOCKS, ["partition_id"], batch_id)
        # A partition's clock at each record: the latest time in earlier batches, before the record, and its own.
        timed = (running_max_before(records, "partition_id", ("log_offset",), "_created", "_before").join(clocks, "partition_id", "left")
                 .select("partition_id", "log_offset", "key", F.upper("value").alias("value"), F.greatest("_created", "_before", "clock").alias("clock")))
        writes = timed.where("key IS NOT NULL AND value IS NOT NULL")
        states = read_before(session, f"{base}/holds", held_schema, KEYS, batch_id, writes.select(*KEYS).distinct())
        results = step_results(writes, hold_step(hold), HOLD, STATE, KEYS, states=states)
        write_changelog(results, f"{base}/steps", batch_id)
        results = session.read.schema(results.schema).parquet(f"{base}/steps/batch_id={batch_id}")
        write_changes(records.groupBy("partition_id").agg(F.max("_created").alias("_now")).join(clocks, "partition_id", "left")
                      .select("partition_id", F.greatest("_now", "clock").alias("clock")), f"{base}/clocks", batch_id, ["partition_id"])
        # Holds whose time is over are published, whether or not their key was written again.
        left = results.where("left IS NOT NULL").select("left.*")
        waiting = read_before(session, f"{base}/holds", held_schema, KEYS, batch_id).where("NOT published").join(left, list(KEYS), "left_anti")
        now = read_version(session, f"{base}/clocks", CLOCKS, ["partition_id"], batch_id)
        over = F.col("clock") >= F.col("opened") + hold
        known = left.withColumn("_new", F.lit(True)).unionByName(waiting.withColumn("_new", F.lit(False))).join(now, "partition_id")
        changed = known.where(F.col("_new") | over).withColumn("published", over).drop("_new", "clock").persist()
        fields = [c.split()[0] for c in HOLD.split(", ")]
        emitted = results.where("out IS NOT NULL").select("out.*").select(fields)
        write_changelog(emitted.union(changed.where("published").select(fields)), f"{base}/updates", batch_id)
        write_changes(changed, f"{base}/holds", batch_id, KEYS)
        changed.unpersist()
        records.unpersist()

    stream = source.read(spark).writeStream.option("checkpointLocation", checkpoint_of(root)).foreachBatch(batch)
    return run_stream(stream, "merge_updates", source.every)


def read_holds(spark: SparkSession, root: str) -> DataFrame:
    """All holds so far: those published and those still open."""
    base = root.rstrip("/")
    still_open = read_version(spark, f"{base}/holds", f"partition_id int, key string, {STATE}", KEYS).where("NOT published")
    published = read_output(spark, f"{base}/updates", HOLD)
    return published.unionByName(still_open.select(published.columns)).select("partition_id", "log_offset", "key", "value", "first_offset", "merged")

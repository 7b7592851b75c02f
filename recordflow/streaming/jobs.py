"""Streaming jobs over topic folders.

Each job reads a topic folder as a stream with its declared schema, keeps its
progress and operator state in ``<root>/_checkpoint``, and writes under
``<root>``.  A restart with the same root resumes after the last committed
micro-batch and reads only new files.  Record copies are dropped by
record identity, so a copy that arrives in a later micro-batch is still dropped.

Sinks: plain appends go to the file sink (exactly once).  Changelogs are
written from ``foreachBatch`` into per-batch folders that a retried batch
overwrites, and keyed state as versions that it replaces, so retries never duplicate.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from recordflow.functions.text import format_line
from recordflow.operators.aggregates import latest_by_key, latest_struct
from recordflow.operators.ordered import running_count
from recordflow.operators.state import replaced_values
from recordflow.operators.words import word_occurrences
from recordflow.plans.routing_jobs import parity_metrics, route_records
from recordflow.sources.schemas import COUNTS_OUT, TEXT_COPY, TEXT_WORDS
from recordflow.sources.keyed_tables import read_before, read_version, write_changes
from recordflow.sources.sinks import read_output, write_changelog, write_lines
from recordflow.sources.tables import LOG_ORDER, distinct_records, read_topic
from recordflow.streaming.copies import without_copies

TABLE_SCHEMA = "key string, value string, partition_id int, log_offset bigint"
TOTALS_SCHEMA = "word string, count bigint"


@dataclass
class StreamSource:
    """Where a job reads and how it runs.

    ``path`` is a folder of Parquet files, optionally narrowed by a file-name
    ``glob``; ``max_files_per_trigger`` bounds one micro-batch.  By default a
    job processes every available file and stops (rerun it to resume); with
    ``every`` (e.g. ``"30 seconds"``) it keeps running, one micro-batch per
    interval, and the job returns the running query.
    """
    path: str
    table: str = "text_records"
    glob: str | None = None
    max_files_per_trigger: int | None = None
    dedupe: bool = True
    every: str | None = None

    def read(self, spark: SparkSession, dedupe: bool | None = None, aggregated: bool = False) -> DataFrame:
        """The stream; copies dropped unless ``dedupe`` (default: the source's) is off (see :func:`each_once`)."""
        df = read_topic(spark, self.path, self.table, streaming=True, glob=self.glob,
                        max_files_per_trigger=self.max_files_per_trigger)
        keep_one = self.dedupe if dedupe is None else dedupe
        return each_once(df, aggregated) if keep_one else df


def each_once(stream: DataFrame, aggregated: bool = False) -> DataFrame:
    """The stream without copies of records.

    Spark allows no other stateful step before an aggregate that publishes its updates than its own removal of
    duplicates, so a stream that is ``aggregated`` so keeps one entry per record.  All others keep one bit per offset.
    """
    return distinct_records(stream) if aggregated else without_copies(stream)


def checkpoint_of(root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoint"


def run_stream(writer, name: str, every: str | None = None):
    """Start the stream.  Without ``every``: process every available file,
    then stop.  With it: keep running, one micro-batch per interval."""
    if every:
        return writer.queryName(name).trigger(processingTime=every).start()
    q = writer.queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _append_files(df: DataFrame, root: str, sub: str, name: str, partition_by=None,
                  every: str | None = None):
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", f"{root.rstrip('/')}/{sub}")
         .option("checkpointLocation", checkpoint_of(root)))
    if partition_by:
        w = w.partitionBy(partition_by)
    return run_stream(w, name, every)


# -- stateless jobs ---------------------------------------------------------

def copy_stream(spark: SparkSession, source: StreamSource, root: str):
    """Copy every record to the copy topic folder, exactly once."""
    recs = source.read(spark).select(F.lit(TEXT_COPY).alias("topic"), "partition_id",
                                     "log_offset", "created_at", "key", "value")
    return _append_files(recs, root, TEXT_COPY, "copy_records", every=source.every)


def uppercase_stream(spark: SparkSession, source: StreamSource, root: str):
    """Upper-case every value into the copy topic folder."""
    recs = source.read(spark).select("partition_id", "log_offset", "created_at", "key",
                                     F.upper("value").alias("value"))
    return _append_files(recs, root, TEXT_COPY, "uppercase_values", every=source.every)


def split_stream(spark: SparkSession, source: StreamSource, root: str):
    """One record per word into the words topic folder."""
    occ = word_occurrences(source.read(spark), lower=False).select(
        "partition_id", "log_offset", "key", "pos", "word")
    return _append_files(occ, root, TEXT_WORDS, "split_lines", every=source.every)


def route_parity_stream(spark: SparkSession, source: StreamSource, root: str):
    """Route by parity into one ``topic=`` folder per branch, in one pass.

    Seen / even / odd / dropped counts of every micro-batch are observed as
    ``parity`` metrics in the query progress (see :class:`BatchMetrics`).
    """
    watched = source.read(spark).observe("parity", *parity_metrics())
    return _append_files(route_records(watched), root, "topics", "route_by_parity",
                         partition_by="topic", every=source.every)


class BatchMetrics(StreamingQueryListener):
    """Observed metrics of every micro-batch, however many there are.

    A query itself remembers only its last batches.  Add this listener with
    ``spark.streams.addListener`` before starting the query.
    """

    def __init__(self):
        self._batches = defaultdict(list)
        self._ended = defaultdict(Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self._batches[str(event.progress.runId)].append(event.progress)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self._ended[str(event.runId)].set()

    def of(self, query, name: str) -> list[dict]:
        """Metrics ``name`` of the query's batches so far; of all of them once it has stopped."""
        run = str(query.runId)
        if not query.isActive and not self._ended[run].wait(60):
            raise TimeoutError(f"the end of query {run} was not reported")
        return [{"batch_id": p.batchId, **p.observedMetrics[name].asDict()}
                for p in self._batches[run] if name in p.observedMetrics]


# -- named aggregates -------------------------------------------------------

def materialize(table: DataFrame, name: str, root: str, changelog: str = "changelog",
                every: str | None = None):
    """Run a streaming aggregate as a named table that resumes after a restart.

    The aggregate's state and progress live in ``<root>/_checkpoint``, so a
    rerun with the same root reads only new input and continues the counts.
    Every micro-batch appends the rows it changed to ``<root>/<changelog>``
    (one ``batch_id=`` folder per batch, replaced on retry); the last row per
    key is the current value (see :func:`compact`).
    """
    log = f"{root.rstrip('/')}/{changelog}"
    w = (table.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_of(root))
         .foreachBatch(lambda df, bid: write_changelog(df, log, bid)))
    return run_stream(w, name, every)


# -- word counts ------------------------------------------------------------

def word_count_stream(spark: SparkSession, source: StreamSource, root: str):
    """Running word counts kept as operator state and published as a changelog.

    Every micro-batch appends the new total of each word it touched to
    ``counts.out``.
    """
    counts = (word_occurrences(source.read(spark, aggregated=True), lower=True, keep=())
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return materialize(counts, "word_count", root, COUNTS_OUT, source.every)


def read_count_state(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Word counts held in the word-count stream's operator state after
    ``batch_id`` (default: the last), read from its checkpoint without running it."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    state = reader.load(checkpoint_of(root))
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def compact(spark: SparkSession, changelog: str, key: str, value: str, types: str | None = None) -> DataFrame:
    """Last update per key of a changelog written with batch ids.

    With ``types`` (the columns ``key`` and ``value`` as a schema), a changelog
    that no batch has written yet has no rows; without it, reading one fails.
    """
    log = spark.read.parquet(changelog) if types is None else read_output(
        spark, changelog, f"{types}, batch_id bigint")
    last = log.groupBy(key).agg(latest_struct(("batch_id",), (value,)).alias("_w"))
    return last.select(key, F.col(f"_w.{value}").alias(value))


def running_count_stream(spark: SparkSession, source: StreamSource, root: str):
    """Running count of every word occurrence, carried across micro-batches.

    Batch N numbers its occurrences per word in (log_offset, partition_id, pos)
    order on top of the totals that the batches before it left, appends the
    rows to ``counts.out`` and commits the totals of its own words as version N.  A
    retried batch reads the same earlier totals, so it rewrites the same rows.
    """
    base = root.rstrip("/")
    log, totals_root = f"{base}/{COUNTS_OUT}", f"{base}/totals"

    def batch(df: DataFrame, bid: int):
        occ = word_occurrences(df, lower=True, keep=("partition_id", "log_offset")).persist()
        added = occ.groupBy("word").agg(F.count(F.lit(1)).alias("_added")).persist()
        prior = read_before(spark, totals_root, TOTALS_SCHEMA, ["word"], bid, added.select("word"))
        rows = running_count(occ, "word", ("log_offset", "partition_id", "pos"), "count", base=prior)
        write_changelog(rows.select("partition_id", "log_offset", "pos", "word", "count"), log, bid)
        total = F.col("_added") + F.coalesce("count", F.lit(0))
        write_changes(added.join(prior, "word", "left").select("word", total.alias("count")), totals_root, bid, ["word"])
        added.unpersist()
        occ.unpersist()

    w = source.read(spark).writeStream.option("checkpointLocation", checkpoint_of(root)).foreachBatch(batch)
    return run_stream(w, "running_count", source.every)


# -- keyed tables -----------------------------------------------------------

def _writes(df: DataFrame) -> DataFrame:
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def latest_uppercase_stream(spark: SparkSession, source: StreamSource, root: str):
    """Latest upper-cased value per key as operator state; per-batch updates.

    The winner per key is the largest (log_offset, partition_id) seen so far,
    whatever the arrival order.  Each micro-batch writes its changed keys to
    ``changelog`` and as ``key: value`` lines to ``lines/batch_id=N``.
    """
    base = root.rstrip("/")
    # Copies cannot change the winner by position, so no copy state is kept.
    table = (_writes(source.read(spark, dedupe=False)).groupBy("key")
             .agg(latest_struct(LOG_ORDER, ("value",)).alias("_w"))
             .select("key", F.upper("_w.value").alias("value")))

    def batch(df: DataFrame, bid: int):
        # The micro-batch runs the stateful aggregate once; the lines are then
        # made from this batch's own changelog folder.
        write_changelog(df, f"{base}/changelog", bid)
        updates = spark.read.schema(df.schema).parquet(f"{base}/changelog/batch_id={bid}")
        write_lines(updates.select(format_line("key", "value").alias("line")),
                    f"{base}/lines/batch_id={bid}", mode="overwrite")

    w = (table.writeStream.outputMode("update").option("checkpointLocation", checkpoint_of(root))
         .foreachBatch(batch))
    return run_stream(w, "latest_uppercase", source.every)


def read_latest_state(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Keys and upper-cased values held in the latest-value stream's operator
    state after ``batch_id`` (default: the last), read without running the stream.

    Reads the checkpoint's state store; the aggregate's buffer is a struct
    named ``max`` holding the winning position and value.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    state = reader.load(checkpoint_of(root))
    return state.select(F.col("key.key").alias("key"), F.upper("value.max.value").alias("value"))


def uppercase_table_stream(spark: SparkSession, source: StreamSource, root: str):
    """Upsert every record into a keyed table of which every batch commits a version.

    Version N is version N-1 with batch N's last write per key; an existing
    entry with a later position is kept.  A batch reads and writes only the
    entries of its own keys, and :func:`read_table_state` reads any version whole.
    """
    table_root = f"{root.rstrip('/')}/table"

    def batch(df: DataFrame, bid: int):
        new = (latest_by_key(df, keep_position=True)
               .select("key", F.upper("value").alias("value"), "partition_id", "log_offset")).persist()
        prior = read_before(spark, table_root, TABLE_SCHEMA, ["key"], bid, new.select("key"))
        write_changes(later_writes(new, prior), table_root, bid, ["key"])
        new.unpersist()

    # Copies cannot change the winner by position, so no copy state is kept.
    w = (_writes(source.read(spark, dedupe=False)).writeStream
         .option("checkpointLocation", checkpoint_of(root)).foreachBatch(batch))
    return run_stream(w, "uppercase_table", source.every)


def later_writes(updates: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``updates`` whose key is new to ``table`` or written there at an earlier position."""
    held = table.select("key", F.struct("log_offset", "partition_id").alias("_held"))
    later = F.col("_held").isNull() | (F.struct("log_offset", "partition_id") > F.col("_held"))
    return updates.join(held, "key", "left").where(later).drop("_held")


def read_table_state(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The upper-case table as committed after ``batch_id`` (default: the last batch)."""
    return read_version(spark, f"{root.rstrip('/')}/table", TABLE_SCHEMA, ["key"], batch_id)


def process_by_key_stream(spark: SparkSession, source: StreamSource, root: str):
    """Per-key stateful step: store each upper-cased value, emit the one it replaces.

    Within a micro-batch records are taken in (log_offset, partition_id)
    order; the first record of a key in the batch replaces the value held in
    the state that the batches before left.  Output rows go to
    ``out/batch_id=N``; version N of the state is committed after them.
    """
    base = root.rstrip("/")
    state_root = f"{base}/state"

    def batch(df: DataFrame, bid: int):
        writes = df.select("key", F.upper("value").alias("value"), "partition_id", "log_offset").persist()
        last = latest_by_key(writes, keep_position=True).select("key", "value", "partition_id", "log_offset").persist()
        prior = read_before(spark, state_root, TABLE_SCHEMA, ["key"], bid, last.select("key"))
        write_changelog(replaced_values(writes, prior), f"{base}/out", bid)
        write_changes(last, state_root, bid, ["key"])
        last.unpersist()
        writes.unpersist()

    w = (_writes(source.read(spark)).writeStream.option("checkpointLocation", checkpoint_of(root))
         .foreachBatch(batch))
    return run_stream(w, "process_by_key", source.every)

"""Consumer positions: restart offsets from a commit log, unread records and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


POSITION = ("app_id", "topic", "partition_id")


def committed_positions(commits: DataFrame) -> DataFrame:
    """Restart position per (app_id, topic, partition_id).

    The latest commit by ``committed_at`` wins even when it moves back (a
    rewind); equal times go to the larger offset.  Repeated identical commits
    count once in ``commits``.
    """
    latest = F.max(F.struct(F.col("committed_at").alias("t"),
                            F.col("committed_offset").alias("o")))
    return (commits.dropDuplicates()
            .groupBy(*POSITION)
            .agg(latest.alias("_w"), F.count(F.lit(1)).alias("commits"))
            .select(*POSITION, F.col("_w.o").alias("restart_offset"),
                    F.col("_w.t").alias("committed_at"), "commits"))


def records_after_commits(records: DataFrame, commits: DataFrame, app_id: str,
                          committed_topics_only: bool = True) -> DataFrame:
    """Distinct records an app must still read: at or after its restart position.

    ``records`` carries topic, partition_id and log_offset.  Partitions without
    a commit by the app are read from their first record.  Topics on which it has
    committed nothing are left out, unless ``committed_topics_only`` is off:
    then ``records`` holds just what the app reads, and a new app reads it all.
    """
    app = commits.where(F.col("app_id") == app_id)
    positions = committed_positions(app).select("topic", "partition_id", "restart_offset")
    mine = records
    if committed_topics_only:
        mine = records.join(app.select("topic").distinct(), "topic", "left_semi")
    mine = mine.dropDuplicates(["topic", "partition_id", "log_offset"])
    joined = mine.join(positions, ["topic", "partition_id"], "left")
    return (joined.where(F.col("restart_offset").isNull()
                         | (F.col("log_offset") >= F.col("restart_offset")))
            .drop("restart_offset"))


def in_stretches(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``records`` with ``_stretch``: how many different restart positions of their partition lie at or before them.

    An app's unread records are then whole stretches, so the records are read once for all apps together.
    The restart positions, one row per topic partition, are broadcast, so no partition's records are gathered in one task.
    """
    cuts = positions.groupBy("topic", "partition_id").agg(F.collect_set("restart_offset").alias("_cuts"))
    before = F.coalesce(F.size(F.filter("_cuts", lambda c: c <= F.col("log_offset"))), F.lit(0))
    return records.join(F.broadcast(cuts), ["topic", "partition_id"], "left").withColumn("_stretch", before).drop("_cuts")


def lost_before_read(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per app and partition of the topic it reads: unread records lost and remaining, and the first of the latter.

    ``records`` (topic, partition_id, log_offset, kept) says whether retention still keeps a record; copies count once.
    """
    where = ["topic", "partition_id"]
    positions = committed_positions(commits).select(*POSITION, "restart_offset")
    kept = F.col("kept")
    # Dealt by whole identity, whatever partitioning the records come with.
    distinct = records.repartition(*where, "log_offset").dropDuplicates([*where, "log_offset"])
    stretches = in_stretches(distinct, positions).groupBy(*where, "_stretch").agg(
        F.min("log_offset").alias("_first"), F.count(F.when(~kept, 1)).alias("_lost"), F.count(F.when(kept, 1)).alias("_kept"),
        F.min(F.when(kept, F.col("log_offset"))).alias("_resume"))
    unread = F.col("restart_offset").isNull() | (F.col("_first") >= F.col("restart_offset"))
    return (commits.select("app_id", "topic").distinct().join(stretches, "topic").join(positions, list(POSITION), "left").groupBy(*POSITION)
            .agg(F.sum(F.when(unread, F.col("_lost")).otherwise(0)).alias("lost"), F.sum(F.when(unread, F.col("_kept")).otherwise(0)).alias("remaining"),
                 F.min(F.when(unread, F.col("_resume"))).alias("resume_offset")))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per app and partition of the topic it reads: end offset, restart offset, unread.

    ``records`` carries topic, partition_id and log_offset.  Unread counts
    distinct records at or after the restart position (offsets have gaps).
    Of every stretch between restart positions only its first and last offset
    and its size are kept.
    """
    where = ["topic", "partition_id"]
    positions = committed_positions(commits).select(*POSITION, "restart_offset")
    stretches = (in_stretches(records.select(*where, "log_offset").distinct(), positions)
                 .groupBy(*where, "_stretch")
                 .agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last"),
                      F.count(F.lit(1)).alias("n")))
    partitions = stretches.groupBy(*where).agg(
        F.min("first").alias("_first"), F.max("last").alias("end_offset"),
        F.collect_list(F.struct("first", "n")).alias("_stretches"))
    unread = F.aggregate("_stretches", F.lit(0).cast("bigint"), lambda total, s: total + F.when(
        s["first"] >= F.col("restart_offset"), s["n"]).otherwise(F.lit(0)))
    return (commits.select("app_id", "topic").distinct().join(partitions, "topic")
            .join(positions, list(POSITION), "left")
            .withColumn("restart_offset", F.coalesce("restart_offset", "_first"))
            .select(*POSITION, "end_offset", "restart_offset", unread.alias("unread")))

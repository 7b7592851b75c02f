"""Laws the jobs must satisfy, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from recordflow.plans import codec_jobs, routing_jobs, table_jobs, text_jobs


def test_words_joined_equal_value_without_separators(spark, sf001):
    words = text_jobs.split_lines(spark, sf001)
    joined = words.groupBy("partition_id", "log_offset").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))),
                                 lambda s: s["word"]), "").alias("joined"))
    recs = text_jobs.records(spark, sf001).select(
        "partition_id", "log_offset",
        F.regexp_replace("value", "[^A-Za-z0-9_]", "").alias("stripped"))
    bad = joined.join(recs, ["partition_id", "log_offset"]).where(F.col("joined") != F.col("stripped"))
    assert bad.count() == 0


def test_counts_sum_to_tokens_and_running_counts_are_gapless(spark, sf001):
    counts = text_jobs.word_count(spark, sf001)
    tokens = text_jobs.words(spark, sf001).count()
    assert counts.agg(F.sum("count")).first()[0] == tokens
    rc = text_jobs.running_count(spark, sf001).groupBy("word").agg(
        F.max("count").alias("mx"), F.count(F.lit(1)).alias("n"), F.countDistinct("count").alias("d"))
    joined = rc.join(counts, "word")
    assert joined.where((F.col("mx") != F.col("count")) | (F.col("n") != F.col("mx"))
                        | (F.col("d") != F.col("n"))).count() == 0
    assert joined.count() == counts.count()


def test_routing_laws(spark, sf001):
    m = routing_jobs.route_metrics(spark, sf001).first()
    assert m.seen == m.even + m.odd + m.dropped
    assert routing_jobs.parity_dropped_records(spark, sf001).count() == m.dropped
    assert routing_jobs.route_by_parity(spark, sf001).count() == m.even + m.odd
    branched = routing_jobs.branch_first_match(spark, sf001)
    assert branched.count() == branched.select("partition_id", "log_offset").distinct().count()


def test_case_mapping_is_idempotent(spark, sf001):
    low = text_jobs.lowercase_values(spark, sf001)
    assert low.where(F.lower("value") != F.col("value")).count() == 0
    up = text_jobs.uppercase_values(spark, sf001)
    assert up.where(F.upper("value") != F.col("value")).count() == 0


def test_history_ends_in_the_table(spark, sf001):
    hist = table_jobs.state_history(spark, sf001)
    open_rows = hist.where(F.col("valid_to_offset").isNull()).select(
        "key", "value", F.col("valid_from_partition").alias("partition_id"),
        F.col("valid_from_offset").alias("log_offset"))
    table = table_jobs.uppercase_table(spark, sf001)
    assert sorted(open_rows.collect()) == sorted(table.collect())
    assert hist.groupBy("key").agg(F.count(F.when(F.col("valid_to_offset").isNull(), 1)).alias("n")) \
        .where(F.col("n") != 1).count() == 0


def test_decoded_plus_rejected_are_all_records(spark, sf001):
    ok = codec_jobs.decode_records(spark, sf001).select("topic", "partition_id", "log_offset")
    bad = codec_jobs.decode_rejects(spark, sf001).select("topic", "partition_id", "log_offset")
    all_ids = codec_jobs.dedupe_records(spark, sf001).select("topic", "partition_id", "log_offset")
    assert ok.intersect(bad).count() == 0
    assert sorted(ok.union(bad).collect()) == sorted(all_ids.collect())


def test_encoded_records_decode_back(spark, sf001):
    from recordflow.functions.wire import bytes_to_int, utf8_decode
    enc = routing_jobs.encode_records(spark, sf001).select(
        "partition_id", "log_offset", bytes_to_int("key").alias("key"), utf8_decode("value").alias("value"))
    orig = routing_jobs.int_records(spark, sf001).select("partition_id", "log_offset", "key", "value")
    assert sorted(enc.collect(), key=str) == sorted(orig.collect(), key=str)

"""Physical plans: pruned scans, pushed filters, no Python, bounded shuffles."""

from recordflow.plans import codec_jobs, offset_jobs, routing_jobs, table_jobs, text_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_needed_columns(spark, sf001):
    p = plan(text_jobs.word_count(spark, sf001))
    assert "FileScan parquet [topic" in p and "created_at" not in p and "key#" not in p
    assert "ReadSchema: struct<topic:string,partition_id:int,log_offset:bigint,value:string" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_topic_filter_reaches_the_scan(spark, sf001):
    p = plan(codec_jobs.copy_raw_text(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,raw.text)]" in p


def test_offset_filter_reaches_the_scan(spark, sf001):
    p = plan(table_jobs.state_as_of(spark, sf001))
    assert "LessThanOrEqual(log_offset,2500000)" in p


def test_stateless_jobs_do_not_shuffle_the_records(spark, sf001):
    for df in (text_jobs.copy_records(spark, sf001), text_jobs.split_lines(spark, sf001),
               routing_jobs.route_by_parity(spark, sf001)):
        p = plan(df)
        assert "Exchange hashpartitioning" not in p and "LeftAnti" in p, p
        assert "Python" not in p


def test_lag_reads_each_topic_once(spark, sf001):
    p = plan(offset_jobs.consumer_lag(spark, sf001))
    assert p.count("text_records.parquet") == 1 and p.count("int_records.parquet") == 1


def test_latest_value_needs_no_copy_removal(spark, sf001):
    p = plan(table_jobs.latest_uppercase(spark, sf001))
    assert p.count("Exchange hashpartitioning(key") == 1 and "Python" not in p


def test_no_job_evaluates_python(spark, sf001):
    jobs = [text_jobs.copy_records, text_jobs.uppercase_values, text_jobs.lowercase_values,
            text_jobs.split_lines, text_jobs.word_count, text_jobs.running_count,
            text_jobs.record_count_by_key, text_jobs.first_word_count, text_jobs.word_count_unicode,
            text_jobs.word_count_by_key, text_jobs.approx_word_count, text_jobs.approx_distinct_words,
            text_jobs.encode_word_counts, text_jobs.word_count_updates,
            text_jobs.latest_uppercase_updates, table_jobs.latest_uppercase, table_jobs.latest_lines,
            table_jobs.uppercase_table, table_jobs.state_history, table_jobs.state_as_of,
            table_jobs.process_by_key, offset_jobs.committed_positions, offset_jobs.unread_records,
            offset_jobs.consumer_lag, offset_jobs.compact_changelog, offset_jobs.word_count_resumed,
            offset_jobs.resume_uppercase_table, offset_jobs.hot_keys, offset_jobs.late_records,
            routing_jobs.route_by_parity, routing_jobs.route_metrics, routing_jobs.branch_first_match,
            routing_jobs.format_records, routing_jobs.encode_records, codec_jobs.decode_records,
            codec_jobs.decode_rejects, codec_jobs.copy_raw_text, codec_jobs.split_lines_raw,
            codec_jobs.word_count_raw, codec_jobs.route_raw_by_parity, codec_jobs.compacted_topics]
    for job in jobs:
        p = plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__

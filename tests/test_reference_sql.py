"""Every job with reference SQL equals it on the sf0.01 tables and the odd tables."""

import os

import pytest

from recordflow.plans import codec_jobs, offset_jobs, report_jobs, routing_jobs, step_jobs, table_jobs, text_jobs
from recordflow.streaming import queries as sq
from tests.compare import diff, duck

CASES = [
    (text_jobs.copy_records, text_jobs.COPY_RECORDS_SQL),
    (text_jobs.uppercase_values, text_jobs.UPPERCASE_VALUES_SQL),
    (text_jobs.lowercase_values, text_jobs.LOWERCASE_VALUES_SQL),
    (text_jobs.split_lines, text_jobs.SPLIT_LINES_SQL),
    (text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    (text_jobs.running_count, text_jobs.RUNNING_COUNT_SQL),
    (text_jobs.record_count_by_key, text_jobs.RECORD_COUNT_BY_KEY_SQL),
    (text_jobs.first_word_count, text_jobs.FIRST_WORD_COUNT_SQL),
    (text_jobs.word_count_unicode, text_jobs.WORD_COUNT_UNICODE_SQL),
    (text_jobs.word_count_by_key, text_jobs.WORD_COUNT_BY_KEY_SQL),
    (text_jobs.encode_word_counts, text_jobs.ENCODE_WORD_COUNTS_SQL),
    (text_jobs.word_count_updates, text_jobs.WORD_COUNT_UPDATES_SQL),
    (text_jobs.latest_uppercase_updates, text_jobs.LATEST_UPPERCASE_UPDATES_SQL),
    (text_jobs.shared_output_topic, text_jobs.SHARED_OUTPUT_TOPIC_SQL),
    (table_jobs.latest_uppercase, table_jobs.LATEST_UPPERCASE_SQL),
    (table_jobs.latest_lines, table_jobs.LATEST_LINES_SQL),
    (table_jobs.uppercase_table, table_jobs.UPPERCASE_TABLE_SQL),
    (table_jobs.state_history, table_jobs.STATE_HISTORY_SQL),
    (table_jobs.state_as_of, table_jobs.STATE_AS_OF_SQL),
    (table_jobs.process_by_key, table_jobs.PROCESS_BY_KEY_SQL),
    (offset_jobs.committed_positions, offset_jobs.COMMITTED_POSITIONS_SQL),
    (offset_jobs.unread_records, offset_jobs.UNREAD_RECORDS_SQL),
    (offset_jobs.consumer_lag, offset_jobs.CONSUMER_LAG_SQL),
    (offset_jobs.compact_changelog, offset_jobs.COMPACT_CHANGELOG_SQL),
    (offset_jobs.word_count_resumed, offset_jobs.WORD_COUNT_RESUMED_SQL),
    (offset_jobs.resume_uppercase_table, offset_jobs.RESUME_UPPERCASE_TABLE_SQL),
    (routing_jobs.route_by_parity, routing_jobs.ROUTE_BY_PARITY_SQL),
    (routing_jobs.route_metrics, routing_jobs.ROUTE_METRICS_SQL),
    (routing_jobs.parity_dropped_records, routing_jobs.PARITY_DROPPED_RECORDS_SQL),
    (routing_jobs.branch_first_match, routing_jobs.BRANCH_FIRST_MATCH_SQL),
    (routing_jobs.format_records, routing_jobs.FORMAT_RECORDS_SQL),
    (routing_jobs.encode_records, routing_jobs.ENCODE_RECORDS_SQL),
    (routing_jobs.route_by_parity_encoded, routing_jobs.ROUTE_BY_PARITY_ENCODED_SQL),
    (codec_jobs.dedupe_records, codec_jobs.DEDUPE_RECORDS_SQL),
    (codec_jobs.decode_rejects, codec_jobs.DECODE_REJECTS_SQL),
    (codec_jobs.compacted_topics, codec_jobs.COMPACTED_TOPICS_SQL),
    (offset_jobs.hot_keys, offset_jobs.HOT_KEYS_SQL),
    (offset_jobs.late_records, offset_jobs.LATE_RECORDS_SQL),
    (offset_jobs.retained_records, offset_jobs.RETAINED_RECORDS_SQL),
    (offset_jobs.lost_before_read, offset_jobs.LOST_BEFORE_READ_SQL),
    (offset_jobs.changelog_lag, offset_jobs.CHANGELOG_LAG_SQL),
    (offset_jobs.word_count_restart_chain, offset_jobs.WORD_COUNT_RESTART_CHAIN_SQL),
    (step_jobs.drop_producer_retries, step_jobs.DROP_PRODUCER_RETRIES_SQL),
    (report_jobs.trending_words, report_jobs.TRENDING_WORDS_SQL),
    (sq.drop_producer_retries_stream, step_jobs.DROP_PRODUCER_RETRIES_SQL),
    (sq.copy_records_stream, text_jobs.COPY_RECORDS_SQL),
    (sq.uppercase_values_stream, text_jobs.UPPERCASE_VALUES_SQL),
    (sq.split_lines_stream, text_jobs.SPLIT_LINES_SQL),
    (sq.word_count_stream, text_jobs.WORD_COUNT_SQL),
    (sq.running_count_stream, text_jobs.RUNNING_COUNT_SQL),
    (sq.route_by_parity_stream, routing_jobs.ROUTE_BY_PARITY_SQL),
    (sq.latest_uppercase_stream, table_jobs.LATEST_UPPERCASE_SQL),
    (sq.uppercase_table_stream, table_jobs.UPPERCASE_TABLE_SQL),
    (sq.process_by_key_stream, table_jobs.PROCESS_BY_KEY_SQL),
]

IDS = [f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}" for fn, _ in CASES]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return d, duck(d)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, tables, fn, sql):
    d, con = tables
    assert diff(fn(spark, d), con, sql) is None


@pytest.mark.parametrize("fn,sql", [
    (text_jobs.word_count_updates, text_jobs.WORD_COUNT_UPDATES_SQL),
    (text_jobs.latest_uppercase_updates, text_jobs.LATEST_UPPERCASE_UPDATES_SQL),
], ids=["word_count_updates", "latest_uppercase_updates"])
def test_batched_changelogs_with_many_batches(spark, tables, fn, sql):
    d, con = tables
    assert "// 10000" in sql
    assert diff(fn(spark, d, batch_size=500), con, sql.replace("// 10000", "// 500")) is None

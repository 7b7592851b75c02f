"""Jobs that write their outputs: every batch job of the command line, read back."""

import pytest

from recordflow import cli
from recordflow.plans import codec_jobs, routing_jobs, table_jobs, text_jobs
from recordflow.sources.sinks import read_snapshot
from recordflow.sources.tables import read_table
from tests.tables import T0, write_table


@pytest.mark.parametrize("job", sorted(cli.RUN))
def test_job_writes_output(spark, sf0001, tmp_path, job):
    out = str(tmp_path / "out")
    cli.RUN[job](spark, sf0001, out)
    assert any(tmp_path.joinpath("out").rglob("*.parquet")) or any(tmp_path.joinpath("out").rglob("part-*"))


def test_word_count_changelog_equals_counts(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    text_jobs.word_count_job(spark, sf0001, out)
    written = spark.read.parquet(f"{out}/counts.out")
    expected = sorted(text_jobs.word_count(spark, sf0001).collect())
    assert sorted(written.collect()) == expected
    assert sorted(text_jobs.restore_counts(spark, out).collect()) == expected


def test_lines_and_snapshots_read_back(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    routing_jobs.format_records_job(spark, sf0001, out)
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert lines == sorted(r.line for r in routing_jobs.format_records(spark, sf0001).collect())
    table_jobs.uppercase_table_job(spark, sf0001, out)
    snap = read_snapshot(spark, f"{out}/table", "key string, value string, partition_id int, log_offset bigint")
    assert sorted(snap.collect()) == sorted(table_jobs.uppercase_table(spark, sf0001).collect())


def test_topics_keep_positions_and_targets(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    text_jobs.copy_records_job(spark, sf0001, out)
    copied = spark.read.parquet(f"{out}/text.copy").select("partition_id", "log_offset", "key", "value")
    given = text_jobs.text_records(spark, sf0001).select(*copied.columns).distinct()
    assert sorted(map(str, copied.collect())) == sorted(map(str, given.collect()))
    routing_jobs.route_by_parity_job(spark, sf0001, f"{out}/routed")
    written = spark.read.parquet(f"{out}/routed").select("topic", "partition_id", "log_offset", "key", "value")
    given = (read_table(spark, sf0001, "int_records").distinct()
             .where("key IS NULL OR key % 2 >= 0")
             .selectExpr("if(key % 2 = 1, 'ints.odd', 'ints.even') AS topic", "partition_id", "log_offset", "key",
                         "if(key % 2 = 1, lower(value), upper(value)) AS value"))
    assert sorted(map(str, written.collect())) == sorted(map(str, given.collect()))


def test_quarantine_keeps_reason_and_bytes(spark, tmp_path):
    write_table(spark, tmp_path, "topic_catalog", [("raw.ints", "int", "string", "delete", 24, T0)])
    write_table(spark, tmp_path, "raw_records", [("raw.ints", 0, 0, T0, bytes(4), b"fine"),
                                                 ("raw.ints", 0, 1, T0, bytes(3), b"short key"),
                                                 ("raw.lost", 0, 2, T0, None, b"no such topic")])
    codec_jobs.decode_records_job(spark, str(tmp_path), str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("log_offset").collect()
    assert [(r.outcome, r.reason, bytes(r.value)) for r in rows] == [
        ("decoded", None, b"fine"), ("quarantine", "bad_key_length", b"short key"),
        ("quarantine", "unknown_topic", b"no such topic")]


def test_cli_list_and_run(spark, sf0001, tmp_path, capsys):
    cli.main(["list"])
    assert "word_count" in capsys.readouterr().out
    cli.main(["run", "route_by_parity", "--tables", sf0001, "--out", str(tmp_path / "o")])
    assert '"dropped"' in capsys.readouterr().out


def test_cli_stream_runs_and_resumes(spark, sf0001, tmp_path):
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    read_table(spark, sf0001, "text_records").coalesce(1).write.parquet(inbox)
    cli.main(["stream", "copy_records", "--source", inbox, "--out", out])
    cli.main(["stream", "copy_records", "--source", inbox, "--out", out])
    copied = spark.read.parquet(f"{out}/text.copy")
    assert copied.count() == text_jobs.copy_records(spark, sf0001).count()


def test_jobs_append_to_one_topic_side_by_side(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor
    from recordflow.sources.sinks import write_topic
    sizes = {"small": 10, "large": 300_000}
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda job: write_topic(spark.range(0, sizes[job], 1, 1 if job == "small" else 16),
                                              str(tmp_path), job, "shared"), sizes))
    assert {r.job: r["count"] for r in spark.read.parquet(f"{tmp_path}/shared").groupBy("job").count().collect()} == sizes

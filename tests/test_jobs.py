"""Whole jobs on small tables: the three original test cases and the fixtures."""

from pyspark.sql import functions as F

from recordflow.operators.offsets import in_stretches
from recordflow.plans import codec_jobs, offset_jobs, routing_jobs, table_jobs, text_jobs
from tests.tables import T0, text_rows, write_table


def test_uppercase_hundred_records(spark, tmp_path):
    rows = text_rows([(f"KEY{i}", f"value-random-{i}") for i in range(1, 101)])
    d = write_table(spark, str(tmp_path), "text_records", rows)
    got = {r.key: r.value for r in text_jobs.uppercase_values(spark, d).collect()}
    assert got == {f"KEY{i}": f"VALUE-RANDOM-{i}" for i in range(1, 101)}


def test_split_sentence(spark, tmp_path):
    d = write_table(spark, str(tmp_path), "text_records",
                    text_rows([("TEST_KEY", "Hey, this is a sentence - it contains words.")]))
    out = text_jobs.split_lines(spark, d).orderBy("pos").collect()
    assert [r.word for r in out] == ["Hey", "this", "is", "a", "sentence", "it", "contains", "words"]
    assert [r.pos for r in out] == list(range(8)) and {r.key for r in out} == {"TEST_KEY"}


def test_word_count_hundred_sentences(spark, tmp_path):
    sentence = "the quick brown fox jumps over the lazy dog"
    d = write_table(spark, str(tmp_path), "text_records", text_rows([(None, sentence)] * 100))
    counts = {r.word: r["count"] for r in text_jobs.word_count(spark, d).collect()}
    assert counts == {"the": 200, **{w: 100 for w in sentence.split() if w != "the"}}
    rc = text_jobs.running_count(spark, d).orderBy("log_offset", "partition_id", "pos").collect()
    assert len(rc) == 900
    assert (rc[0].word, rc[0]["count"]) == ("the", 1)
    assert (rc[6].word, rc[6]["count"]) == ("the", 2)
    assert (rc[99].word, rc[99]["count"]) == ("the", 23)
    assert (rc[899].word, rc[899]["count"]) == ("dog", 100)


def test_copies_count_once_and_retries_twice(spark, tmp_path):
    rows = text_rows([("k", "a b"), ("k", "a b")])
    rows.append(rows[0])  # the same record exported twice
    d = write_table(spark, str(tmp_path), "text_records", rows)
    assert text_jobs.copy_records(spark, d).count() == 2
    assert {r.word: r["count"] for r in text_jobs.word_count(spark, d).collect()} == {"a": 2, "b": 2}
    assert {r.key: r["count"] for r in text_jobs.record_count_by_key(spark, d).collect()} == {"k": 2}


def test_latest_value_fixture(spark, tmp_path):
    pairs = [("a", "one"), ("b", "two"), ("a", "three"), (None, "lost"), ("a", "three"), ("b", "Four")]
    d = write_table(spark, str(tmp_path), "text_records", text_rows(pairs))
    assert {r.key: r.value for r in table_jobs.latest_uppercase(spark, d).collect()} == \
        {"a": "THREE", "b": "FOUR"}
    hist = {r.valid_from_offset: r.valid_to_offset for r in table_jobs.state_history(spark, d).collect()}
    assert hist == {0: 2, 1: 5, 2: 4, 4: None, 5: None}
    table = {r.key: (r.value, r.log_offset) for r in table_jobs.uppercase_table(spark, d).collect()}
    assert table == {"a": ("THREE", 4), "b": ("FOUR", 5)}
    replaced = {r.log_offset: r.replaced for r in table_jobs.process_by_key(spark, d).collect()}
    assert replaced == {0: None, 1: None, 2: "ONE", 4: "THREE", 5: "TWO"}
    lines = sorted(r.line for r in table_jobs.latest_lines(spark, d).collect())
    assert lines == ["a: THREE", "b: FOUR"]


def test_parity_routing_fixture(spark, tmp_path):
    keys = [0, 2, -2, -2147483648, 1, 2147483647, -1, -3, None]
    rows = [("ints.input", 0, i, T0, k, "MiXed") for i, k in enumerate(keys)]
    d = write_table(spark, str(tmp_path), "int_records", rows)
    routed = {r.key: (r.topic, r.value) for r in routing_jobs.route_by_parity(spark, d).collect()}
    assert routed[None] == ("ints.even", "MIXED") and routed[1] == ("ints.odd", "mixed")
    assert -1 not in routed and -3 not in routed and len(routed) == 7
    m = routing_jobs.route_metrics(spark, d).first()
    assert (m.seen, m.even, m.odd, m.dropped) == (9, 5, 2, 2)
    assert {r.key for r in routing_jobs.parity_dropped_records(spark, d).collect()} == {-1, -3}
    metrics = routing_jobs.route_by_parity_job(spark, d, str(tmp_path / "out"))
    assert metrics["seen"] == 9 and metrics["dropped"] == 2
    written = spark.read.parquet(str(tmp_path / "out"))
    assert {r.topic for r in written.select("topic").distinct().collect()} == {"ints.even", "ints.odd"}


def test_decode_rules(spark, tmp_path):
    # Made-up catalog and records for the test, with deliberately corrupted bytes.
    catalog = [("raw.ints", "Int", "string", "delete", 24, T0),
               ("raw.counts", "STRING", "long", "compact", None, T0),
               ("raw.floats", "string", "float", "delete", 24, T0),
               ("raw.small", "string", "int", "delete", 24, T0)]
    raw = [
        ("raw.ints", 0, 0, T0, bytes.fromhex("FFFFFFFD"), b"a\xffb"),
        ("raw.ints", 0, 1, T0, bytes.fromhex("0001"), b"x"),
        ("raw.counts", 0, 2, T0, b"the", bytes.fromhex("00000000000000C8")),
        ("raw.counts", 0, 3, T0, b"a", bytes.fromhex("C8")),
        ("raw.counts", 0, 4, T0, None, None),
        ("raw.unlisted", 0, 5, T0, b"k", b"v"),
        ("raw.floats", 0, 6, T0, b"k", bytes.fromhex("3F800000")),
        ("raw.small", 0, 7, T0, b"k", bytes.fromhex("FFFFFFFF")),
    ]
    d = str(tmp_path)
    write_table(spark, d, "topic_catalog", catalog)
    write_table(spark, d, "raw_records", raw + [raw[0]])
    ok = {r.log_offset: r for r in codec_jobs.decode_records(spark, d).collect()}
    assert set(ok) == {0, 2, 4, 7}
    assert ok[7].value_int == -1 and ok[7].value_long is None
    assert ok[0].key_int == -3 and ok[0].value_string == "a�b" and ok[0].key_string is None
    assert ok[2].key_string == "the" and ok[2].value_long == 200
    assert ok[4].key_string is None and ok[4].value_long is None
    rej = {r.log_offset: r.reason for r in codec_jobs.decode_rejects(spark, d).collect()}
    assert rej == {1: "bad_key_length", 3: "bad_value_length", 5: "unknown_topic", 6: "unknown_format"}
    assert codec_jobs.dedupe_records(spark, d).count() == 8


def test_records_of_one_topic_partition_stay_spread_over_tasks(spark, tmp_path):
    folder = str(tmp_path)
    write_table(spark, folder, "text_records", text_rows([("k", "v")] * 4000))
    write_table(spark, folder, "int_records", [])
    write_table(spark, folder, "topic_catalog", [("text.input", "string", "string", "delete", 1, T0)])
    write_table(spark, folder, "committed_offsets", [("app", "text.input", 0, 100, T0)])
    # As with tables too large for Spark to broadcast on its own.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        retained = offset_jobs.retained_records(spark, folder)
        placed = in_stretches(retained, offset_jobs.committed_positions(spark, folder))
        for df in (retained, placed):
            sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 3601 and max(sizes) < 1000
        assert [tuple(r) for r in offset_jobs.lost_before_read(spark, folder).collect()] == [("app", "text.input", 0, 299, 3601, 399)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

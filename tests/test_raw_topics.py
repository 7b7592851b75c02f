"""Jobs over raw byte topics, on rows whose results are written out by hand."""

import pytest

from recordflow.plans import codec_jobs
from tests.tables import T0, write_table

# Made up for the test: invalid UTF-8, repeated rows, null keys and values, and keys of a wrong length.
RAW = [("raw.text", 0, 0, T0, b"k", b"a\xffb"), ("raw.text", 0, 0, T0, b"k", b"a\xffb"),
       ("raw.text", 0, 1, T0, None, b"The the"), ("raw.text", 1, 0, T0, b"k", None),
       ("raw.ints", 0, 0, T0, bytes.fromhex("00000002"), b"even\xff"),
       ("raw.ints", 0, 1, T0, bytes.fromhex("00000003"), b"ODD"),
       ("raw.ints", 0, 2, T0, bytes.fromhex("FFFFFFFF"), b"minus one"),
       ("raw.ints", 0, 3, T0, b"\x02", b"short key"), ("raw.ints", 0, 4, T0, None, b"no key")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return str(write_table(spark, tmp_path_factory.mktemp("raw"), "raw_records", RAW))


def rows(df, *cols):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*cols).collect()),
                  key=str)


def test_copied_text_is_repaired(spark, tables):
    assert rows(codec_jobs.copy_raw_text(spark, tables), "partition_id", "log_offset", "key", "value") == [
        (0, 0, b"k", "a\ufffdb".encode()), (0, 1, None, b"The the"), (1, 0, b"k", None)]


def test_lines_are_split_with_their_case(spark, tables):
    assert rows(codec_jobs.split_lines_raw(spark, tables), "partition_id", "log_offset", "pos", "word") == [
        (0, 0, 0, "a"), (0, 0, 1, "b"), (0, 1, 0, "The"), (0, 1, 1, "the")]


def test_words_are_counted_once_per_record(spark, tables):
    assert rows(codec_jobs.word_count_raw(spark, tables), "word", "count") == [("a", 1), ("b", 1), ("the", 2)]


def test_ints_are_routed_and_bad_keys_left_out(spark, tables):
    assert rows(codec_jobs.route_raw_by_parity(spark, tables), "topic", "log_offset", "key", "value") == [
        ("ints.even", 0, 2, "EVEN\ufffd"), ("ints.even", 4, None, "NO KEY"), ("ints.odd", 1, 3, "odd")]

"""Column functions: word splitting, case mapping, parity, formatting, wire formats."""

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import first_word, format_line, signed_parity, split_words, unicode_words
from recordflow.functions.wire import (
    bytes_to_int, bytes_to_long, int_to_bytes, long_to_bytes, utf8_decode, utf8_encode,
)

TOKEN_EDGES = [
    ("", [""]),
    ("...", []),
    (" ", []),
    ("a b.", ["a", "b"]),
    (" a b", ["", "a", "b"]),
    ("a\n", ["a"]),
    ("a_b 4-2", ["a_b", "4", "2"]),
    ("don't", ["don", "t"]),
    ("café noir", ["caf", "noir"]),
    ("Étion", ["", "tion"]),
    ("日本語", []),
    ("Hey, this is a sentence - it contains words.",
     ["Hey", "this", "is", "a", "sentence", "it", "contains", "words"]),
]


def test_split_words_edges(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_EDGES] + [(None,)], "v string")
    got = {r.v: r.w for r in df.select("v", split_words("v").alias("w")).collect()}
    for v, want in TOKEN_EDGES:
        assert got[v] == want, v
    assert got[None] is None


def test_split_words_matches_java_style_split(spark):
    """Brute force: every short string over a small alphabet, against a direct
    model of a split on runs of non-word characters that drops trailing empties."""
    import itertools
    import re
    alphabet = ["a", ".", "\n", "é"]
    values = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]

    def model(v):
        if v == "":
            return [""]
        parts = re.split(r"[^A-Za-z0-9_]+", v)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.w for r in df.select("v", split_words("v").alias("w")).collect()}
    bad = [v for v in values if got[v] != model(v)]
    assert not bad, bad[:10]


def test_first_word_equals_first_split_word(spark):
    import itertools
    alphabet = ["a", "_", ".", " ", "é", "\n"]
    values = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    rows = df.select(first_word("v").alias("f"), F.get(split_words("v"), 0).alias("g")).collect()
    assert all(r.f == r.g for r in rows)


def test_first_and_unicode_words(spark):
    df = spark.createDataFrame([("...hello world",), ("",), ("日本語 café, straße don't",), ("!!!",)], "v string")
    rows = df.select(first_word("v").alias("f"), unicode_words("v").alias("u")).collect()
    assert [r.f for r in rows] == ["", "", "", None]
    assert rows[2].u == ["日本語", "café", "straße", "don", "t"]


CASES = [
    ("straße", "STRASSE", "straße"),
    ("ΟΔΟΣ", "ΟΔΟΣ", "οδος"),
    ("ﬁn", "FIN", "ﬁn"),
    ("İstanbul", "İSTANBUL", "i̇stanbul"),
    ("ı", "I", "ı"),
]


@pytest.mark.parametrize("value,upper,lower", CASES)
def test_case_mapping_full_unicode(spark, value, upper, lower):
    r = spark.createDataFrame([(value,)], "v string").select(
        F.upper("v").alias("u"), F.lower("v").alias("l")).first()
    assert (r.u, r.l) == (upper, lower)


def test_signed_parity(spark):
    keys = [0, 2, -2, -2147483648, 1, 2147483647, -1, -3, None]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r.p for r in df.select(signed_parity("k").alias("p")).collect()]
    assert got == [0, 0, 0, 0, 1, 1, -1, -1, 0]


def test_format_line(spark):
    df = spark.createDataFrame([(1, "a"), (-3, ""), (None, "x"), (5, None)], "k int, v string")
    got = [r.l for r in df.select(format_line("k", "v").alias("l")).collect()]
    assert got == ["1: a", "-3: ", "null: x", "5: null"]


def test_int_wire_format(spark):
    cases = [(1, "00000001"), (-3, "FFFFFFFD"), (2147483647, "7FFFFFFF"),
             (-2147483648, "80000000"), (None, None)]
    df = spark.createDataFrame([(k,) for k, _ in cases], "k int")
    out = df.select("k", int_to_bytes("k").alias("b")).select(
        "k", F.hex("b").alias("h"), bytes_to_int("b").alias("back")).collect()
    for (k, h), r in zip(cases, out):
        assert r.h == h and r.back == k


def test_long_wire_format(spark):
    df = spark.createDataFrame([(200,), (-1,), (-(2 ** 63),), (2 ** 63 - 1,)], "n bigint")
    out = df.select("n", long_to_bytes("n").alias("b")).select(
        "n", F.hex("b").alias("h"), bytes_to_long("b").alias("back")).collect()
    assert out[0].h == "00000000000000C8"
    assert out[1].h == "FFFFFFFFFFFFFFFF"
    assert all(r.back == r.n for r in out)


def test_utf8_repair_matches_maximal_subpart_replacement(spark):
    # Deliberately invalid UTF-8 sequences, made up for the test.
    samples = ["61FF62", "E282", "F09F98", "C0AF", "EDA080", "F4908080", "61E2828262", "", "C3A9"]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in samples], "b binary")
    got = [r.s for r in df.select(utf8_decode("b").alias("s")).collect()]
    assert got == [bytes.fromhex(h).decode("utf-8", "replace") for h in samples]
    assert got[0] == "a�b"
    back = df.select(utf8_encode(utf8_decode("b")).alias("e")).collect()
    assert bytes(back[0].e) == b"a\xef\xbf\xbdb"


def test_split_words_property(spark):
    """Random Unicode text against a direct model of the splitting rule."""
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    def model(v):
        if v == "":
            return [""]
        parts = re.split(r"[^A-Za-z0-9_]+", v)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    samples = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("ab_9 .,-'\n\téßİΣ日") + ["̇", "😀"]), max_size=12))
    def collect(v):
        samples.append(v)

    collect()
    df = spark.createDataFrame([(v,) for v in samples], "v string")
    got = [(r.v, r.w) for r in df.select("v", split_words("v").alias("w")).collect()]
    bad = [(v, w) for v, w in got if w != model(v)]
    assert not bad, bad[:5]

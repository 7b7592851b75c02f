"""DuckDB fragments for the reference SQL that tests compare the jobs with.

DuckDB's ``upper``/``lower`` use one-to-one mappings, so the fragments add the
parts of the Unicode default full mappings it lacks: characters whose upper
case is longer than one character, ``İ`` lower-casing to ``i`` plus U+0307,
and the final-sigma rule (capital sigma after a cased letter and not before
one lower-cases to ``ς``; case-ignorable characters in between are skipped).
"""

from __future__ import annotations

# Basic-plane characters whose full upper-case mapping has several characters,
# derived from Python's Unicode tables.
MULTI_UPPER = [chr(c) for c in range(0x80, 0x10000) if len(chr(c).upper()) > 1]

CASED = r"\p{Lu}\p{Ll}\p{Lt}"
# Case-ignorable: marks, format characters, modifier letters and symbols, and
# the word-internal punctuation of the word-break rules.
CASE_IGNORABLE = (r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:·\x{0387}\x{05F4}\x{2018}\x{2019}"
                  r"\x{2024}\x{2027}\x{FE13}\x{FE52}\x{FE55}\x{FF07}\x{FF0E}\x{FF1A}")
FINAL_SIGMA = f"([{CASED}][{CASE_IGNORABLE}]*)Σ([{CASE_IGNORABLE}]*)([^{CASED}{CASE_IGNORABLE}]|$)"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def upper_full(e: str) -> str:
    for ch in MULTI_UPPER:
        e = f"replace({e}, {quote(ch)}, {quote(ch.upper())})"
    return f"upper({e})"


def lower_full(e: str) -> str:
    dotted = f"replace({e}, 'İ', 'i' || chr(775))"
    return f"lower(regexp_replace({dotted}, {quote(FINAL_SIGMA)}, '\\1ς\\2\\3', 'g'))"


def split_words(v: str) -> str:
    """ASCII word runs with the empty-string and leading-separator rules."""
    words = f"regexp_extract_all({v}, '\\w+')"
    return (f"CASE WHEN {v} = '' THEN [''] "
            f"WHEN regexp_matches({v}, '^\\W+\\w') THEN list_prepend('', {words}) "
            f"ELSE {words} END")


def tokens(source: str, v: str, keep: str = "partition_id, log_offset, key") -> str:
    """One row per word of ``v`` over ``source``: ``keep``, pos, word."""
    return (f"SELECT {keep}, CAST(UNNEST(range(len(_a))) AS INTEGER) AS pos, UNNEST(_a) AS word "
            f"FROM (SELECT *, {split_words(v)} AS _a FROM {source})")


TEXT = "(SELECT DISTINCT * FROM text_records)"
INTS = "(SELECT DISTINCT * FROM int_records)"
LOWER_WORDS = tokens(TEXT, lower_full("value"))


def latest_rows(source: str, key: str = "key", order: str = "log_offset DESC, partition_id DESC") -> str:
    """Rows of ``source`` that are last per key in log order."""
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
            f"FROM {source}) WHERE _rn = 1")


WRITES = "(SELECT DISTINCT * FROM text_records WHERE key IS NOT NULL AND value IS NOT NULL)"


def restart_positions(app: str | None = None) -> str:
    where = f"WHERE app_id = {quote(app)}" if app else ""
    return (f"SELECT app_id, topic, partition_id, committed_offset AS restart_offset, committed_at, commits "
            f"FROM (SELECT *, row_number() OVER (PARTITION BY app_id, topic, partition_id "
            f"ORDER BY committed_at DESC, committed_offset DESC) AS _rn, "
            f"count(*) OVER (PARTITION BY app_id, topic, partition_id) AS commits "
            f"FROM (SELECT DISTINCT * FROM committed_offsets {where})) WHERE _rn = 1")


def records_after(app: str, source: str) -> str:
    """Distinct records of ``source`` at or after the app's restart positions."""
    pos = restart_positions(app)
    return (f"(SELECT r.* FROM {source} r LEFT JOIN ({pos}) p "
            f"ON r.topic = p.topic AND r.partition_id = p.partition_id "
            f"WHERE r.log_offset >= coalesce(p.restart_offset, r.log_offset))")

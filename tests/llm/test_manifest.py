"""The manifest against a plain Merkle tree.  All texts are made up."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from recordflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text, lang, source, n_chars, *_):
    values = [None if v is None else str(v) for v in (doc, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root over ``nodes`` and, for each, its siblings on every level as a list of (place, run without it)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 8:place - place % 8 + 8]
            paths[i].append((place % 8, run[:place % 8] + run[place % 8 + 1:]))
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [place // 8 for place in at]
    return nodes[0], paths


def expected(rows, tampered):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = [climb([leaf(*r) for r in sorted(trees[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))]) for n in names]
    root, above = climb([subroot for subroot, _ in below])
    for name, (subroot, paths), top in zip(names, below, above):
        for row, path in zip(sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))), paths):
            folded = leaf(row[0], tampered(row), *row[2:])
            for place, siblings in path + top:
                folded = digest(*siblings[:place], folded, *siblings[place:])
            yield row[0], leaf(*row), subroot, root, digest(*[s for _, siblings in path + top for s in siblings]), folded, folded == root


def lower(row):
    return "".join(c.lower() if c < "\x80" else c for c in row[1]) if row[1] and row[0] is not None and crc32(str(row[0]).encode()) % 3 == 0 else row[1]


def key(row):
    return row[0] is not None, row[0] or 0, row[1:]


@pytest.mark.parametrize("sizes", [{"en": 150, None: 9, "de": 8, "": 1}, {"en": 1}, {f"l{i:02}": 1 + i % 10 for i in range(20)}])
def test_equals_plain_tree(spark, sizes):
    texts = ["Some Text", "ÀÉ no ascii capitals", "", None, "LONG " * 30_000]
    rows, doc = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc += 3
            rows.append((doc, texts[doc % 5], lang, ("a", None)[doc % 2], None if doc % 7 == 0 else doc, "x", "y"))
    if len(rows) > 1:
        rows += [rows[0], rows[0], (None, "Text", "en", None, None, "x", "y")]
    lost = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", manifest.LETTERS_UPPER, manifest.LETTERS_LOWER)).otherwise(F.col("text"))
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), lost).collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows, lower), key=key)


def test_untouched_documents_are_verified_and_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([(i, f"T{i}", "en", "a", 2, "", "") for i in range(70)], SCHEMA)
    assert manifest.manifest(docs).where("verified").count() == 70
    assert manifest.manifest(docs.limit(0)).count() == 0

"""Spelling variants against plain Python.  All texts are made up."""

import re
from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import pytest

from recordflow.llm import spelling_variants


def near(a, b):
    """One insertion, deletion or replacement apart, by trying them all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts):
    """(word, form, root, n, n_near, form_n) by comparing all words with all."""
    forms, rows = {}, []
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = (others[0][1] if others and -others[0][0] >= 2 * n else None, len(others))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.append((word, form, root, counts[word], n_near, counts.get(form)))
    return sorted(rows)


@pytest.mark.parametrize("letters,longest", [("ab", 8), ("abcé", 6)])
def test_groups_equal_brute_force(spark, letters, longest):
    draw = Random(letters)
    every = ["".join(w) for size in range(5, longest + 1) for w in product(letters, repeat=size)]
    counts = {w: draw.choice([3, 4, 7, 9, 20, 50]) for w in draw.sample(every, 250)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert sorted(map(tuple, spelling_variants.group_variants(words).collect())) == grouped(counts)


def test_words_of_documents(spark):
    long = " ".join(f"wörter{'abcdefghij'[i % 10]}xyz" for i in range(20_000))
    texts = [None, "", "a bc, don't", "Straße STRASSE straße ÀÉÎ_ÀÉÎÕÜ×÷ÿ", long, "WORLD world wOrld " * 3, "漢字 кириллица"]
    rows = [(i, texts[i % len(texts)]) for i in range(700)] + [(None, texts[3])] * 3
    expected = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = crc32(f"{doc}:{run}".encode())
            if doc is not None and h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += 1
    found = spelling_variants.word_counts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert dict(map(tuple, found.collect())) == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_pivots_are_the_rarest_two_that_do_not_overlap():
    draw = Random(7)
    for _ in range(300):
        at = sorted(draw.sample(range(12), draw.randint(3, 7)))
        grams = [(i, draw.randint(1, 5)) for i in at]
        one, two = spelling_variants.pivots(grams)
        cost = dict(grams)
        assert two - one >= 2 and cost[one] + cost[two] == min(cost[a] + cost[b] for a in at for b in at if b - a >= 2)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, word string, n string")
    assert spelling_variants.group_variants(spelling_variants.word_counts(empty)).count() == 0

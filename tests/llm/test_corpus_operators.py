"""Corpus operators against plain Python on small tables built here.  All texts and identifiers are made up."""

import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm import (class_model, edit_fingerprints, language, mixing, near_duplicates, packing, page_text, personal_data,
                            repeated_lines, storage, vector_duplicates)
from recordflow.llm.components import connected_components
from recordflow.llm.page_blocks import labelled_pages, page_blocks
from recordflow.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
LONG = " ".join(f"word{i % 700}" for i in range(3000))
NEAR = [" ".join(f"t{i}" if i != 7 * k else "changed" for i in range(60 + k)) for k in range(4)]
TEXTS = [None, "", "   ", "one", "The same line here\nshort\nother line of one", "the same line HERE  \nshort\nanother line entirely", LONG, LONG, *NEAR,
         "mail jo@ex.org or 10.0.0.256 and 10.0.0.7, card 4111 1111 1111 1111, call +1 (705) 555-5569 now", "123 456", "ünïcode 漢字 😀 text\n\n\n"]
# Ids with a gap, a repeated row and one without id; ``size`` clashes with a column of the mix.
ROWS = [(3 * i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], len(t or ""), "x") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[4], (None, "the same line here", "en", "a", 18, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_language_of_held_out_texts(spark, empty):
    letters = {"x": "abcde", "y": "defgh"}
    draw = np.random.default_rng(1)
    rows = [(i, "".join(draw.choice(list(letters["xy"[i % 2]] + " "), 60)), "xy"[i % 2]) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 34", "x")], "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id < 100"))
    found = df.select("doc_id", "lang", language.predict(spark, F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 <= r.p.score <= 1 for r in found if 100 <= r.doc_id < 900)
    assert [r.p.lang for r in found if r.doc_id >= 900] == ["und", "und"]
    assert df.select(language.predict(spark, F.col("text"), language.train(empty)).alias("p")).where("p.lang != 'und'").count() == 0


def test_a_language_of_many_copies_is_learned_from_each_text_once(spark):
    rows = [("abc", "x")] * 900 + [("bcd", "x")] * 900
    languages, matrix = language.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=2)
    once = language.train(spark.createDataFrame([("abc", "x"), ("bcd", "x")], "text string, lang string"))
    assert languages == ["x"] and np.array_equal(matrix, once[1]) and matrix[:-1].std() > 0


def test_mix_meets_targets_to_the_word(docs, empty):
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r["size"] == len(words(r.text)) and r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 2 and target[s] <= 3 * sizes[s] for s in sizes)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns and sum(len(words(r.text)) for r in texts.collect()) == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


def test_repeated_lines_stay_in_the_first_document(docs, empty):
    key = lambda line: line.encode().lower().strip(b" \t\n\r\x0b\x0c").decode()
    order = lambda i: (i is None, i or 0)
    where = {}
    for doc, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            where.setdefault(key(line), set()).add(doc)
    expected = sorted(((d, "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or min(where[key(x)], key=order) == d)) for d, t, *_ in ROWS), key=lambda r: (order(r[0]), r[1]))
    found = repeated_lines.drop_repeated_lines(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=lambda r: (order(r[0]), r[1])) == expected
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_a_line_may_run_over_many_partitions():
    import pyarrow as pa
    rows = [(1, 1, d, d, 0) for d in range(5)] + [(2, 0, 9, 9, 1)]
    batch = lambda part: pa.RecordBatch.from_pydict(dict(zip(("high", "low", "doc", "text_key", "position"), map(list, zip(*part)))))
    out = [r for b in repeated_lines.stream_repeats(iter([batch(rows[:2]), batch(rows[2:])])) for r in b.to_pylist()]
    assert [r["doc"] for r in out if not r["open"]] == [1, 2, 3, 4]
    assert {(r["high"], r["doc"]) for r in out if r["open"]} == {(1, 0), (2, 9)}


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for d, t, *_ in ROWS if d is not None and (w := words(t))}
    least = {d: d for d, *_ in ROWS if d is not None}
    for _ in ROWS:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(ROWS) and any(not r.kept for r in found)
    assert all(r.component_id == least.get(r.doc_id) and r.n_shingles == len(sets.get(r.doc_id, ())) for r in found if r.doc_id is not None)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_packed_pieces_restore_all_tokens(docs, empty):
    tokenizer = packing.default_tokenizer()
    pieces = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    plain = Tokenizer.from_str(tokenizer)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        by_doc.setdefault(p.doc_id, {}).update({p.start: p.ids})
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc, text, *_ in ROWS:
        assert [i for _, ids in sorted(by_doc[doc].items()) for i in ids] == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for spans in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(spans)] == [0, *ends[:-1]]
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_ids_are_those_of_the_tokenizer_file():
    tokenizer = packing.default_tokenizer()
    encoder, plain = packing.encoder(tokenizer), Tokenizer.from_str(tokenizer)
    draw = np.random.default_rng(5)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "a", "B", "é", "漢", "'s", "12", "...", "<|endoftext|>", "the", "\r\n", "%%%", "\u3000", "\x85", "😀", "²", "\0"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(3000)] + [*plain.get_vocab(), "a" * 300_000, " " * 300_000]
    assert all(encoder.encode(t, allowed_special="all") == plain.encode(t, add_special_tokens=False).ids for t in texts)


def test_little_padding(spark):
    sizes = np.random.default_rng(8).geometric(0.01, 600)
    rows = [(i, " ".join(["the"] * int(n))) for i, n in enumerate(sizes)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), packing.default_tokenizer(), with_ids=False)
    used, sequences = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert used / (2048 * sequences) > 0.9


def test_scores_by_single_words_and_by_classes(docs, empty):
    model = class_model.train(docs.where("doc_id < 21"))
    counts = {}
    for doc, text, *_ in ROWS:
        if doc is not None and doc < 21:
            for w in [*words(text), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in class_model.score(docs.select("doc_id", "text", F.col("text").alias("copy")), model).collect():
        tokens = [*words(r.copy), None]
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert r.n_tokens == len(tokens) and r.n_known == sum(t in counts for t in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert class_model.score(docs.select("doc_id", "text"), class_model.train(empty)).count() == len(ROWS)


def test_rare_words_get_the_class_of_their_contexts(spark, monkeypatch):
    # With so small tables, nearly all words are beyond them.  Colours and verbs share their endings, not their contexts.
    monkeypatch.setattr(class_model, "FIRST_WORDS", 8)
    monkeypatch.setattr(class_model, "TABLE_WORDS", 12)
    texts = [t for i in range(150) for t in (f"the c{i}x car is new", f"they v{i}x it to us")] * 2
    model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    group = {r.word.decode(): r["class"] for r in model.counts.collect()}
    assert len(group) == 300 + 9
    colours, verbs = ([group[f"{kind}{i}x"] for i in range(150)] for kind in "cv")
    assert max(map(colours.count, colours)) > 140 and max(map(verbs.count, verbs)) > 140 and not set(colours[:1]) & set(verbs)
    tests = spark.createDataFrame([(0, "the c1x car is new"), (1, "the v1x car is new"), (2, "the c1x c2x v3x unseen"), (3, "")], "i int, text string")
    scores = {r.i: r.score for r in class_model.score(tests, model).collect()}
    assert scores[0] > scores[1] + 1
    for i, text in ((0, "the c1x car is new"), (2, "the c1x c2x v3x unseen"), (3, "")):
        counts = {r.word: (r.n, r["class"]) for r in model.counts.collect()}
        path = [counts.get(w, (0, model.unseen)) for w in [b"", *words(text), b""]]
        expected = sum(model.transitions[a, b] + np.log10(n + 0.5) - model.totals[b] for (_, a), (n, b) in zip(path, path[1:]))
        assert scores[i] == pytest.approx(expected)


def test_texts_are_split_at_once_into_the_same_words():
    draw = np.random.default_rng(4)
    parts = [*map(chr, range(0x30)), "A", "b", "Z", "\x7f", "\x85", "\xa0", "é", "É", "\u2003", "\u3000", "漢", "😀"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 20))) for _ in range(2000)] + [None, "", " ", "\n\n", "A"]
    tokens, bounds = class_model.tokens_of(pa.array(texts))
    assert [tokens[a:b].to_pylist() for a, b in zip(bounds, bounds[1:])] == [[*words(t), b""] for t in texts]
    frequent = pa.array([b"", b"b", b"a"])
    same, codes, others, which = class_model.in_table(pa.array(["a x b", "", "y x a"]), frequent)
    assert same.tolist() == [0, 4, 5, 9] and codes.tolist() == [2, -1, 1, 0, 0, -1, -1, 2, 0]
    assert others.take(pa.array(which)).to_pylist() == [b"x", b"y", b"x"]


def test_the_last_turn_sums_up_classes_only(spark):
    coded = spark.createDataFrame([([1, 2, 0],), ([2, 0],)], "codes array<int>")
    rare = spark.createDataFrame([], "id long, before array<int>, after array<int>, class int, cells array<int>")
    groups = np.r_[0, np.arange(1, 3), np.zeros(3000, int), -1]
    blocks = {only: class_model.count_neighbours(coded.coalesce(1), rare, groups, 0, only).toArrow().sort_by("block") for only in (False, True)}
    assert len(blocks[True]) == 1 < len(blocks[False])
    table, same = (class_model.from_block(found["counts"][-1])[:class_model.CLASSES**2].reshape(class_model.CLASSES, -1) for found in blocks.values())
    assert (table == same).all() and table.sum() == 5 and table[0, 1] == table[0, 2] == table[1, 2] == 1 and table[2, 0] == 2


def test_learning_classes_stores_no_word_pairs(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(storage, "scratch_dir", lambda *of: stored.append(scratch_dir(*of)) or stored[-1])
    # Made-up texts: 20,000 words, 200 different ones, and nearly as many pairs of them as can be.
    draw = np.random.default_rng(7).integers(0, 200, (200, 100))
    class_model.train(spark.createDataFrame([(" ".join(f"w{i}" for i in line),) for line in draw.tolist()], "text string"))
    assert 0 < sum(spark.read.schema("n int").parquet(path).count() for path in stored) < 5 * (200 + 200)


def test_no_single_exchange_improves_the_classes():
    pairs = np.random.default_rng(6).integers(0, 30, (14, 14)).astype(float)
    pairs[:7, 7:] += 60

    def likelihood(classes):
        member = np.eye(3)[classes]
        table = member.T @ pairs @ member
        gain = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return gain(table) - gain(table.sum(0)) - gain(table.sum(1))

    found = class_model.exchange_classes(pairs, classes=3, sweeps=50)
    moves = [np.where(np.arange(14) == unit, to, found) for unit in range(14) for to in range(3)]
    assert max(map(likelihood, moves)) <= likelihood(found) + 1e-6
    assert likelihood(found) > likelihood(np.arange(14) % 3)


def test_fingerprints_follow_edits(spark, docs):
    draw = np.random.default_rng(2)
    one, other = ("".join(draw.choice(list("abcdefgh "), 4000)) for _ in "ab")
    edited = one[:900] + "inserted" + one[900:2500] + one[2510:]
    prints = edit_fingerprints.fingerprints([one, edited, other, "", one])
    assert prints[0] == prints[4] and edit_fingerprints.likeness(prints[0], prints[1]) > 0.7 > 0.3 > edit_fingerprints.likeness(prints[0], prints[2])
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    assert {(r.doc_id, r.like) for r in edit_fingerprints.similar_texts(table, 0.7).collect()} >= {(1, 0), (4, 0)}
    rows = edit_fingerprints.with_next(docs).select("slice", "tail", "doc_id", "text").mapInArrow(
        edit_fingerprints.compare_with_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    assert sorted((r.n_chars for r in rows.collect())) == sorted(len(t or "") for _, t, *_ in ROWS)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    close = base[0] + 0.02 * draw.normal(size=(80, 16))
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate([*base, *close])]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, rows[0][1], None), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    found = {r.vec_id: r for r in vector_duplicates.near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.arange(140)[:, None] % 2 == np.arange(140) % 2) & ~np.eye(140, dtype=bool)
    assert [found[i].n_links for i in range(140)] == linked.sum(1).tolist()
    assert [found[i].n_links for i in range(900, 907)] == [0, 0, 0, 0, 0, 1, 1] and found[906].component_id == 905


def test_sure_spans_equal_plain_patterns(docs, empty):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    texts = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for doc, text, *_ in ROWS:
        for kind, pattern in plain.items():
            assert [(s.start, s.end) for s in texts[doc][kind]] == [m.span() for m in re.finditer(pattern, text or "")]
    found = texts[3 * 12]
    assert [s.match for s in found.ip] == ["10.0.0.7"] and [s.match for s in found.card] == ["4111 1111 1111 1111"]
    assert personal_data.find_personal_data(empty).count() == 0


def test_cues_reveal_numbers_in_another_form(spark):
    seeds = [(i, f"so telephone: +1 (705) 555-{1000 + i} it is") for i in range(12)]
    df = spark.createDataFrame([*seeds, (50, "the telephone: 705 555 1234 rings"), (51, "sizes 705 555 9999 fit"), (52, "or 705 555 1234 again")], "doc_id long, text string")
    more = {r.doc_id: [s.match for s in r.more_phone] for r in personal_data.find_personal_data(df).collect()}
    assert more[50] == more[52] == ["705 555 1234"] and more[51] == []


def test_revealed_numbers_reveal_further_cues(spark):
    texts = [f"so telephone: +1 (705) 555-{1000 + i} it is" for i in range(40)]
    texts += [f"{cue} 705 555 {2000 + i} rings" for i in range(8) for cue in ("telephone:", "fax")] + ["fax 705 555 3000 rings", "sizes 705 555 4000 fit"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [s.match for s in r.more_phone] for r in personal_data.find_personal_data(df).collect()}
    assert more[56] == ["705 555 3000"] and more[57] == [] and all(more[i] for i in range(40, 56))


def test_words_common_in_texts_without_numbers_are_no_cues(spark):
    seeds = [(i, f"please call +1 (705) 555-{1000 + i} now") for i in range(5)]
    df = spark.createDataFrame([*seeds, *[(i, "we call it a day") for i in range(10, 60)], (90, "they call 705 555 1234 a size")], "doc_id long, text string")
    assert personal_data.find_personal_data(df).where("size(more_phone) > 0").count() == 0


def test_main_text_of_unseen_layouts(spark):
    model = page_text.train(labelled_pages(200), steps=80)
    pages = [page_blocks(p) for p in labelled_pages(60, seed=9)]
    right = [(b.label or 0) == label for blocks in pages for b, label in zip(blocks, model.decode(blocks))]
    assert np.mean(right) > 0.97
    html = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><script>no()</script><p>Some  text\n here, and more of it.</article><footer>Imprint</footer>"
    df = spark.createDataFrame([(html,), (None,), ("",), ("<",)], "html string")
    assert [r[0] for r in df.select(page_text.main_text(F.col("html"), model, spark)).collect()][:3] == ["A & B\nSome text here, and more of it.", "", ""]

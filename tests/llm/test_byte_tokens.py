"""Tokens against the tokenizer's own library.  All texts are made up."""

import tiktoken

from recordflow.llm import byte_tokens

LONG = " ".join(f"w{i % 977} don't" for i in range(60_000))
TEXTS = [None, "", " ", "a", "  two  spaces ", "I'm we'LL they've'd 's''s 12 345,67 ...!?\n\n\t x\r\n ", "naïve 漢字かな кириллица   x \x1c\x1f \x85y",
         "😀😀 é ½²Ⅷ a\x00b �", LONG, LONG, "<|endoftext|>"]


def own(ranks):
    return tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT, mergeable_ranks=byte_tokens.token_bytes(ranks), special_tokens={})


def test_ids_and_bytes_equal_the_library(spark, monkeypatch):
    ranks = byte_tokens.default_ranks()
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x11000)]))
    texts = [*TEXTS, *[every[i:i + 3000] for i in range(0, len(every), 3000)], *[" ".join(every[i:i + 3000]) for i in range(0, len(every), 3000)]]
    rows = [(None if i == 5 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = byte_tokens.decode_documents(byte_tokens.encode_documents(docs, ranks), ranks).collect()
    expected = [(doc, own(ranks).encode_ordinary(text or ""), (text or "").encode()) for doc, text, _ in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids, bytes(r.bytes)) for r in found), key=order) == sorted(expected, key=order)


def test_blocks_do_not_matter(spark):
    split = byte_tokens.regex.compile(byte_tokens.SPLIT).findall
    one = byte_tokens.Block(1)
    for i, text in enumerate(["a b a", "", "b c"]):
        one.add(i, text, split)
    docs, words = one.rows(1)
    row = docs.to_pylist()[0]
    places, listed = byte_tokens.unpacked(row["places"], sum(row["lengths"])), words["words"].flatten().to_pylist()
    assert row["lengths"] == [3, 0, 2] and [listed[i] for i in places] == ["a", " b", " a", "b", " c"]


def test_no_documents(spark):
    ranks = byte_tokens.default_ranks()
    assert byte_tokens.encode_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0

"""Removal of repeated strings against a search for every string."""

from __future__ import annotations

from collections import Counter

import numpy as np

from sorteio.llm import repeats
from sorteio.llm.repeats import remove_repeats
from sorteio.llm.suffix_array import repeated


def _expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum()) if len(d) else 0
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), runs))
    return out


def _texts():
    rng = np.random.default_rng(4)
    words = ["alpha", "béta", "gamma", "delta", "x", "東京", "longerword", "\n"]

    def prose(n):
        return " ".join(rng.choice(words, n))

    line, passage = "the common line of all pages, " * 2, prose(40)
    texts = [None, "", "short", "a" * 100, "a" * 100, "b" * 65, "b" * 64 + "c" + "b" * 64, "ab" * 90, passage[:64], passage[5:69] + "!"]
    texts += [prose(rng.integers(1, 80)) + line + prose(rng.integers(1, 80)) for _ in range(30)]
    texts += [prose(20) + passage[i:] + prose(20) for i in range(0, 60, 7)]
    return texts + [texts[12], texts[12], texts[12] + "x"]


def test_equals_a_search_for_every_string(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)
    want = _expected(texts, 64)
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, 64).collect()}
    assert [rows[i] for i in range(len(texts))] == want
    # The same with small shards, crowded anchors and long texts in several parts.
    for name, value in (("_SHARD_BYTES", 2000), ("_CROWD", 2), ("_BLOCK_BYTES", 150)):
        monkeypatch.setattr(repeats, name, value)
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, 64).collect()}
    assert [rows[i] for i in range(len(texts))] == want


def test_no_shard_grows_with_the_texts_that_share_a_passage(spark, monkeypatch):
    rng = np.random.default_rng(8)

    def own(n):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), n))

    passage, search = own(100), repeats._search

    def bounded(length):
        inner = search(length)

        def checked(shard):
            size = sum(len(b.as_py()) for b in shard["bytes"])
            assert size < 12_000, f"a shard of {size} bytes"
            return inner(shard)
        return checked

    for name, value in (("_SHARD_BYTES", 2000), ("_CROWD", 20), ("_search", bounded)):
        monkeypatch.setattr(repeats, name, value)
    texts = [own(90) + passage + own(90) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, 64).collect()}
    assert [rows[i] for i in range(len(texts))] == _expected(texts, 64)


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "x" * 300), (7, "x" * 199)], "doc_id long, text string")
    rows = remove_repeats(docs).collect()
    assert {(r.doc_id, r.n_removed) for r in rows} == {(None, 300), (7, 0)}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_positions_of_random_strings():
    rng = np.random.default_rng(6)
    for _ in range(200):
        strings = [rng.integers(1, rng.integers(2, 5), rng.integers(1, 25)) for _ in range(rng.integers(1, 5))]
        text = np.concatenate([np.append(s, 0) for s in strings]).astype(np.uint8)
        length, whole = int(rng.integers(1, 7)), text.tobytes()
        seen = Counter(whole[i:i + length] for i in range(len(whole)))
        assert repeated(text, length).tolist() == [
            len(w := whole[i:i + length]) == length and 0 not in w and seen[w] > 1 for i in range(len(whole))]

"""Near duplicates against the similarity of every pair."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from sorteio.llm.components import connected_components
from sorteio.llm.near_dedup import differences, drop_near_duplicates, near_duplicates, shingles, signatures
from sorteio.llm.text_bytes import text_buffer


def _bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def _similarity(a, b):
    a, b = _bag(a), _bag(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def _classes(texts):
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if (texts[i] or "") == (texts[j] or "") or _similarity(texts[i], texts[j]) >= 0.8:
            a, b = sorted((top(i), top(j)))
            parent[b] = a
    return {i: top(i) for i in range(len(texts))}


def _corpus(rng):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "", "one two", "one two", "one  two", "x", "a b " * 60, "a b " * 70, "a b " * 200]
    for _ in range(25):
        base = list(rng.choice(words, rng.integers(60, 300)))
        texts.append(" ".join(base))
        for _ in range(rng.integers(0, 8)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 8)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_classes_equal_all_pairs(spark):
    texts = _corpus(np.random.default_rng(3))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int").repartition(6)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == _classes(texts)
    size = Counter(r.class_id for r in rows)
    assert all(r.class_size == size[r.class_id] for r in rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(size)


def test_links_between_texts_unlike_their_original(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(5000)]

    def edited(text, places):
        text = list(text)
        for at in rng.choice(len(text), places, replace=False):
            text[at] = rng.choice(words)
        return text

    original = list(rng.choice(words, 150))
    copies = [edited(original, n) for n in rng.integers(1, 11, 60)]
    copies += [edited(copies[i], 2) for i in range(0, 60, 6)]
    texts = [" ".join(t) for t in [original, *copies]]
    expected = _classes(texts)
    assert 1 < len(set(expected.values())) < 61
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == expected


def test_differences_are_those_of_multisets():
    a, b = "x y z u v " * 4 + "p q r s t", "x y z u v " * 2 + "k l m n o p q r s t"
    text, hashes = differences(*(shingles(*text_buffer(pa.array(["same words here", t]))) for t in (a, b)))
    assert set(text.tolist()) == {1} and len(set(hashes.tolist())) == len(hashes)
    assert len(hashes) == sum(((_bag(a) - _bag(b)) + (_bag(b) - _bag(a))).values())


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "other"), (None, "z"), (None, "z"), (None, None)], "doc_id long, text string")
    assert near_duplicates(docs).count() == 6
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        [(1, "a b c"), (1, "other"), (None, "z"), (None, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    a, b = "x y z u v " * 9 + "p q r s t k l m n o " * 3, "x y z u v " * 4 + "p q r s t k l m n o " * 5
    keys, counts = shingles(*text_buffer(pa.array([a, b])))
    s = signatures(keys, counts, 2, 20_000)
    assert abs((s[0] == s[1]).mean() - _similarity(a, b)) < 0.015


def test_components_of_paths_and_stars(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    rng.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame([tuple(map(int, x)) for x in links], "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}

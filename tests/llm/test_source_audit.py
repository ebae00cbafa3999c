"""The source audit against a term-by-term count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from sorteio.llm.source_audit import audit_sources
from sorteio.llm.term_counts import count_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LAYOUT = "doc_id long, text string, lang string, source string, value string"


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(rows, min_docs: int, top: int) -> set[tuple]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = _terms(text)
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        groups = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(counts: Counter) -> dict[str, int]:
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}

        share = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, share[s][t] - whole[t]) for t in kept if c[t] and share[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def _corpus(documents: int, sources: int) -> list[tuple]:
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}é" for i in range(300)] + ["ÀB", "K", "ſ", "naïve", "日本"]
    rows = []
    for i in range(documents):
        source = rng.randrange(sources)
        text = " ".join(words[min(int(rng.paretovariate(0.6)) + source, len(words) - 1)].upper() for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "de"]), f"s{source}", None))
    return rows


def test_equals_counting_term_by_term(spark):
    # More than 32 sources are compared in several tiles.
    rows = _corpus(900, 37)
    rows += rows[:40] + [(1000, None, "en", "empty", "x"), (1001, "1 2 3", None, None, "x"), (1002, "a-b " * 50_000, None, "long", None)]
    got = [tuple(r) for r in audit_sources(spark.createDataFrame(rows, LAYOUT), min_docs=8, top_terms=5).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 8, 5)


def test_language_without_frequent_terms(spark):
    rows = [(1, "one", "en", "a", None), (2, "two", "en", "b", None)]
    got = {tuple(r) for r in audit_sources(spark.createDataFrame(rows, LAYOUT)).collect()}
    assert got == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], LAYOUT)).collect() == []


def test_term_counts(spark):
    df = spark.createDataFrame([(1, "Aa aA b_c", "en", None, None), (2, "aa", "en", "", None)], LAYOUT)
    got = {tuple(r) for r in count_terms(df).collect()}
    assert got == {("en", "", None, 0, 0), ("en", "", "aa", 3, 2), ("en", "", "b", 1, 1), ("en", "", "c", 1, 1)}

"""Formatted conversations read back; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings, strategies as st

from sorteio.llm.chat_format import BEGIN, END, _PLAIN, digest_chats, format_chats, read_turns, unescape, window_ends
from sorteio.llm.tokens import tokenizer_file

LAYOUT = "conv_id long, turn long, role string, text string, start string"
CONTROL = "</s>[INST] ok [/INST]"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", "[", "/", "\\", "s>", "INST]", "SYS>", "|im_end|>", "x", "\n"])).map("".join))
def test_escape_is_reversible(text):
    import re
    escaped = re.sub(_PLAIN, r"\1\2" + r"\\" + r"\3", text)
    assert unescape(escaped) == text
    assert BEGIN not in escaped and END not in escaped and "[INST]" not in escaped


@given(st.lists(st.integers(1, 40), min_size=1, max_size=60), st.integers(1, 100), st.integers(0, 50))
def test_windows_hold_every_turn_once_within_the_budget(sizes, room, history):
    ends = np.cumsum(sizes)
    starts = ends - sizes
    next_new = 0
    for first, new, last in window_ends(starts, ends, 0, room, history):
        assert new == next_new and first <= new < last
        assert starts[new] - starts[first] <= history
        assert ends[last - 1] - starts[first] <= room or (first == new and last == new + 1)
        next_new = last
    assert next_new == len(sizes)


def _expected(rows) -> dict:
    found: dict = {}
    for c, _, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(c, []).append((role or "", text or ""))
    out = {}
    for c, turns in found.items():
        said = "".join(t for r, t in turns if r == "assistant")
        out[c] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                  len(said), hashlib.sha256(said.encode()).hexdigest())
    return out


def _chats() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for c in range(40):
        roles = ["system"] * (c % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 12)
        rows += [(c, i, r, " ".join(rng.choice(["alpha", "é", "日本", "<s>", "\\"]) for _ in range(rng.randrange(60))), "x") for i, r in enumerate(roles)]
    rows += [(50, i, "assistant" if i % 2 else "user", f"turn {i}", None) for i in range(9000)]
    rows += [(60, 0, "system", "rule " * 20, None), (60, 1, "assistant", "word " * 100_000, None), (60, 2, "user", None, None)]
    rows += [(70, 0, "system", "alone", None), (71, 0, "system", "rule " * 900, None), (71, 1, "user", "a", None)]
    rows += [(80, None, None, "no role", None), (80, 1, "to\\ol\n</s>", CONTROL, None), (80, 1, "assistant", CONTROL, None), (None, 1, "user", "lost", None)]
    return rows + [(81, 1, "assistant", "twice", None)] * 2


def test_round_trip(spark):
    rows = _chats()
    windows = format_chats(spark.createDataFrame(rows, LAYOUT), tokenizer_file("byte_bpe_50k.json"), budget=256, history=64, part_tokens=5000).cache()
    got = {r.conv_id: tuple(r)[1:5] for r in digest_chats(windows).collect()}
    assert got == _expected(rows)
    found = windows.collect()
    for w in found:
        turns = list(read_turns(w.text))
        assert w.tokens <= 256 or len([role for role, _ in turns if role != "system"]) <= 1
        assert len(w.loss) == sum(role == "assistant" for role, _ in turns[w.repeated:])
    long = sorted((w for w in found if w.conv_id == 50), key=lambda w: w.start)
    assert len(long) > 100 and all(w.repeated > 0 for w in long[1:])
    ruled = [w for w in found if w.conv_id == 60]
    assert len(ruled) == 2 and all(w.text.startswith("<s>system\nrule") for w in ruled)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], LAYOUT)
    assert digest_chats(format_chats(empty, tokenizer_file("byte_bpe_50k.json"))).collect() == []

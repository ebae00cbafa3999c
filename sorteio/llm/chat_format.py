r"""Conversations as training texts that fit a token budget.

Every turn is written as ``<s>role``, a line break, its text and ``</s>``. Control
strings of common chat templates inside a role or text get a backslash after
their first character (``</s>`` becomes ``<\/s>``), one more if they have some
already, so reading takes one away and gets the text back.

A conversation too long for the budget is cut between turns. How far a window
reaches follows from running sums of the turns' tokens. Each window begins with
the system turn and some of the turns before it; these are repeated without loss,
so every assistant text is a target once.

Very long conversations are formatted in parts of about a million tokens, in
parallel; a part is given the turns that it repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import stored
from sorteio.llm.text_bytes import in_small_batches, slices, text_buffer
from sorteio.llm.tokens import encoder

BEGIN, END = "<s>", "</s>"
_TAILS = r"(/?(?:s|SYS)>|/?INST\]|\|[a-z_]+\|>)"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _TAILS, re.compile(r"([<\[])\\(\\*)" + _TAILS)
_PART_TOKENS, _BLOCK_TURNS = 1 << 20, 4096
WINDOWS = "conv_id long, start long, repeated int, tokens long, text string, loss array<struct<begin:int,end:int>>"


def _escape(column: F.Column) -> F.Column:
    return F.regexp_replace(column, _PLAIN, r"$1$2\\$3")


def unescape(text: str) -> str:
    """A text of a formatted turn as it was."""
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a window."""
    at = 0
    while at < len(formatted):
        line, end = formatted.index("\n", at), formatted.index(END, at)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[at + len(BEGIN):line]))
        yield role, unescape(formatted[line + 1:end])
        at = end + len(END)


def window_ends(starts: np.ndarray, ends: np.ndarray, first_new: int, room: int, history: int) -> Iterator[tuple[int, int, int]]:
    """First repeated turn, first new turn and end of each window.

    ``starts`` and ``ends`` are running sums of tokens before and after each turn.
    A turn that alone exceeds ``room`` gets a window of its own.
    """
    new = first_new
    while new < len(starts):
        first = min(int(np.searchsorted(starts, max(starts[new] - history, ends[new] - room))), new)
        last = max(int(np.searchsorted(ends, starts[first] + room, "right")), new + 1)
        yield first, new, last
        new = last


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_chats(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512, part_tokens: int = _PART_TOKENS) -> DataFrame:
    """Windows of all conversations: ``conv_id, start, repeated, tokens, text, loss``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first, and equal ones by role and text; repeated
    rows are turns of their own. A null role or text counts as empty, and rows
    with a null ``conv_id`` are one conversation.

    ``start`` counts the conversation's tokens before the first new turn of the
    window, ``repeated`` the turns at its beginning that stood in an earlier
    window: the system turn, if the conversation begins with one, and turns of up
    to ``history`` tokens. ``loss`` has the places of the new assistant texts, in
    code points. A window holds ``budget`` tokens at most unless its only new turn
    is longer. A system turn of more than half the budget is not repeated.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(BEGIN), _escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n"))
    turns = in_small_batches(conversations).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.char_length(header).alias("begin"), F.concat(header, _escape(F.coalesce("text", F.lit(""))), F.lit(END)).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, offsets = encoder(tokenizer).encode(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(offsets))], names=[*batch.schema.names, "tokens"])

    turns = stored(turns.mapInArrow(measure, "conv_id long, turn long, role string, begin int, text string, tokens long"), "turns")

    # Running sums over blocks of turns first, so that no conversation is summed in one task.
    block = F.floor(F.col("turn") / _BLOCK_TURNS)
    whole = Window.partitionBy("conv")
    blocks = (turns.groupBy(F.col("conv_id").alias("conv"), block.alias("block")).agg(F.sum("tokens").alias("n"))
              .select("conv", "block", (F.sum("n").over(whole.orderBy("block")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("all")))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turns = (turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("conv")) & block.eqNullSafe(F.col("block")))
             .withColumn("start", F.col("before") + F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")))
    own = F.floor(F.col("start") / part_tokens)
    system = (F.col("start") == 0) & (F.col("role") == "system") & (F.col("tokens") <= budget // 2)
    parts = (F.when(system, F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / part_tokens)))
             .when(F.col("start") >= (own + 1) * part_tokens - history, F.array(own, own + 1)).otherwise(F.array(own)))
    turns = (turns.select("conv_id", F.explode(parts).alias("part"), "start", (own == F.col("part")).alias("new"), system.alias("system"),
                          (F.col("role") == "assistant").alias("target"), "begin", "tokens", "text")
             .repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "start"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, _), group in groupby(_rows(batches), itemgetter(0, 1)):
            part = list(group)
            fixed = part[:1] if part[0][4] else []
            rest = part[len(fixed):]
            starts = np.array([t[2] for t in rest], np.int64)
            sizes = np.array([t[7] for t in rest], np.int64)
            repeated = next((i for i, t in enumerate(rest) if t[3]), len(rest))
            fresh = bool(fixed) and fixed[0][3]
            cuts = list(window_ends(starts, starts + sizes, repeated, budget - sum(t[7] for t in fixed), history))
            for first, new, last in cuts or [(0, 0, 0)] * fresh:
                chosen = fixed + rest[first:last]
                known = 0 if fresh else len(fixed) + new - first
                at = np.cumsum([0] + [len(t[8]) for t in chosen]).tolist()
                yield {"conv_id": conv_id, "start": 0 if fresh else rest[new][2], "repeated": known, "tokens": sum(t[7] for t in chosen),
                       "text": "".join(t[8] for t in chosen),
                       "loss": [{"begin": a + t[6], "end": b - len(END)} for t, a, b in zip(chosen[known:], at[known:], at[known + 1:]) if t[5]]}
                fresh = False

    return turns.mapInArrow(lambda batches: _batches(windows(batches), _WINDOW_LAYOUT), WINDOWS)


_WINDOW_LAYOUT = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("repeated", pa.int32()), ("tokens", pa.int64()), ("text", pa.string()),
                            ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
_DIGEST_LAYOUT = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _batches(rows: Iterator[dict], layout: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about a million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("text", ""))
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(held, schema=layout)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=layout)


def digest_chats(windows: DataFrame) -> DataFrame:
    """What formatted windows say when read back, a row per conversation.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break) cover all
    turns once, ``loss_chars`` and ``loss_sha256`` the texts under the loss mask,
    both as they were before escaping; ``formatted_chars`` counts the windows'
    code points. Windows stream by in order, so a conversation can have any length.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, group in groupby(_rows(batches), itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, repeated, text, spans in group:
                chars += len(text)
                for i, (role, said) in enumerate(read_turns(text)):
                    if i >= repeated:
                        n_turns += 1
                        turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = unescape(text[span["begin"]:span["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    ordered = windows.select("conv_id", "start", "repeated", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInArrow(lambda batches: _batches(read(batches), _DIGEST_LAYOUT),
                              "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

"""Packing tokenized documents into training sequences of fixed capacity.

Pieces above a third of the capacity fit at most twice into a sequence, so they
are paired greedily: the longest with the longest partner that still fits.
Shorter pieces then go, longest first, into the tightest gap that takes them.

Only lengths matter for that, and there are at most ``capacity`` of them: the
plan is made from the number of pieces of each length and says, per length,
which sequence and offset the k-th piece gets. It stays small whatever the size
of the corpus. Numbering the pieces of a length needs no sort and no large
group: each task numbers its own, and the tasks' counts are summed up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.text_bytes import in_small_batches, slices, text_buffer
from sorteio.llm.tokens import encoder, with_end_id
from sorteio.session import fresh_location

_SLICE_BYTES = 1 << 19
_PIECES = "doc_id long, piece int, start long, length long, token_ids binary"
_NUMBERS = "_task long, _rank long"


def _pieces(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids, ends = with_end_id(*encoder(path).encode(*text_buffer(batch.column("text"))), end_id)
            size = np.diff(ends)
            n = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, size[row] - start)
            places = np.append(4 * (ends[row] + start), 4 * len(ids))
            # Pieces stand one after the other, so the ids are one shared buffer.
            blobs = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            doc_ids = batch.column("doc_id").take(pa.array(row))
            for i in range(0, len(row), 4096):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.slice(i, 4096), "piece": piece[i:i + 4096].astype(np.int32), "start": start[i:i + 4096],
                    "length": length[i:i + 4096], "token_ids": blobs.slice(i, 4096).cast(pa.binary()),
                })
    return cut


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text, ended by ``end_id``, in pieces of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and gives
    one piece that holds only ``end_id``. ``token_ids`` holds little-endian
    32-bit ids. Repeated rows give repeated pieces.
    """
    return _texts(docs).mapInArrow(_pieces(tokenizer, capacity, end_id), _PIECES)


def _texts(docs: DataFrame) -> DataFrame:
    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


class PackingPlan:
    """For each length, runs of pieces and the places they get.

    A run ``(first, sequence, per_sequence, offset)`` says: from the ``first``-th
    piece of this length on, ``per_sequence`` pieces each go side by side from
    ``offset`` of ``sequence``, of the next sequence, and so on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._left = {n: c for n, c in counts.items() if c}
        self._used: dict[int, int] = defaultdict(int)
        self._runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
        self._pair_large()
        self._fill_gaps()
        rows = [(length, *run) for length in sorted(self._runs) for run in self._runs[length]]
        self._table = np.array(rows, np.int64).reshape(-1, 5)

    def _put(self, length: int, sequence: int, each: int, offset: int, pieces: int) -> None:
        self._runs[length].append((self._used[length], sequence, each, offset))
        self._used[length] += pieces
        self._left[length] -= pieces

    def _open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _pair_large(self) -> None:
        large = sorted((n for n in self._left if 3 * n > self.capacity), reverse=True)
        for length in large:
            while self._left[length]:
                partner = next((m for m in large if length + m <= self.capacity and self._left[m] > (m == length)), None)
                if partner is None:
                    count = self._left[length]
                    sequence = self._open(count)
                    self._put(length, sequence, 1, 0, count)
                    self._gaps[self.capacity - length].append((sequence, count))
                elif partner == length:
                    count = self._left[length] // 2
                    sequence = self._open(count)
                    self._put(length, sequence, 2, 0, 2 * count)
                    self._gaps[self.capacity - 2 * length].append((sequence, count))
                else:
                    count = min(self._left[length], self._left[partner])
                    sequence = self._open(count)
                    self._put(length, sequence, 1, 0, count)
                    self._put(partner, sequence, 1, length, count)
                    self._gaps[self.capacity - length - partner].append((sequence, count))

    def _fill_gaps(self) -> None:
        for length in sorted((n for n in self._left if 3 * n <= self.capacity), reverse=True):
            gap = length
            while self._left[length]:
                while gap < self.capacity and not self._gaps.get(gap):
                    gap += 1
                each = gap // length
                if gap == self.capacity:
                    sequence, count = self._open(-(-self._left[length] // each)), -(-self._left[length] // each)
                else:
                    sequence, count = self._gaps[gap].pop()
                offset, full = self.capacity - gap, min(count, self._left[length] // each)
                if full:
                    self._put(length, sequence, each, offset, full * each)
                    self._gaps[gap - each * length].append((sequence, full))
                rest = self._left[length] if full < count else 0
                if rest:
                    self._put(length, sequence + full, each, offset, rest)
                    self._gaps[gap - rest * length].append((sequence + full, 1))
                if (over := count - full - bool(rest)) > 0:
                    self._gaps[gap].append((sequence + full + bool(rest), over))

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``ranks``-th pieces of the given lengths."""
        shift = np.int64(44)
        run = self._table[np.searchsorted(self._table[:, 0] << shift | self._table[:, 1], lengths << shift | ranks, "right") - 1]
        nth = ranks - run[:, 1]
        return run[:, 2] + nth // run[:, 3], run[:, 4] + nth % run[:, 3] * lengths


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and each piece's number among the task's pieces of its length."""
    task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        if len(length) and length.max() >= len(seen):
            seen = np.append(seen, np.zeros(length.max() + 1 - len(seen), np.int64))
        order = np.argsort(length, kind="stable")
        values, first, n = np.unique(length[order], return_index=True, return_counts=True)
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(first, n) + np.repeat(seen[values], n)
        seen[values] += n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), task, np.int64)), pa.array(rank)],
            names=[*batch.schema.names, "_task", "_rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are
    carried along. Sequences are filled from offset 0 without gaps; equal pieces
    are packed one by one. No pieces give an empty result.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _placed(pieces.mapInArrow(_number, f"{schema}, {_NUMBERS}"), schema, capacity)


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``pack`` of ``tokenize_pieces``, with both steps in one Python worker per task to save memory."""
    cut = _pieces(tokenizer, capacity, end_id)
    return _placed(_texts(docs).mapInArrow(lambda batches: _number(cut(batches)), f"{_PIECES}, {_NUMBERS}"), _PIECES, capacity)


def _placed(pieces: DataFrame, schema: str, capacity: int) -> DataFrame:
    """Places for numbered pieces; ``schema`` describes their columns without the numbers."""
    spark = pieces.sparkSession
    path = fresh_location(spark, "packing")
    pieces.write.parquet(path)
    numbered = spark.read.parquet(path)
    counts = numbered.groupBy("length", "_task").agg(F.count("*").alias("n"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(not 0 < n <= capacity for n in by_length):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = PackingPlan(by_length, capacity)
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    names = [c for c in pieces.columns if c not in ("_task", "_rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() + batch.column("_before").to_numpy()
            sequence, offset = plan.places(batch.column("length").to_numpy(), rank)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"])

    return (numbered.join(counts, ["length", "_task"])
            .select(*names, "_rank", "_before")
            .mapInArrow(place, f"{schema}, sequence_id long, offset long"))

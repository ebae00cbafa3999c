"""Texts of an Arrow batch as one byte array, and hashes of spans of it.

Working on the UTF-8 bytes of a whole batch keeps the per-document cost of
Python small: a batch is cut into words, and the words are hashed, with a few
array operations whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after limiting the session's Arrow batches to 1 MB.

    A task holds several copies of a batch outside the heap, and with long texts
    the usual limits allow far larger ones. A longer text stands alone.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20)
    return docs


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of ``column`` hold about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        for first, last in blocks(offsets[:-1], offsets[1:], max_bytes):
            yield batch.slice(first, last - first)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can be used."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table[:size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes give equal hashes wherever they stand."""
    down = _power_table("down", pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(starts: np.ndarray, ends: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of consecutive spans of about ``max_bytes`` together; a longer span stands alone."""
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + max_bytes, "right"))
        last = max(last, first + 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes other than ASCII white space), and the
    number of the first word of each text, with the total as last element."""
    solid = np.zeros(len(data) + 2, np.bool_)
    solid[1:-1] = (data > 32) | (data < 9) | ((data > 13) & (data < 28))
    change = solid[1:] != solid[:-1]
    begins = change & solid[1:]
    closes = change & solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    inner = cuts[solid[cuts] & solid[cuts + 1]]
    begins[inner] = True
    closes[inner] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)

"""Removing long strings that repeat anywhere in a corpus.

Equal strings have to meet in one place before a suffix array can find them.
Each window of ``length`` bytes is filed under its anchor: the one of its short
substrings with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a run of windows travels as one
stretch of text. Anchors that occur once cannot hide a repeat and go no further;
of equal stretches one stands for all.

The stretches are dealt into shards of a few megabytes. In each, a suffix array
by induced sorting brings equal windows next to each other. An anchor in very
many different stretches, such as one within a common line, would make a shard
that grows with the corpus; the windows of its stretches are counted by their
hashes instead, which never gathers them in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import stored
from sorteio.llm.suffix_array import repeated
from sorteio.llm.text_bytes import blocks, mix, running_hash, slices, span_hashes, text_buffer

_ANCHOR_BYTES = 24
_BLOCK_BYTES = 2 << 20
_PLACE_BITS = np.uint64(22)
_SHARD_BYTES = 3 << 20
_CROWD = 4096


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their anchor: text number, start, number of windows, key and hash of the stretch.

    Long texts are cut into parts whose windows do not overlap in their starts.
    """
    found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    cuts = -(-windows // _BLOCK_BYTES)
    text = np.repeat(np.arange(len(windows)), cuts)
    first = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * _BLOCK_BYTES
    last = np.minimum(first + _BLOCK_BYTES, offsets[text] + windows[text]) + length - 1
    for a, b in blocks(first, last, _BLOCK_BYTES + length):
        base = first[a]
        part = data[base:last[b - 1]]
        sums = running_hash(part)
        at = np.arange(len(part) - _ANCHOR_BYTES + 1)
        grams = span_hashes(sums, at, at + _ANCHOR_BYTES)
        n = len(part) - length + 1
        inside = np.zeros(n + 1, np.int8)
        inside[first[a:b] - base] = 1
        ends = last[a:b] - base - length + 1
        inside[ends[ends < n]] -= 1
        inside = np.cumsum(inside[:n]).astype(np.bool_)
        new = np.append(True, inside[1:] != inside[:-1])
        new[first[a:b] - base] = True
        ranked = mix(grams) >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64)
        anchor = (_smallest(ranked, length - _ANCHOR_BYTES + 1) & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).astype(np.int64)
        new[1:] |= anchor[1:] != anchor[:-1]
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=n)
        counts, starts = counts[inside[starts]], starts[inside[starts]]
        key = mix(grams[anchor[starts]])
        of = text[a + np.searchsorted(first[a:b] - base, starts, "right") - 1]
        stretch = span_hashes(sums, starts, starts + counts + length - 1)
        found.append((of, starts + base - offsets[of], counts, key.view(np.int64), stretch.view(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _file(length: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, start, n, key, stretch = window_runs(*text_buffer(batch.column("text")), length)
            yield pa.RecordBatch.from_pydict({"key": key, "stretch": stretch, "text_id": batch.column("text_id").take(pa.array(of)), "start": start, "n": n})
    return file


def _windows(length: int):
    """Every window of the stretches, by its hash and its place in the stretch."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", _BLOCK_BYTES >> 2):
            data, offsets = text_buffer(batch.column("bytes"))
            n = np.diff(offsets) - length + 1
            of = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            starts = offsets[of] + place
            window = span_hashes(running_hash(data), starts, starts + length).view(np.int64)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c).take(pa.array(of)) for c in ("key", "stretch", "copies")}, "window": window, "place": place})
    return windows


def _counted(stretches: DataFrame, length: int) -> DataFrame:
    """The repeated bytes of each stretch, from the number of times each window occurs.

    The windows of a stretch share an anchor, so any two overlap, and the bytes
    that the repeated ones cover have no gap.
    """
    windows = stored(stretches.mapInArrow(_windows(length), "key long, stretch long, copies long, window long, place long"), "windows")
    again = stored(windows.groupBy("key", "window").agg(F.sum("copies").alias("c")).where("c > 1").select("key", "window"), "again")
    return windows.join(again, ["key", "window"]).groupBy("key", "stretch").agg(F.min("place").alias("first"), (F.max("place") + length).alias("last"))


def _search(length: int):
    """The repeated bytes of the stretches in a shard."""
    def search(shard: pa.Table) -> pa.Table:
        data, offsets = text_buffer(shard["bytes"])
        size = np.diff(offsets)
        row = np.repeat(np.arange(len(size)), size)
        text = np.zeros(len(data) + len(size), np.uint8)
        text[np.arange(len(data)) + row] = data + np.uint8(1)  # UTF-8 has no byte 255, so 0 is free to end a stretch
        again = repeated(text, length)[np.arange(len(data)) + row]
        again |= (shard["copies"].to_numpy() > 1)[row] & (np.arange(len(data)) + length <= offsets[row + 1])
        starts = np.flatnonzero(again)
        new = np.append(True, (np.diff(starts) > length) | (np.diff(row[starts]) != 0))[:len(starts)]
        first, last = starts[new], starts[np.append(new[1:], True)[:len(starts)]]
        of = row[first]
        return pa.table({"key": shard["key"].take(pa.array(of)), "stretch": shard["stretch"].take(pa.array(of)), "first": first - offsets[of], "last": last - offsets[of] + length})
    return search


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """The bytes of each text that strings of ``length`` bytes cover which also start elsewhere.

    ``texts`` has ``text_id`` and ``text``, a row per document; equal ids must mean
    equal texts. Returns ``text_id`` and ``spans``, the maximal runs ``(first, last)`` in
    order, end exclusive, of the texts that have any.
    """
    filed = stored(texts.mapInArrow(_file(length), "key long, stretch long, text_id long, start long, n long"), "filed")
    shared = stored(filed.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key"), "keys")
    held = stored(filed.join(shared, "key").groupBy("key", "stretch", "text_id", "start", "n").agg(F.count("*").alias("copies")), "held")
    distinct = stored(held.groupBy("key", "stretch").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_id", "start", "n")).alias("at")), "distinct")
    crowds = stored(distinct.groupBy("key").agg(F.count("*").alias("c")).where(F.col("c") > _CROWD).select("key", F.lit(True).alias("crowded")), "crowds")
    sample = distinct.join(crowds, "key", "left").select("key", "stretch", "copies", "at.*", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    shards = max(1, -(-(sample.where("not crowded").agg(F.sum(F.col("n") + length - 1)).first()[0] or 0) // _SHARD_BYTES))
    whole = texts.groupBy("text_id").agg(F.first("text").cast("binary").alias("whole"))
    stretches = stored(sample.join(whole, "text_id").select(
        "key", "stretch", "copies", "crowded", F.substring("whole", (F.col("start") + 1).cast("int"), (F.col("n") + length - 1).cast("int")).alias("bytes")), "stretches")
    found = (stretches.where("not crowded").drop("crowded").groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
             .applyInArrow(_search(length), "key long, stretch long, first long, last long"))
    if not crowds.isEmpty():
        found = found.unionByName(_counted(stretches.where("crowded").drop("crowded"), length))
    spans = held.join(stored(found, "found"), ["key", "stretch"]).select("text_id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    order = Window.partitionBy("text_id").orderBy("first", "last")
    apart = F.col("first") > F.coalesce(F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = spans.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("text_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            parts, at = [], 0
            for span in spans or ():
                parts.append(text[at:span["first"]])
                at = span["last"]
            kept.append(b"".join(parts) + text[at:])
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            runs.append(len(spans or ()))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()),
                                          **{n: pa.array(v, pa.int64()) for n, v in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", runs))}})


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the bytes that long repeated strings cover.

    A string repeats if it starts at another place of the corpus, the same text
    included; whether it does is judged before anything is removed, so all copies
    go. ``kept`` has the remaining UTF-8 bytes, which may end within a character;
    ``n_bytes``, ``n_removed`` and ``n_spans`` count the text's bytes, the removed
    ones and their maximal runs. A null text counts as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    spans = stored(repeated_spans(docs.select("text_id", "text"), length), "spans")
    return (docs.join(spans, "text_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))

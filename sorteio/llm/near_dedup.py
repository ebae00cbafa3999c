"""Near-duplicate documents by the weighted overlap of their word shingles.

A document is the multiset of its five-word shingles. Each shingle and range of
multiplicities (the first copy, the second, copies 3 and 4, 5 to 8, ...) owns a
Poisson process whose points fall on the signature's components; a point counts
if the document holds enough copies. A component keeps its earliest point, and
two documents agree in it with a probability equal to their weighted Jaccard
similarity. Processes are followed only as long as they can still lower a
component, so the work per document is its shingles plus a constant.

Documents that share a band of components are candidates. Each bucket has a
leader, and its members are compared with it by the exact overlap, so a bucket
full of copies is done at once. Two members that no link connects yet can only
be similar if they differ from their leader in the same places. A join on these
differences finds such pairs, and they are compared too; no candidate pair that
could be a link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import connected_components, stored
from sorteio.llm.text_bytes import blocks, in_small_batches, mix, running_hash, span_hashes, text_buffer, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold misses all bands with a probability of 1.5e-5.
BANDS, BAND_ROWS = 28, 5

_BLOCK_BYTES = 1 << 18
_HASH_BITS = np.uint64(48)
_PLACES = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text number above, shingle hash in the low 48 bits) and their counts.

    A text of fewer than five words has one shingle, a text without words none.
    """
    starts, ends, first = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = span_hashes(running_hash(data), starts, ends)
    n = np.diff(first)
    windows = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + first[text]
    total = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = at + k < first[text + 1]
        total += np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)] * _PLACES[k], np.uint64(0))
    keys = text.astype(np.uint64) << _HASH_BITS | mix(total) >> np.uint64(64) - _HASH_BITS
    return np.unique(keys, return_counts=True)


def signatures(keys: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest points of ``texts`` multisets on ``size`` components; infinity for an empty one."""
    result = np.full((texts, size), np.inf)
    flat = result.reshape(-1)
    shingle = keys & (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    text, weight, seed, low, width = [], [], [], [], []
    level = 0
    left = np.arange(len(keys))
    while len(left):
        start = 0 if level == 0 else 1 << level - 1
        left = left[counts[left] > start]
        text.append((keys[left] >> _HASH_BITS).astype(np.int64))
        weight.append(counts[left])
        seed.append(mix(shingle[left] * np.uint64(64) + np.uint64(level)))
        low.append(np.full(len(left), start))
        width.append(np.full(len(left), max(start, 1)))
        level += 1
    text, weight, seed, low, width = map(np.concatenate, (text, weight, seed, low, width)) if text else [np.zeros(0, np.int64)] * 5
    time = np.zeros(len(text))
    while len(text):
        seed = seed + np.uint64(0x9E3779B97F4A7C15)
        draw = mix(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (width * size)
        spot = mix(draw)
        counted = low + (spot >> np.uint64(32)).astype(np.int64) * width // (1 << 32) < weight
        np.minimum.at(flat, text[counted] * size + (spot[counted] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size, time[counted])
        on = time < result.max(1)[text]
        text, weight, seed, low, width, time = (x[on] for x in (text, weight, seed, low, width, time))
    return result


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """Weighted Jaccard similarity of the i-th text of ``a`` and of ``b``."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.bincount((a[0][i] >> _HASH_BITS).astype(np.int64), np.minimum(a[1][i], b[1][j]), texts)
    total = sum(np.bincount((k >> _HASH_BITS).astype(np.int64), n, texts) for k, n in (a, b))
    return shared / np.maximum(total - shared, 1)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        ids = batch.column("text_id").to_numpy()
        for first, last in blocks(offsets[:-1], offsets[1:], _BLOCK_BYTES):
            own = offsets[first:last + 1]
            keys, counts = shingles(data[own[0]:own[-1]], own - own[0])
            points = signatures(keys, counts, last - first, BANDS * BAND_ROWS)
            full = np.isfinite(points).all(1)
            bits = points[full].view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            bucket = mix((bits * _PLACES[:BAND_ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_pydict({
                "bucket": bucket.reshape(-1).view(np.int64), "text_id": np.repeat(ids[first:last][full], BANDS)})


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Small slices of rows with ``text_a`` and ``text_b``, and the shingles of both columns."""
    for batch in batches:
        sides = [text_buffer(batch.column(c)) for c in ("text_a", "text_b")]
        size = sides[0][1] + sides[1][1]
        for first, last in blocks(size[:-1], size[1:], _BLOCK_BYTES):
            yield (batch.slice(first, last - first),
                   [shingles(data[at[first]:at[last]], at[first:last + 1] - at[first]) for data, at in sides])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, sets in _shingled(batches):
        yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(overlaps(*sets, rows.num_rows))],
                                         names=["a", "b", "similarity"])


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle copy that only one of the i-th texts of ``a`` and ``b`` holds."""
    keys = np.union1d(a[0], b[0])
    held = np.zeros((2, len(keys)), np.int64)
    for row, (own, counts) in zip(held, (a, b)):
        row[np.searchsorted(keys, own)] = counts
    low, extra = held.min(0), np.abs(held[0] - held[1])
    copy = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra - low, extra)
    hashes = mix(np.repeat(keys << np.uint64(64) - _HASH_BITS, extra) + copy.astype(np.uint64))
    return np.repeat((keys >> _HASH_BITS).astype(np.int64), extra), hashes


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of ``text_b`` from its leader ``text_a``, with their number (``count``).

    Two texts are similar if they share at least the sum of their ``need`` of these.
    That of a text unlike its leader is above ``slack``, that of any text at least ``-slack``.
    """
    share = (1 - SIMILARITY) / (1 + SIMILARITY)
    for rows, (lead, own) in _shingled(batches):
        n = rows.num_rows
        size_a, size_b = (np.bincount((k >> _HASH_BITS).astype(np.int64), c, n) for k, c in (lead, own))
        text, hashes = differences(lead, own)
        count = np.bincount(text, minlength=n)
        need, slack = (count - share * size_b) / 2, share * size_a / 2
        own = {c: rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("a", "b", "root", "apart")}
        yield pa.RecordBatch.from_pydict({"mark": mix(hashes ^ own["a"].view(np.uint64)).view(np.int64), **own,
                                          "count": count[text], "need": need[text], "slack": slack[text]})


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of text ids with the ``similarity`` of their texts."""
    return _with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long, similarity double")


def similar_texts(texts: DataFrame) -> DataFrame:
    """The class (``root``) of every text id (``node``) that has a near copy among other texts.

    ``texts`` has ``text_id`` and ``text``; equal ids must mean equal texts.
    """
    bands = stored(in_small_batches(texts).mapInArrow(_bands, "bucket long, text_id long").distinct(), "bands")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(stored(shared, "buckets"), "bucket"), "members")
    # The original of many copies meets more of them than they meet each other, so it leads first.
    central = stored(members.groupBy("text_id").agg(F.sum("n").alias("met")), "central")
    ranked = members.join(central, "text_id").groupBy("bucket").agg(F.max(F.struct("met", "text_id")).alias("lead"))
    members = stored(members.join(stored(ranked.select("bucket", F.col("lead.text_id").alias("lead")), "leads"), "bucket"), "members")
    texts = stored(texts.groupBy("text_id").agg(F.first("text").alias("text")).join(central, "text_id", "left_semi"), "texts")
    led = members.where("text_id <> lead").select(F.col("lead").alias("a"), F.col("text_id").alias("b")).distinct()
    found = stored(_compared(led, texts), "compared")
    links = found.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    classes = stored(connected_components(links), "classes")
    more = stored(_compared(_possible_links(found.select("a", "b"), classes, texts), texts), "compared")
    more = more.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    return classes if more.isEmpty() else connected_components(more.union(classes.select("node", "root")))


def _possible_links(led: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of texts with the same leader and different classes that may be similar.

    ``led`` holds leaders ``a`` and their members ``b``.
    """
    for side, name in (("a", "root_a"), ("b", "root")):
        led = (led.join(classes.select(F.col("node").alias(side), F.col("root").alias(name)), side, "left")
               .withColumn(name, F.coalesce(name, side)))
    led = stored(led.withColumn("apart", F.col("root_a") != F.col("root")), "led")
    open_groups = led.groupBy("a").agg(F.count("*").alias("n"), F.max("apart").alias("some")).where("some and n > 1")
    led = led.join(stored(open_groups.select("a"), "open"), "a").select("a", "b", "root", "apart")
    marks = stored(_with_texts(led, texts).select("a", "b", "root", "apart", "text_a", "text_b").mapInArrow(
        _marks, "mark long, a long, b long, root long, apart boolean, count long, need double, slack double"), "marks")
    # Rarest first: the first difference that two similar texts share has all others that they share after it,
    # so the last ones of a text need no row, and common ones seldom bring two texts together.
    rarest = Window.partitionBy("a", "b").orderBy("met", "mark")
    marks = (marks.join(stored(marks.groupBy("mark").agg(F.count("*").alias("met")).where("met > 1"), "met"), "mark", "left")
             .withColumn("met", F.coalesce("met", F.lit(1))).withColumn("left", F.col("count") + 1 - F.row_number().over(rarest))
             .where("met > 1 AND left >= need + if(apart, -slack, slack) - 1e-6"))
    marks = stored(marks.select("mark", "b", "root", "apart", "left", "need"), "marks")
    x, y = marks.alias("x"), marks.where("apart").alias("y")
    return (x.join(y, F.expr("""x.mark = y.mark AND x.root <> y.root AND (NOT x.apart OR x.b < y.b)
                                AND least(x.left, y.left) >= x.need + y.need - 1e-6"""))
            .select(F.greatest("x.b", "y.b").alias("a"), F.least("x.b", "y.b").alias("b")).distinct())


def _classified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, the ``root`` text of the class, ``class_id`` and ``class_size`` of every row."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    roots = similar_texts(texts.select("text_id", "text")).withColumnRenamed("node", "text_id")
    rows = stored(texts.select("doc_id", "text_id"), "rows")
    own = rows.groupBy("text_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    own = stored(own.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id")), "texts")
    whole = stored(own.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size")), "classes")
    return rows.join(stored(own.join(whole, "root").select("text_id", "root", "class_id", "class_size"), "classes"), "text_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every row of ``docs`` (``doc_id``, ``text``; other columns are not read).

    Documents are linked when their texts are equal, or when the weighted Jaccard
    similarity of their five-word shingles is 0.8 or more; a class is what links
    connect. ``class_id`` is the smallest ``doc_id`` of the class, ``class_size``
    its rows, and ``text_id`` a 64-bit fingerprint of the text. A null text
    counts as empty, and texts without words equal only their exact copies. Of a
    class whose ids are all null, ``class_id`` is null.
    """
    return _classified(docs).select("doc_id", "class_id", "class_size", "text_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all columns of ``docs``.

    The row with the smallest ``doc_id`` stays; of rows that share it, one with
    the smallest text fingerprint.
    """
    kept = (_classified(docs).where("doc_id <=> class_id").groupBy("root")
            .agg(F.first("class_id").alias("_id"), F.min("text_id").alias("_text_id")))
    kept = stored(kept.drop("root"), "kept")
    keyed = docs.withColumn("_text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    return (keyed.join(kept, (keyed["_text_id"] == kept["_text_id"]) & keyed["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
            .dropDuplicates(["doc_id", "_text_id"]).drop("_text_id"))

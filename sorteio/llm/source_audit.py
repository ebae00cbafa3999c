"""How far the sources of a language differ in the words they use.

A source's share of a term depends only on how often the term occurs there. So
each source keeps, per count, the set of terms with that count as bits. ANDing
the sets of two sources and counting bits tells how many terms have one count
here and another there, and each such cell adds its size times the difference of
the two shares. Terms that a source lacks are the complement of its other sets.

Terms of like frequency share a 64-bit word, so most words have few counts.
Blocks of words are compared in parallel, for up to 16 sources at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import stored
from sorteio.llm.term_counts import count_terms

SHARE_UNIT, SMOOTHING = 1_000_000_000, 5
_TILE, _BLOCK_TERMS = 16, 4096


def _share(uses: str, all_uses: str) -> F.Column:
    """The smoothed share of a term in billionths, rounded down, plus one; exact at any size."""
    return F.expr(f"1 + ({SHARE_UNIT} * CAST({uses} + {SMOOTHING} AS DECIMAL(25, 0))) div ({all_uses} + {SMOOTHING} * terms)")


def _placed(kept: DataFrame) -> DataFrame:
    """A block, a word in it and a bit for each term of each language."""
    found = kept.select("lang", "term", "lang_uses", F.floor(2 * F.log2("lang_uses")).alias("level")).distinct()
    blocks = found.groupBy("lang", "level").agg(F.ceil(F.count("*") / _BLOCK_TERMS).alias("blocks"))
    found = found.join(blocks, ["lang", "level"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    place = F.row_number().over(Window.partitionBy("lang", "level", "block").orderBy("lang_uses", "term")) - 1
    return found.select("lang", "term", "level", "block", F.floor(place / 64).cast("int").alias("word"), (place % 64).alias("bit"))


def _compare(sets: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between sources over the terms of one block."""
    layout = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])
    order = np.argsort(sources["seat"].to_numpy())
    seats, none = sources["seat"].to_numpy()[order], sources["share"].to_numpy()[order]
    size, n = sources["size"][0].as_py(), len(seats)
    full = np.full(-(-size // 64), ~np.uint64(0))
    full[-1] >>= np.uint64(-size % 64)
    word, bits = sets["word"].to_numpy(), sets["bits"].to_numpy().view(np.uint64)
    seat = np.searchsorted(seats, sets["seat"].to_numpy())
    present = np.zeros((len(full), n), np.uint64)
    np.bitwise_or.at(present, (word, seat), bits)
    absent = full[:, None] & ~present

    word = np.concatenate([word, np.repeat(np.arange(len(full)), n)])
    seat = np.concatenate([seat, np.tile(np.arange(n), len(full))])
    bits = np.concatenate([bits, absent.reshape(-1)])
    share = np.concatenate([sets["share"].to_numpy(), np.tile(none, len(full))])
    order = np.lexsort((seat, word))
    seat, bits, share = seat[order], bits[order], share[order]
    ends = np.searchsorted(word[order], np.arange(len(full) + 1))
    # Seats are in order, so the sources of the first tile come first.
    left, right = np.flatnonzero(seats // _TILE == seats[0] // _TILE), np.flatnonzero(seats // _TILE == seats[-1] // _TILE)
    total = np.zeros((len(left), len(right)), np.int64)
    for first, last in zip(ends, ends[1:]):
        begins = np.searchsorted(seat[first:last], np.arange(n + 1))
        rows, columns = slice(first, first + begins[left[-1] + 1]), slice(first + begins[right[0]], last)
        cells = np.bitwise_count(bits[rows, None] & bits[columns]) * np.abs(share[rows, None] - share[columns])
        total += np.add.reduceat(np.add.reduceat(cells, begins[left], 0), begins[right] - begins[right[0]], 1)
    a, b = np.nonzero(seats[left][:, None] < seats[right])
    return pa.Table.from_arrays([pa.array([sources["lang"][0].as_py()] * len(a), pa.string()), pa.array(seats[left][a]),
                                 pa.array(seats[right][b]), pa.array(total[a, b])], schema=layout)


def _pair_values(used: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for the seats ``a < b`` of the sources of each language with terms."""
    places = stored(_placed(used), "term-places")
    tiles = groups.groupBy("lang").agg(F.max(F.floor(F.col("seat") / _TILE)).alias("last"))
    tile = F.floor(F.col("seat") / _TILE)
    with_tiles = groups.join(tiles, "lang").select(
        "lang", "source", "seat", "all_uses", "terms", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    with_tiles = with_tiles.select("lang", "source", "seat", "all_uses", "terms", F.least(tile, "other").alias("tile_a"), F.greatest(tile, "other").alias("tile_b"))

    sets = (used.join(places, ["lang", "term"]).groupBy("lang", "level", "block", "word", "source", "uses")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
            .join(with_tiles, ["lang", "source"])
            .select("lang", "level", "block", "tile_a", "tile_b", "word", "seat", "bits", _share("uses", "all_uses").alias("share")))
    sizes = places.groupBy("lang", "level", "block").agg(F.count("*").alias("size"))
    sources = sizes.join(with_tiles, "lang").select(
        "lang", "level", "block", "tile_a", "tile_b", "seat", "size", _share("0", "all_uses").alias("share"))
    sources = sources.toDF(*sources.columns)  # new columns, so that a cogroup tells the two sides apart
    keys = ("lang", "level", "block", "tile_a", "tile_b")
    found = sets.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(_compare, "lang string, a int, b int, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and a
    source is looked at in each of its languages. Terms in fewer than ``min_docs``
    documents of the language are left out. A share is
    ``1 + floor(10^9 (uses + 5) / (all uses + 5 terms))``.

    Rows of part ``pair`` name every other source of the language with the sum of
    the differences of all shares; it is 0 if the language keeps no term. Rows of
    part ``term`` name the ``top_terms`` terms of the source whose share is most
    above that in the whole language. Ranks begin at 1 with the largest value,
    ties go to the smaller item by its bytes. No documents give no rows.
    """
    term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).select("lang", "source", "term", "uses", F.sum("docs").over(term).alias("in_docs"), F.sum("uses").over(term).alias("lang_uses"))
    counts = stored(counts.where(F.col("term").isNull() | (F.col("in_docs") >= min_docs)), "term-counts")
    used = counts.where(F.col("term").isNotNull())
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("uses").alias("uses_in_lang"))
    groups = counts.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses")).join(langs, "lang")
    seat = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.select("*", seat.alias("seat")), "sources")

    names = groups.select("lang", "source", "seat")
    pairs = names.toDF("lang", "source", "a").join(names.toDF("lang", "item", "b"), "lang").where("a <> b")
    values = _pair_values(used, groups)
    both = values.union(values.select("lang", "b", "a", "value"))
    pairs = pairs.join(both, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    above = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("uses", "all_uses") - _share("lang_uses", "uses_in_lang")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(above.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= top_terms))

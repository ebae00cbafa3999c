"""How often each term occurs in each group of documents.

A term is a run of letters: ASCII letters, lower-cased, and all characters
outside ASCII. Workers count whole texts and pass on a table of sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sorteio.llm.text_bytes import in_small_batches

# Lower-cases A-Z and puts a space for every other ASCII character that is no letter.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MOST_TERMS = 800_000


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_TO_TERMS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[tuple[str, str], Counter[bytes]] = {}
    docs: dict[tuple[str, str], Counter[bytes]] = {}

    def given() -> Iterator[pa.RecordBatch]:
        for group, counts in uses.items():
            found = [None, *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group[0]] * len(found)), pa.array([group[1]] * len(found)), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array([counts[t] for t in found], pa.int64()), pa.array([docs[group][t] for t in found], pa.int64())],
                names=["lang", "source", "term", "uses", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group = (lang.as_py(), source.as_py())
            found = terms(text.as_py())
            uses.setdefault(group, Counter()).update(found)
            docs.setdefault(group, Counter()).update(set(found))
        if sum(map(len, uses.values())) > _MOST_TERMS:
            yield from given()
    yield from given()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, uses, docs``: occurrences of a term in a group, and documents that hold it.

    A null ``text``, ``lang`` or ``source`` counts as empty. Every group also has
    a row without a term, so that one whose texts hold no term is not lost. Rows
    of one term are in one partition.
    """
    texts = in_small_batches(docs).select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(_count, "lang string, source string, term string, uses long, docs long")
    return (parts.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))

"""Token ids on disk as directly addressable codes.

Each id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id; a continuation bitmap marks the ids that have a further
chunk, and only those have a place in the next level. A rank directory holds
the number of marks before every 512 bits, so the place of token ``i`` in the
next level is one lookup and a short bit count away: any token is read without
decoding the ones before it, while small ids take a single byte.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sorteio.llm.text_bytes import slices, text_buffer
from sorteio.llm.tokens import encoder, with_end_id

_RANK_BYTES = 64
_SEGMENT_TOKENS = 1 << 20
_LEVEL = pa.struct([("chunks", pa.binary()), ("continues", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema([
    ("part", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_id", pa.list_(pa.int64())), ("doc_end", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL)),
])
_SEGMENT_DDL = ("part long, part_start long, n_tokens long, doc_id array<long>, doc_end array<long>, "
                "levels array<struct<chunks:binary,continues:binary,ranks:binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids; no id gives one empty level."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-max(len(bits), 1) // _RANK_BYTES) * _RANK_BYTES, np.uint8)
        padded[:len(bits)] = bits
        marks = np.bitwise_count(padded).reshape(-1, _RANK_BYTES).sum(1, dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "continues": bits.tobytes(),
                       "ranks": (np.cumsum(marks, dtype=np.uint32) - marks).tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        above, ids = ids, np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(above):
            more = np.unpackbits(np.frombuffer(level["continues"], np.uint8), count=len(ids), bitorder="little")
            ids[more.view(np.bool_)] |= above << np.uint32(8)
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """Token ``i`` of a segment, from one byte of each level it reaches."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << 8 * depth
        if not level["continues"][i >> 3] >> (i & 7) & 1:
            break
        block = i // (8 * _RANK_BYTES)
        before = int.from_bytes(level["continues"][block * _RANK_BYTES:(i >> 3) + 1], "little")
        before &= (1 << i - block * 8 * _RANK_BYTES) - 1
        i = int(np.frombuffer(level["ranks"], np.uint32, 1, 4 * block)[0]) + before.bit_count()
    return value


def _segments(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, ends = with_end_id(*encoder(path).encode(*text_buffer(batch.column("text"))), end_id)
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + _SEGMENT_TOKENS, "right")) - 1)
                own = ids[ends[first]:ends[last]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part]), pa.array([written]), pa.array([len(own)]),
                    pa.array([batch.column("doc_id").slice(first, last - first).to_pylist()], _SEGMENT.field("doc_id").type),
                    pa.array([ends[first + 1:last + 1] - ends[first]], _SEGMENT.field("doc_end").type),
                    pa.array([encode_levels(own)], _SEGMENT.field("levels").type),
                ], schema=_SEGMENT)
                written += len(own)
                first = last
    return encode


def write_token_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids to the Parquet folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Ids stand
    in ascending ``doc_id`` (nulls first; rows with the same id in the order of
    a hash of their text), each text followed by ``end_id``; a null text counts
    as empty. A row of the files is a segment of about a million tokens of whole
    documents: ``part`` and ``part_start`` give its place, ``doc_end`` where each
    document ends in it.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_segments(tokenizer, end_id), _SEGMENT_DDL)
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_levels(row["levels"]).astype("<u4")
            ends = np.array(row["doc_end"], np.int64)
            starts = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "start": starts + row["start"],
                "n_tokens": ends - starts,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
            })


def read_document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, length and checksum, decoded from the files.

    ``start`` counts the ids of all documents before it. The running totals are
    taken over the parts, of which there are as many as tasks that wrote.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_offset"))
    return (segments.join(parts, "part")
            .select("doc_id", "doc_end", "levels", (F.col("part_start") + F.col("part_offset")).alias("start"))
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))

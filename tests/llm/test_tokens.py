"""Token ids, their file format and the packing, against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sorteio.llm.packing import PackingPlan, pack, pack_texts, tokenize_pieces
from sorteio.llm.text_bytes import text_buffer
from sorteio.llm.token_codes import (
    decode_levels, encode_levels, read_document_digests, token_at, write_token_codes,
)
from sorteio.llm.tokens import CachedEncoder, tokenizer_file
from sorteio.session import fresh_location

TEXTS = ["The cat's  hat\n\nis RED.", None, "", " lead", "trail ", "a\tb   c d", "x\x1c y\x85 z", "éá ñandú… 東京　駅",
         "12 345,6!! <|endoftext|> ok", "word " * 3000, "a" * 5000, "The cat's  hat\n\nis RED.", "\n \n", "naïve　　 x"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_tokenizer(name):
    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    small = CachedEncoder(path, max_pieces=3)
    for _ in range(2):
        ids, ends = small.encode(*text_buffer(pa.array(TEXTS)))
        for text, a, b in zip(TEXTS, ends[:-1], ends[1:]):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_that_hold_parts_of_special_tokens(name):
    # Made-up texts that hold special tokens whole, in part, and next to each other.
    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    marks = [t.content for t in plain.get_added_tokens_decoder().values()]
    for texts in ([f"a {m} b{m}{m} {m[:-1]} {m[1:]} {m[:3]}" for m in marks] + ["x <| |> y"], [m[:k] + " " + m[k:] for m in marks for k in range(1, len(m))]):
        ids, ends = CachedEncoder(path).encode(*text_buffer(pa.array(texts)))
        for text, a, b in zip(texts, ends[:-1], ends[1:]):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_long_words_made_to_share_a_sum_get_their_own_ids():
    # Two words whose difference vanishes in any sum of powers modulo 2^64.
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    words = [first, first.translate(str.maketrans("ab", "ba"))]
    path = tokenizer_file("byte_bpe_50k.json")
    ids, ends = CachedEncoder(path).encode(*text_buffer(pa.array(words)))
    for text, a, b in zip(words, ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_levels_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = np.where(rng.random(size) < 0.5, rng.integers(0, 256, size), rng.integers(0, 1 << 20, size)).astype(np.uint32)
        levels = encode_levels(ids)
        assert decode_levels(levels).tolist() == ids.tolist()
        for i in range(0, size, 97):
            assert token_at(levels, i) == ids[i]


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, start string, length int")


def test_token_files_hold_every_document(spark):
    docs = _documents(spark, [(i if i != 5 else None, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, " lead", "x", 1)]).repartition(3)
    path, tokenizer = fresh_location(spark, "codes"), tokenizer_file("byte_bpe_50k.json")
    write_token_codes(docs, path, tokenizer, end_id=2)
    rows = sorted(read_document_digests(spark, path).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13]
    for r in rows:
        ids = plain.encode(TEXTS[5 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    empty = fresh_location(spark, "codes")
    write_token_codes(docs.limit(0), empty, tokenizer, end_id=2)
    assert read_document_digests(spark, empty).count() == 0


def test_pieces_are_packed_without_gaps_or_overlap(spark):
    docs = _documents(spark, [(i, t, "x", 1) for i, t in enumerate(TEXTS * 4)]).repartition(5)
    tokenizer = tokenizer_file("word_bpe_49k.json")
    rows = pack(tokenize_pieces(docs, tokenizer, 64, end_id=0), 64).collect()
    assert sorted(pack_texts(docs, tokenizer, 64, end_id=0).collect(), key=str) == sorted(rows, key=str)
    plain, by_doc, by_sequence = Tokenizer.from_file(tokenizer), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(TEXTS) * 4
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        assert all(r.length == 64 for r in pieces[:-1])
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in pieces]).tolist()
        assert ids == plain.encode(TEXTS[doc_id % len(TEXTS)] or "", add_special_tokens=False).ids + [0]
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert pack(tokenize_pieces(docs.limit(0), tokenizer, 64, end_id=0), 64).count() == 0
    assert pack_texts(docs.limit(0), tokenizer, 64, end_id=0).count() == 0


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(2)
    for _ in range(20):
        capacity = int(rng.integers(5, 400))
        lengths, counts = np.unique(rng.integers(1, capacity + 1, 3000), return_counts=True)
        plan = PackingPlan(dict(zip(lengths.tolist(), counts.tolist())), capacity)
        seq, off = plan.places(np.repeat(lengths, counts), np.concatenate([np.arange(c) for c in counts]))
        size = np.bincount(seq, np.repeat(lengths, counts))
        assert size.max() <= capacity and len(size) == plan.sequences
        assert len(np.unique(seq * (capacity + 1) + off)) == counts.sum()
        least = max(-(-int((lengths * counts).sum()) // capacity), int(counts[2 * lengths > capacity].sum()))
        assert plan.sequences <= 1.08 * least + 1

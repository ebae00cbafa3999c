"""Encoding whole texts with a published tokenizer, at the speed of array code.

A byte-pair tokenizer cuts a text before every run of white space that follows
another character, and encodes the pieces on their own. Corpora repeat their
words, so each worker keeps the ids of the pieces it has met and hands only new
ones to the tokenizer. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import blake2b

import numpy as np

from sorteio.llm.text_bytes import blocks, mix, running_hash, span_hashes

# UTF-8 codes, as big-endian numbers, of the white space outside ASCII.
_WIDE_SPACE_2 = np.array([0xC285, 0xC2A0])
_WIDE_SPACE_3 = np.array([0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
_BLOCK_BYTES = 1 << 18
_WORDS_AT_ONCE = 2_000
_LONG_PIECE = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces that a tokenizer encodes on their own begin; they cover all bytes."""
    begins = np.zeros(len(data) + 1, np.bool_)
    begins[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
    at = np.flatnonzero(begins)
    wide = at[(data[at - 1] >= 0x80) & (at >= 2)]
    if len(wide):
        two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
        three = data[np.maximum(wide - 3, 0)].astype(np.int64) << 16 | two
        begins[wide[np.isin(two, _WIDE_SPACE_2) | np.isin(three, _WIDE_SPACE_3)]] = False
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class CachedEncoder:
    """Token ids of texts, remembering the pieces met so far.

    Pieces are known by their length and a 64-bit hash: of sums for all at once,
    which long pieces could be made to share, so these get a cryptographic one. At ``max_pieces``
    remembered pieces the memory is emptied and filled anew.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A token of the tokenizer's own that splits a text wherever it stands, before anything else is done to it.
        self._mark_id, self._mark = next(((i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items()
                                          if t.content and not (t.normalized or t.lstrip or t.rstrip or t.single_word)), (-1, None))
        self._max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has.

        One text with a mark between the pieces takes much less time than a text for
        each. Should a piece hold the mark itself, they are encoded one by one.
        """
        if self._mark and (text := self._mark.join(pieces)).count(self._mark) == len(pieces) - 1:
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self._mark_id)
            if len(marks) == len(pieces) - 1:
                return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter((t for one in found for t in one), np.uint32), np.array([len(one) for one in found])

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids: list[np.ndarray] = [self._ids]
        counts: list[np.ndarray] = []
        for i in range(0, len(pieces), _WORDS_AT_ONCE):
            found, n = self._encode_apart(pieces[i:i + _WORDS_AT_ONCE])
            ids.append(found)
            counts.append(n)
        rows = len(self._ends) - 1 + np.arange(len(keys))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(counts))])
        self._ids = np.concatenate(ids)
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._rows = np.insert(self._rows, place, rows)

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for a new one."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[place] == keys, self._rows[place], -1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offset of each text's first id with the total last."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        ids, counts = [], []
        for first, last in blocks(starts, ends, _BLOCK_BYTES):
            base = starts[first]
            part = data[base:ends[last - 1]]
            s, e = starts[first:last] - base, ends[first:last] - base
            keys = mix(span_hashes(running_hash(part), s, e) + (e - s).astype(np.uint64))
            for i in np.flatnonzero(e - s > _LONG_PIECE).tolist():
                keys[i] = int.from_bytes(blake2b(part[s[i]:e[i]], digest_size=8).digest())
            keys, sample, inverse = np.unique(keys, return_index=True, return_inverse=True)
            if len(self._keys) > self._max_pieces:
                self._forget()
            new = np.flatnonzero(self._rows_of(keys) < 0)
            if len(new):
                whole = part.tobytes()
                self._learn(keys[new], [whole[a:b].decode("utf-8", "replace") for a, b in zip(s[sample[new]].tolist(), e[sample[new]].tolist())])
            rows = self._rows_of(keys)[inverse]
            n = self._ends[rows + 1] - self._ends[rows]
            before = np.cumsum(n) - n
            ids.append(self._ids[np.repeat(self._ends[rows] - before, n) + np.arange(n.sum())])
            counts.append(n)
        total = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(ids), total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """The worker's encoder for a tokenizer file, kept between batches and tasks."""
    return CachedEncoder(path)


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    texts = len(offsets) - 1
    out = np.full(len(ids) + texts, end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(texts), np.diff(offsets))] = ids
    return out, offsets + np.arange(texts + 1)

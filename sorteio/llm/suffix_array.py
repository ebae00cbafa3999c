"""Suffix arrays by induced sorting, with array operations in place of loops over characters.

A suffix is S-type if it is smaller than the one after it, else L-type; the
leftmost S-type suffixes of each run determine the order of all others. They are
sorted by the strings between them, and ties between those are broken by the
ranks of what follows. One pass over the buckets of first characters upwards
then places the L-type suffixes, and one downwards the S-type ones: whoever
precedes a placed suffix goes next into the bucket of its own first character.
"""

from __future__ import annotations

import numpy as np

from sorteio.llm.text_bytes import running_hash, span_hashes

_CHARS = 256


def _induce(text: np.ndarray, sources: list[np.ndarray], down: bool) -> list[np.ndarray]:
    """One pass: the suffixes of one type per first character, in the order in which they are met.

    ``sources`` has the suffixes of the other type per character, in the same direction.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(_CHARS)]
    placed = [np.zeros(0, np.int32)] * _CHARS
    for c in range(_CHARS - 1, -1, -1) if down else range(_CHARS):
        parts = waiting[c]
        ahead = np.concatenate(parts) if parts else placed[c]
        parts = [ahead]
        while len(ahead):  # runs of one character
            before = ahead[ahead > 0] - 1
            ahead = before[text[before] == c]
            parts.append(ahead)
        placed[c] = np.concatenate(parts)
        before = np.concatenate([placed[c], sources[c]])
        before = before[before > 0] - 1
        first = text[before]
        # A predecessor with a first character beyond c is of the type placed in this pass.
        on = first < c if down else first > c
        before, first = before[on], first[on]
        order = np.argsort(first, kind="stable")
        before, ends = before[order], np.cumsum(np.bincount(first, minlength=_CHARS))
        for d in np.flatnonzero(np.diff(ends, prepend=0)):
            waiting[d].append(before[ends[d - 1] if d else 0:ends[d]])
    return placed


def _by_char(text: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
    """Suffixes by their first character, otherwise in the given order."""
    first = text[suffixes]
    return np.split(suffixes[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=_CHARS))[:-1])


def _spread(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost S-type ones."""
    large = _induce(text, _by_char(text, leftmost), down=False)
    small = _induce(text, [x[::-1] for x in large], down=True)
    return np.concatenate([x for c in range(_CHARS) for x in (large[c], small[c][::-1])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes of ``text`` but the last, by at least their first ``depth`` characters.

    ``text`` holds one or more strings without zeros, each followed by one 0. Suffixes that agree in ``depth`` characters stand
    together, in any order.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    # Each character has the type of the last one of its run.
    smaller = np.ones(n, np.bool_)
    smaller[:n - 1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        # Sort the strings from each leftmost S-type character to the next, and name them by rank.
        ends = np.append(leftmost[1:], n - 1) + 1
        rank_of = np.full(n, -1, np.int32)
        rank_of[leftmost] = np.arange(len(leftmost))
        order = rank_of[_spread(text, leftmost)]
        order = order[order >= 0]
        order = np.append(len(leftmost) - 1, order)  # the end of the text comes first
        hashes = span_hashes(running_hash(text), leftmost, ends)[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (np.diff((ends - leftmost)[order]) != 0))
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(new)
        covered = 1
        while covered < depth and names.max() < len(names):
            keys = names * (len(names) + 1)
            keys[:-covered] += names[covered:]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            names[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
            covered *= 2
            if covered >= len(names):
                break
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _spread(text, leftmost)


def repeated(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its ``length`` characters also start elsewhere.

    Strings with a 0 in them do not count; ``text`` is as for ``suffix_array``.
    """
    order = suffix_array(text, length)
    last = np.append(np.flatnonzero(text == 0), len(text))
    room = last[np.searchsorted(last, np.arange(len(text)))] - np.arange(len(text)) >= length
    order = order[room[order]]
    result = np.zeros(len(text), np.bool_)
    if len(order) > 1:
        # Each suffix and the one before it in the order: do they share the prefix?
        hashes = span_hashes(running_hash(text), order, order + length)
        same = hashes[1:] == hashes[:-1]
        result[order[1:][same]] = True
        result[order[:-1][same]] = True
    return result

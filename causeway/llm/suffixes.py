"""Suffix order of many short texts by two-stage sorting, and their adjacent common prefixes, in NumPy."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one big-endian number.

    Bytes of 255 follow the text, so that a suffix that reaches its end never equals a run of zeros.
    """
    words = np.concatenate([text, np.full(8, 255, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words[: len(text)]


def _sorted_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the next ``depth`` bytes, eight more at a time where they are still equal."""
    key = words[at]
    order = np.argsort(key)
    at, key = at[order], key[order]
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    tied = np.arange(len(at))
    for ahead in range(8, depth, 8):
        same = group[1:] == group[:-1]
        more = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        tied, group = tied[more], group[more]
        if not len(tied):
            break
        own = at[tied]
        key = words[np.minimum(own + ahead, len(words) - 1)]
        order = np.lexsort((key, group))
        at[tied], key = own[order], key[order]
        group = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (group[1:] != group[:-1])]))
    return at


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` (bytes, the last of them 0) in the order of their suffixes, as far as ``depth`` bytes tell.

    With ``wanted``, only the positions marked there are in the result.

    Only suffixes smaller than their successor are sorted. The others are induced by one scan of the buckets of equal
    first bytes: a suffix that is larger than its successor belongs next in its bucket when the successor is passed.
    """
    step = np.sign(np.diff(text.astype(np.int16), append=1))
    known = np.flatnonzero(step)
    smaller = step[known[np.searchsorted(known, np.arange(len(text)))]] > 0  # equal bytes are as the next unequal ones
    used = np.ones(len(text), bool)
    if wanted is not None:  # a larger suffix is induced by those after it, up to the next smaller one
        sources = np.flatnonzero(smaller)
        used[:] = wanted
        larger = np.flatnonzero(wanted & ~smaller & ~np.append(wanted[1:], False))
        for at, source in zip(larger.tolist(), sources[np.searchsorted(sources, larger)].tolist()):
            used[at : source + 1] = True
    direct = _sorted_directly(np.flatnonzero(smaller & used), _words(text), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def pass_by(at: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger predecessors into their buckets; returns those of this bucket."""
        before = at[at > 0] - 1
        before = before[~smaller[before] & used[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        here = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if text[part[0]] == byte:
                here = part
            else:
                waiting[text[part[0]]].append(part)
        return here

    for byte in range(256):
        induced = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(induced):
            out.append(induced)
            induced = pass_by(induced, byte)
        own = direct[ends[byte] : ends[byte + 1]]
        if len(own):
            out.append(own)
            pass_by(own, byte)
    order = np.concatenate(out) if out else direct
    return order if wanted is None else order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``, at most ``depth``."""
    length = np.zeros(len(order), np.int64)
    words = _words(text)
    left = np.arange(1, len(order))
    for ahead in range(0, depth, 8):
        a, b = order[left - 1] + ahead, order[left] + ahead
        inside = np.maximum(a, b) < len(text)
        left, a, b = left[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = np.where(differ == 0, 1, 0)  # equal leading bytes: 4, 2 and 1 more where so many are zero
        for size in (4, 2, 1):
            zero = differ >> np.uint64(64 - 8 * size) == 0
            same += size * zero
            differ = np.where(zero, differ << np.uint64(8 * size), differ)
        length[left] += same
        left = left[same == 8]
    return np.minimum(length, depth)

"""Exact substring deduplication: bytes of strings that an earlier document has too.

Every string of LENGTH bytes has an anchor, the smallest hash of its short substrings, and equal strings have equal ones. So
texts fall into stretches of strings with one anchor, and only stretches whose anchor occurs in several documents can
repeat. Those meet by anchor, where a suffix array with its common prefixes finds the equal strings and
the first document of each. Texts travel in packs of many documents; within a pack equal stretches are sent once,
so that a passage in a third of all documents doesn't flood one task.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.packs import compressed, decompressed, group_of, in_order, in_several, key_groups, known_elsewhere, packs, split_by, unpacked, with_answers
from causeway.llm.shingles import mixed
from causeway.llm.steps import scan, written
from causeway.llm.suffixes import common_prefixes, suffix_order

LENGTH = 50
SORTED_BYTES = 2**21  # in one suffix array
_ANCHOR = 20
_BLOCK = 2**15
_PARTS = np.dtype([("run", "<u4"), ("start", "<u4"), ("end", "<u4"), ("first", "<i8")])


class Runs:
    """Stretches of neighbouring strings with one anchor: by run the first string, the end, the anchor and the document."""

    def __init__(self, text: bytes, sizes: list[int], length: int = LENGTH):
        self.text, self.length = text, length
        bounds = [0, *np.cumsum(sizes).tolist()]
        found, first = [], 0
        for last in range(1, len(bounds)):  # a few documents at a time, so that the arrays stay in the cache
            if last + 1 == len(bounds) or bounds[last + 1] - bounds[first] > _BLOCK:
                lo, hi = bounds[first], bounds[last]
                found.append(_runs(np.frombuffer(text, np.uint8, hi - lo, lo), np.array(bounds[first : last + 1]), length))
                first = last
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)]
        self.start, self.end, self.anchor = columns
        self.document = np.searchsorted(bounds, self.start, side="right") - 1

    def content(self, run: int) -> bytes:
        return self.text[self.start[run] : self.end[run] - 1 + self.length]


def _runs(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor of the runs of neighbouring documents, whose text starts at ``bounds[0]``."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    sums, factor = {1: text.astype(np.uint64) + np.uint64(1)}, {1: 0x9E3779B97F4A7C15}
    for size in (1, 2, 4, 8):
        sums[2 * size] = sums[size][:-size] * np.uint64(factor[size]) + sums[size][size:]
        factor[2 * size] = factor[size] ** 2 % 2**64
    lowest = mixed(sums[16][:-4] * np.uint64(factor[4]) + sums[4][16:])  # of _ANCHOR = 16 + 4 bytes
    width, reach = length - _ANCHOR + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[: reach - width], lowest[width - reach :])
    change = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    valid = np.ones(len(lowest), bool)
    at = bounds - bounds[0]
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        whole = max(lo, hi - length + 1)  # strings from here on would reach into the next document
        valid[whole:hi] = False
        change[lo : lo + 1] = True
        change[whole : whole + 1] = True
    start = np.flatnonzero(change)
    end = np.append(start[1:], len(lowest))
    real = valid[start]
    start, end = start[real], end[real]
    return start + bounds[0], end + bounds[0], lowest[start]


def _anchors(text: bytes, sizes: list[int]) -> np.ndarray:
    return np.unique(Runs(text, sizes).anchor)


def _stretches(groups: int):
    """Distinct stretches whose anchor several documents have: pack, group, count, size and data (compressed).

    The data are, for all of them in turn, the first run with it, the anchor's last bits, the smallest id with it,
    how much larger the largest is, the length, and then the texts.
    """

    def rows_of(batches):
        for batch in batches:
            for pack, ids, sizes, text, answers in zip(*(batch[k] for k in ("pack", "doc_ids", "sizes", "text", "answers"))):
                runs, ids = Runs(unpacked(text, sizes), sizes), in_order(ids)
                anchors, place = np.unique(runs.anchor, return_inverse=True)
                shared = known_elsewhere(anchors, answers, groups) | in_several(place, runs.document, len(anchors))
                found: dict[bytes, list] = {}
                for run in np.flatnonzero(shared[place]).tolist():
                    doc = int(ids[runs.document[run]])
                    seen = found.setdefault(runs.content(run), [run, doc, doc])
                    seen[1], seen[2] = min(seen[1], doc), max(seen[2], doc)
                texts, about = list(found), np.array(list(found.values()), np.int64).reshape(-1, 3)
                own = runs.anchor[about[:, 0]]
                out: dict = defaultdict(list)
                for group, part in split_by(group_of(own, groups)):
                    run, low, high = about[part].T
                    contents = [texts[i] for i in part]
                    columns = (run.astype("<u4"), own[part].astype("<u4"), low, high - low, np.array([len(t) for t in contents], "<u4"))
                    data = b"".join([*(c.tobytes() for c in columns), *contents])
                    for name, value in (("pack", pack), ("group", group), ("count", len(part)), ("size", len(data)), ("data", compressed(data))):
                        out[name].append(value)
                if out:
                    yield out

    return rows_of


def first_documents(texts: list[bytes], first: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """For each text, runs (start, end, document) of its strings of ``length`` bytes: the smallest ``first`` of all texts that hold them."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    whole = np.arange(len(joined)) + length <= (starts + sizes)[owner]
    order = suffix_order(joined, length, whole)
    new = common_prefixes(joined, order, length) < length
    new[0] = True
    lowest = np.empty(len(joined), np.int64)
    lowest[order] = np.minimum.reduceat(first[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]

    at = np.flatnonzero(whole)  # texts are no shorter than a string, so each has some
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(lowest[at]) != 0)]))
    begin, end = at[cut], at[np.append(cut[1:], len(at)) - 1] + 1
    own = owner[begin]
    runs = list(zip((begin - starts[own]).tolist(), (end - starts[own]).tolist(), lowest[begin].tolist()))
    edges = np.searchsorted(own, np.arange(len(texts) + 1)).tolist()
    return [runs[a:b] for a, b in zip(edges, edges[1:])]


def _verdicts(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of each pack's stretches that occur in a document before the last one that has the stretch."""
    places: dict[bytes, int] = {}
    first: list[int] = []
    anchor: list[int] = []
    entries = []
    for count, size, data in zip(rows["count"], rows["size"], rows["data"]):
        data = decompressed(data, size)
        run, own = np.frombuffer(data, "<u4", 2 * count).reshape(2, -1)
        low, more = np.frombuffer(data, "<i8", 2 * count, 8 * count).reshape(2, -1)
        at, mine = 28 * count, []
        for length, key, doc in zip(np.frombuffer(data, "<u4", count, 24 * count).tolist(), own.tolist(), low.tolist()):
            content = data[at : at + length]
            at += length
            place = places.setdefault(content, len(first))
            if place == len(first):
                first.append(doc)
                anchor.append(key)
            elif doc < first[place]:
                first[place] = doc
            mine.append(place)
        entries.append((mine, run.tolist(), (low + more).tolist()))
    texts, lowest, anchors = list(places), np.array(first, np.int64), np.array(anchor, np.int64)
    del places, first, anchor
    order = np.argsort(anchors, kind="stable")
    total = np.cumsum([len(texts[p]) + 1 for p in order])
    parts: list = [()] * len(texts)
    begin = 0
    while begin < len(order):
        # A suffix array ends between two anchors, so that all stretches of one are in it.
        last = anchors[order[min(len(order) - 1, np.searchsorted(total, total[begin] + SORTED_BYTES))]]
        end = int(np.searchsorted(anchors[order], last, side="right"))
        own = order[begin:end]
        for p, found in zip(own.tolist(), first_documents([texts[p] for p in own], lowest[own])):
            parts[p] = found
        begin = end
    del texts
    blobs = []
    for mine, runs, highs in entries:
        found = [(run, a, b, doc) for place, run, high in zip(mine, runs, highs) for a, b, doc in parts[place] if doc < high]
        blobs.append(np.array(found, _PARTS).tobytes())
    return pd.DataFrame({"pack": rows["pack"], "parts": blobs})


def _cut(batches):
    """Documents with the repeated strings marked and cut out."""
    for batch in batches:
        for ids, sizes, text, verdicts in zip(*(batch[k] for k in ("doc_ids", "sizes", "text", "verdicts"))):
            text = unpacked(text, sizes)
            cover = np.zeros(len(text) + 1, np.int64)
            parts = np.frombuffer(b"".join(verdicts or []), _PARTS)
            if len(parts):
                runs, order = Runs(text, sizes), in_order(ids)
                same: dict[bytes, list[int]] = defaultdict(list)
                for run in np.flatnonzero(np.isin(runs.anchor, runs.anchor[parts["run"]])).tolist():
                    same[runs.content(run)].append(run)
                first_string, document = runs.start.tolist(), order[runs.document].tolist()
                begins, ends = [], []
                for run, start, end, first in parts.tolist():
                    for own in same[runs.content(run)]:
                        if document[own] > first:
                            begins.append(first_string[own] + start)
                            ends.append(first_string[own] + end - 1 + LENGTH)
                cover += np.bincount(begins, minlength=len(cover)) - np.bincount(ends, minlength=len(cover)) if begins else 0
            gone = np.cumsum(cover)[:-1] > 0
            out: dict = {"doc_id": ids, "n_bytes": sizes, "spans": [], "kept": []}
            whole, at = np.frombuffer(text, np.uint8), 0
            for size in sizes:
                own = gone[at : at + size]
                if own.any():
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                    out["spans"].append(edges.reshape(-1, 2).tolist())
                    out["kept"].append(whole[at : at + size][~own].tobytes())
                else:
                    out["spans"].append([])
                    out["kept"].append(text[at : at + size])
                at += size
            yield out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out every byte of a 50-byte string that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, spans (of removed bytes, [start, end)) and kept (the other bytes in turn, which may break a
    character). Strings are judged on the texts as given and don't cross documents. A null text is empty. Documents
    with the same id don't repeat each other; those without an id come after all others.
    """
    packed = packs(docs)
    groups = key_groups(packed)
    answered = with_answers(packed, _anchors, groups)
    stretches = scan(answered, _stretches(groups), "pack long, group long, count int, size int, data binary")
    parts = stretches.groupBy("group").applyInPandas(_verdicts, "pack long, parts binary")
    verdicts = written(parts.groupBy("pack").agg(F.collect_list("parts").alias("verdicts")), "verdicts")
    return scan(packed.join(verdicts, "pack", "left"), _cut, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")

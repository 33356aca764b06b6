"""Documents in packs of many, and the question which keys of a pack other packs have too.

A pack is one row with compressed texts, so that joins move few rows and little data. For the question, each pack sends its
distinct keys once, in 32 bits and by groups of keys, and gets back one bit for each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.shingles import distinct
from causeway.llm.steps import bucketed, groups_for, scan, utf8, written

PACK_BYTES = 2**20
PACK_DOCUMENTS = 20_000
GROUP_BYTES = 2**24  # of all texts for one group of keys
LATE = 2**63 - 1  # the place of documents without an id


def packs(docs: DataFrame, joins: bool = False) -> DataFrame:
    """Documents in packs: pack, doc_ids, sizes, text (compressed, one after the other).

    With ``joins``, the packs are stored in buckets, so that several joins by pack don't shuffle them again.
    """

    def rows_of(batches):
        ids, texts, size = [], [], 0

        def out():
            return {"doc_ids": [ids], "sizes": [[len(t) for t in texts]], "text": [compressed(b"".join(texts))]}

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= PACK_BYTES or len(ids) >= PACK_DOCUMENTS:
                    yield out()
                    ids, texts, size = [], [], 0
        if ids:
            yield out()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    packed = scan(texts, rows_of, "doc_ids array<long>, sizes array<int>, text binary")
    packed = packed.withColumn("pack", F.monotonically_increasing_id())
    return bucketed(packed, "pack", "packs") if joins else written(packed, "packs")


def compressed(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def decompressed(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True)


def unpacked(text: bytes, sizes: list[int]) -> bytes:
    return decompressed(text, sum(sizes))


def in_order(ids: list) -> np.ndarray:
    """Document ids as numbers, with those that are null after all others."""
    return np.array([LATE if i is None else i for i in ids], np.int64)


def key_groups(packed: DataFrame) -> int:
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    return groups_for(packed.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0], GROUP_BYTES)


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    return (keys >> np.uint64(33)) % np.uint64(groups)


def split_by(groups: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(group, its places) for each group that occurs."""
    if not len(groups):
        return []
    order = np.argsort(groups, kind="stable")
    return [(int(groups[part[0]]), part) for part in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)]


def with_answers(packed: DataFrame, keys_of: Callable[[bytes, list[int]], np.ndarray], groups: int) -> DataFrame:
    """Packs with the column answers, for ``known_elsewhere``. ``keys_of`` gives the sorted distinct keys of a pack."""

    def ask(batches):
        for batch in batches:
            for pack, sizes, text in zip(batch["pack"], batch["sizes"], batch["text"]):
                keys = keys_of(unpacked(text, sizes), sizes)
                parts = split_by(group_of(keys, groups))
                yield {"pack": [pack] * len(parts), "group": [g for g, _ in parts], "keys": [keys[p].astype("<u4").tobytes() for _, p in parts]}

    asked = scan(packed.select("pack", "sizes", "text"), ask, "pack long, group long, keys binary")
    bits = asked.groupBy("group").applyInPandas(_answer, "pack long, group long, bits binary")
    return packed.join(bits.groupBy("pack").agg(F.collect_list(F.struct("group", "bits")).alias("answers")), "pack")


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    own = [np.frombuffer(a, "<u4") for a in rows["keys"]]
    every = np.sort(np.concatenate([distinct(a) for a in own]))
    shared = np.append(distinct(every[1:][every[1:] == every[:-1]]).astype(np.int64), -1)
    bits = [np.packbits(shared[np.searchsorted(shared[:-1], a)] == a).tobytes() for a in own]
    return rows[["pack", "group"]].assign(bits=bits)


def known_elsewhere(keys: np.ndarray, answers: list[dict], groups: int) -> np.ndarray:
    """For each of a pack's sorted distinct keys, whether another pack has it; rarely also true for one that none has."""
    bits, known = {a["group"]: a["bits"] for a in answers}, np.zeros(len(keys), bool)
    for group, part in split_by(group_of(keys, groups)):
        known[part] = np.unpackbits(np.frombuffer(bits[group], np.uint8), count=len(part)).astype(bool)
    return known


def in_several(place: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` keys, whether it is at the ``place`` of more than one ``document`` of the pack."""
    pairs = distinct(place.astype(np.int64) * (int(document.max(initial=0)) + 1) + document)
    return np.bincount(pairs // (int(document.max(initial=0)) + 1), minlength=size) > 1

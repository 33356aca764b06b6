"""Vector best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths). Pieces go from
the longest to the shortest; each goes to the open sequence that can take it under every capacity and whose
residual is best by the chosen score, and a new sequence is opened only if none can take it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import groups_for, scan

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces that one task packs. Each group can leave one sequence part-filled, so groups are large.
GROUP_PIECES = 25_000
MAX_CACHED_WORDS = 1_000_000


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of a string without white space, encoded on first use."""

    def __init__(self, path: str, limit: int = MAX_CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        super().__init__()
        self.encode, self.limit = Tokenizer.from_file(path).encode_batch_fast, limit

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode the words that aren't known yet in one call, which takes less time than one by one."""
        unknown = {w[:-1] if _ends_in_sign(w) else w for w in set(words) if w not in self}
        new = [w for w in unknown if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
        for word, found in zip(new, self.encode([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if _ends_in_sign(word):
            return self[word[:-1]] + self[word[-1:]]
        self.learn([word])
        return self[word]


def _ends_in_sign(word: bytes) -> bool:
    """Whether the last byte is a sign after a letter, which is a token run of its own."""
    return word[-1:] in (b".", b",") and word[-2:-1].isalpha()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words known so far, kept from one task of a Python worker to the next."""
    return WordIds(path)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every whole text and an end id, cut every ``size`` tokens: doc_id, piece, start, ids.

    ``vocabulary`` is a tokenizer file that every executor can open and that drops white space, so that the ids of
    a text are those of its words in turn. ``ids`` is binary, little-endian unsigned 32-bit. A null text is empty
    and gives the end id alone.
    """

    def rows_of(batches):
        words, end = word_ids(vocabulary), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            out: dict = {"doc_id": [], "piece": [], "start": [], "ids": []}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or b""
                if b"<|" not in text:  # the vocabulary has small letters only, but for the names of special tokens
                    text = text.lower()
                own = text.split()
                words.learn(own)
                ids = b"".join(map(words.__getitem__, own)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    out["doc_id"].append(doc_id)
                    out["piece"].append(piece)
                    out["start"].append(at // 4)
                    out["ids"].append(ids[at : at + 4 * size])
            yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return scan(texts, rows_of, "doc_id long, piece int, start long, ids binary")


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float], score: str = "norm"):
    """Sequence and offset of each length.

    ``norm`` takes the sequence whose weighted residual is smallest once the piece is in; ``dot`` the one whose residual
    has the smallest weighted product with the piece. Ties go to the sequence opened first. A piece beyond a
    capacity by itself gets a sequence of its own.
    """
    order = np.argsort(-lengths, kind="stable")
    smallest = float(lengths.min()) if len(lengths) else 0.0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    scale, weight = np.array(capacity, float), np.array(weights, float)[:, None]
    open_ids, residual = np.empty(0, np.int64), np.empty((3, 0))
    waiting: list[tuple[int, np.ndarray]] = []
    used, opened = np.zeros(len(lengths), np.int64), 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])[:, None] / scale[:, None]
        chosen = -1
        if residual.shape[1]:
            left = residual - need
            fits = (left >= -1e-12).all(axis=0)
            cost = (weight * left**2).sum(axis=0) if score == "norm" else (weight * need * residual).sum(axis=0)
            cost[~fits] = np.inf
            best = int(np.argmin(cost))
            chosen = best if fits[best] else -1
        if chosen < 0:
            target, left_over = opened, 1.0 - need[:, 0]
            opened += 1
            if left_over[0] * scale[0] >= smallest - 0.5:
                waiting.append((target, left_over))
                open_ids = np.append(open_ids, target)
                residual = np.column_stack([residual, left_over])
        else:
            target = int(open_ids[chosen])
            residual[:, chosen] -= need[:, 0]
            if residual[0, chosen] * scale[0] < smallest - 0.5:  # nothing fits any more
                open_ids, residual = np.delete(open_ids, chosen), np.delete(residual, chosen, axis=1)
        sequence[i], offset[i] = target, used[target]
        used[target] += lengths[i]
    return sequence, offset


def pack(
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.01),
    score: str = "norm",
    expected: int | None = None,
) -> DataFrame:
    """Adds sequence_id and offset to pieces that have doc_id, piece and length.

    Without ``documents`` and ``attention`` those capacities never bind. Pieces are dealt at random into groups that are
    packed on their own; sequence ids are unique over all groups. ``expected`` is about how many pieces there are.
    """
    capacity = (float(tokens), float(documents or tokens), float(attention or tokens**2))
    groups = groups_for(pieces.count() if expected is None else expected, GROUP_PIECES)
    columns = [f.name for f in pieces.schema]

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(columns, kind="stable", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, weights, score)
        return group.assign(sequence_id=group.pop("_group").astype("int64") * 2**32 + sequence, offset=offset)[[*columns, "sequence_id", "offset"]]

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenise and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than a sequence are cut. Null and empty texts pack as their end id. Rows that repeat an id
    are packed each; other columns are ignored; an empty table gives no rows.
    """
    pieces = token_pieces(docs, vocabulary).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces, expected=docs.count())

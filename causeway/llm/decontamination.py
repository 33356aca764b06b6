"""Benchmark decontamination with a generalised suffix automaton over the words of the test items.

The automaton holds every run of words of every item. A document's words are streamed through it, which gives the
longest match that ends at each word; where that reaches the window length, the window is an item's, and its
words are hit. Documents are scanned once and never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import groups_for, scan, utf8

WINDOW = 13
# Bytes of item texts in one automaton. More items are scanned in further blocks, one after the other.
BLOCK_BYTES = 600_000
# Bytes that end a word: all of ASCII but letters and digits. Capitals become small letters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of item word sequences, with the items of each window at its state."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: {length of a window that the state stands for: its items}.
        self.windows: list[dict | None] = [None] * len(self.next)
        for item, words in items:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if size and length >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    if self.windows[at] is None:
                        self.windows[at] = {}
                    self.windows[at].setdefault(size, set()).add(item)
        #: By state: itself or the nearest state up its suffix links that stands for a window, else -1.
        self.found = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.found[state] = state if self.windows[state] else self.found[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        follow = self.next[last].get(word)
        if follow is not None and self.length[follow] == self.length[last] + 1:
            return follow
        if follow is not None:
            return self._split(last, follow, word)
        state = self._add({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            follow = self.next[at][word]
            self.link[state] = follow if self.length[follow] == self.length[at] + 1 else self._split(at, follow, word)
        return state

    def _add(self, edges: dict, length: int, link: int = 0) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, follow: int, word: bytes) -> int:
        """Give the shorter strings of ``follow`` a state of their own."""
        state = self._add(dict(self.next[follow]), self.length[at] + 1, self.link[follow])
        self.link[follow] = state
        while at >= 0 and self.next[at].get(word) == follow:
            self.next[at][word] = state
            at = self.link[at]
        return state

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest match that ends with ``word``."""
        edges = self.next
        while word not in edges[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return edges[state][word], length + 1

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Merged spans [start, end) of hit words, and the items whose windows occur."""
        spans: list[list[int]] = []
        items: set[int] = set()
        first, found, step = self.next[0], self.found, self.step
        state = length = 0
        for i, word in enumerate(words):
            if not length:
                if word not in first:
                    continue
                state, length = first[word], 1
            else:
                state, length = step(state, length, word)
            at = found[state]
            longest = 0
            while at > 0:
                for size, own in self.windows[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= own
                at = found[self.link[at]]
            if longest:
                start = i + 1 - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, items


def _merge(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted([*a, *b]):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Benchmark passages in every whole text: doc_id, text, n_words, spans (of hit words, [start, end)), items.

    ``items`` has item_id and text. A window is ``window`` consecutive words of an item; a shorter item is one window
    as a whole. A null text has no words. Items without words or without an id are ignored; repeated items count
    once. Each row of ``docs`` gives one row, repeated ids too. Of its other columns, those named in ``carry`` stay.
    """
    known = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), utf8("text").alias("text"))
    blocks = groups_for(known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0], BLOCK_BYTES)
    out = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        utf8("text").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<array<int>>").alias("spans"),
        F.lit(None).cast("array<long>").alias("items"),
        *carry,
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        own = [(row.item_id, words_of(bytes(row.text))) for row in part.toLocalIterator()]
        out = scan(out, _scan_block(own, window), schema)
    return out.withColumn("text", F.col("text").cast("string"))


def _scan_block(items: list[tuple[int, list[bytes]]], window: int):
    def rows_of(batches):
        automaton = ItemAutomaton(items, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for text, before, earlier in zip(batch["text"], batch["spans"], batch["items"]):
                words = words_of(text)
                hit, own = automaton.spans(words)
                counts.append(len(words))
                spans.append(_merge(before, hit) if before else hit)
                found.append(sorted({*(earlier or ()), *own}))
            yield batch | {"n_words": counts, "spans": spans, "items": found}

    return rows_of


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = 0.05, carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds n_hit and contaminated to the hits: at least ``coverage`` of a document's words lie in item windows."""
    hits = benchmark_hits(docs, items, window, carry)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(coverage) * F.col("n_words")))


def remove_spans(hits: DataFrame) -> DataFrame:
    """Cut the hit words of contaminated documents out of their texts; other texts stay as they are."""

    def rows_of(batches):
        word = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
        for batch in batches:
            texts = []
            for text, spans, cut in zip(batch["text"], batch["spans"], batch["contaminated"]):
                if text and cut:
                    at = [m.span() for m in word.finditer(text)]
                    kept, last = [], 0
                    for start, end in spans:
                        kept.append(text[last : at[start][0]])
                        last = at[end - 1][1]
                    text = b"".join([*kept, text[last:]])
                texts.append(text)
            yield {"doc_id": batch["doc_id"], "text": texts}

    return scan(hits.select("doc_id", utf8("text").alias("text"), "spans", "contaminated"), rows_of, "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))

"""Token ids of whole texts by speculation: propose greedily, verify adjacent pairs, merge exactly only where that fails.

The greedy proposal takes the longest token of the vocabulary at each place. A row of tokens is what the merges give if
and only if each token stands for its own string and each adjacent pair is compatible, that is, no merge across the
border between the two would have come before a merge inside them. All pairs of a batch are checked together.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import scan

NEVER = np.iinfo(np.int64).max
# Bytes that a Python worker keeps of words met before, and the longest word that it keeps.
CACHE_BYTES = 200 * 2**20
LONGEST_KEPT = 64
ENTRY_BYTES = 300  # about what a short word takes in the dictionaries
PORTION_BYTES = 4 * 2**20  # texts that are encoded together
# The split of printable ASCII words in small letters: contractions, letters, single digits, signs.
ASCII_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall


class MergeTable:
    """Merges of a vocabulary whose words end in a marked letter, and the compatibility of tokens under them."""

    def __init__(self, ids: dict[str, int], merges: list, ending: str):
        self.ids, self.ending = ids, ending
        size = max(ids.values()) + 1
        self.token = [""] * size
        for token, i in ids.items():
            self.token[i] = token
        # Rank of the merge that makes each token (-1 for single letters), and the two tokens it joins.
        self.made, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = ids[a], ids[b], ids[a + b]
            if self.made[whole] >= 0 or (left, right) in self.ranks:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.made[whole], self.left[whole], self.right[whole] = rank, left, right
            self.ranks[left, right] = (rank, whole)
        merged = np.flatnonzero(self.made >= 0)
        if (np.maximum(self.made[self.left[merged]], self.made[self.right[merged]]) >= self.made[merged]).any():
            raise ValueError("a merge comes before the merges that make its parts")
        keys = self.left[merged] * size + self.right[merged]
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], self.made[merged][order]
        self.by_rank = merged[np.argsort(self.made[merged])]
        self.proposals = self._own_tokens(merged)
        # Letters of the longest token that starts with two letters.
        self.reach: dict[str, int] = {}
        for token in self.proposals:
            letters = token.removesuffix(ending)
            self.reach[letters[:2]] = max(len(letters), self.reach.get(letters[:2], 0))

    def _own_tokens(self, merged: np.ndarray) -> dict[str, int]:
        """Tokens that the merges give for their own string; the others never occur."""
        sound = np.ones(len(self.made), bool)
        sound[merged] = self.compatible(self.left[merged], self.right[merged], joined=True)
        for i in merged[np.argsort(self.made[merged])]:
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        return {token: i for token, i in self.ids.items() if sound[i]}

    def compatible(self, left: np.ndarray, right: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether each pair of adjacent tokens stays as it is under the merges.

        Goes back in time from the whole tokens: the one made last is taken apart, until single letters meet at the border.
        At each moment the merge of the two that meet must not come before the merge that ended that moment. Equal merges
        go from left to right. ``joined`` leaves out the merge of the two whole tokens.
        """
        fine = np.ones(len(left), bool)
        open_, x, y = np.arange(len(left)), left.copy(), right.copy()
        x_ends, y_ends = np.full(len(left), NEVER), np.full(len(left), NEVER)
        first = joined
        while len(open_):
            if not first:
                rank = self._ranks(x, y)
                fine[open_[(rank < x_ends) & (rank <= y_ends) & (rank < NEVER)]] = False
            first = False
            go_on = fine[open_] & ((self.made[x] >= 0) | (self.made[y] >= 0))
            open_, x, y, x_ends, y_ends = (a[go_on] for a in (open_, x, y, x_ends, y_ends))
            later = self.made[x] > self.made[y]
            x_ends, y_ends = np.where(later, self.made[x], x_ends), np.where(later, y_ends, self.made[y])
            x, y = np.where(later, self.right[x], x), np.where(later, y, self.left[y])
        return fine

    def propose(self, word: str) -> list[int]:
        """The longest possible token at each place, from left to right."""
        out, at, size, find, reach = [], 0, len(word), self.proposals.get, self.reach.get
        while at < size:
            end = min(size, at + reach(word[at : at + 2], 1))
            while (token := find(word[at:end] if end < size else word[at:] + self.ending)) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def merge_long(self, word: str) -> list[int]:
        """The tokens by merging one pair after the other, lowest rank first and from left to right."""
        tokens = self._letters(word)
        size, ranks = len(tokens), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], i, found[1]) for i in range(size - 1) if (found := ranks.get((tokens[i], tokens[i + 1])))]
        heapq.heapify(heap)
        while heap:
            rank, i, whole = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= size or ranks.get((tokens[i], tokens[j])) != (rank, whole):
                continue  # a neighbour has been merged meanwhile
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size:
                    before[b] = a
                    if found := ranks.get((tokens[a], tokens[b])):
                        heapq.heappush(heap, (found[0], a, found[1]))
        return [t for t in tokens if t >= 0]

    def merge(self, words: list[str]) -> list[list[int]]:
        """The same for many words of one length at once: each pass merges the first pair of lowest rank in every word."""
        tokens = np.array([self._letters(w) for w in words], np.int64)
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        out: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            ended = ranks[np.arange(len(rows)), at] == NEVER if ranks.shape[1] else np.ones(len(rows), bool)
            for row, found in zip(rows[ended].tolist(), tokens[ended].tolist()):
                out[row] = found
            rows, tokens, ranks, at = rows[~ended], tokens[~ended], ranks[~ended], at[~ended]
            if not len(rows):
                return out
            each, places = np.arange(len(rows)), np.arange(tokens.shape[1])
            tokens[each, at] = self.by_rank[ranks[each, at]]
            tokens = tokens[places != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[places[:-1] != at[:, None]].reshape(len(rows), -1)
            for pair in (at - 1, at):
                here = np.flatnonzero((pair >= 0) & (pair < ranks.shape[1]))
                ranks[here, pair[here]] = self._ranks(tokens[here, pair[here]], tokens[here, pair[here] + 1])

    def _letters(self, word: str) -> list[int]:
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.ending]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        keys = left * len(self.made) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NEVER)

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of every word: proposals, all their adjacent pairs checked at once, and exact merges for the rest."""
        rows = [self.propose(w) for w in words]
        flat = np.fromiter((t for row in rows for t in row), np.int64)
        owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = inside[~self.compatible(flat[inside], flat[inside + 1])]
        by_size = defaultdict(list)
        for i in np.unique(owner[failed]).tolist():
            by_size[len(words[i])].append(i)
        for size, places in by_size.items():
            own = [words[i] for i in places]
            for i, found in zip(places, self.merge(own) if size <= LONGEST_KEPT else map(self.merge_long, own)):
                rows[i] = found
        return rows


class WordEncoder:
    """Ids and token strings of words without white space, each worked out on first use."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if not model.get("end_of_word_suffix") or spec.get("decoder") or {"type": "Lowercase"} not in spec["normalizer"]["normalizers"]:
            raise ValueError(f"{path} is not a lower-case vocabulary with word ends")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda w: [w]
        # Letters, splits and cases beyond ASCII follow the Unicode tables of the file's own library.
        file_steps = Tokenizer.from_file(path)
        self.normalize, self.split_unicode = file_steps.normalizer.normalize_str, file_steps.pre_tokenizer.pre_tokenize_str
        self.known: dict[str, tuple[bytes, str]] = {}
        self.ids: dict[bytes, bytes] = {}
        self.texts: dict[bytes, bytes] = {}
        self.kept_bytes, self.passing = 0, []

    def pieces(self, word: str) -> list[str]:
        """Runs of letters, of signs and single digits, in the letters of the vocabulary; special tokens stay whole."""
        if word.isascii() and word.isprintable() and "<|" not in word:
            word = word.lower()
            return [word] if word.isalpha() else ASCII_PIECES(word)
        out: list[str] = []
        for part in self.split_special(word):
            if part in self.special:
                out.append(part)
            elif part:
                out.extend(piece for piece, _ in self.split_unicode(self.normalize(part)))
        return out

    def learn(self, words: Iterable[bytes]) -> None:
        """Make the ids and token strings of all words known."""
        new = [w for w in set(words) if w not in self.ids]
        split = [self.pieces(w.decode("utf-8", "replace")) for w in new]
        fresh = {s: (array("I", [i]).tobytes(), s) for s, i in self.special.items()}
        unknown = list({p for own in split for p in own if p not in self.known and p not in fresh})
        for piece, tokens in zip(unknown, self.table.encode(unknown)):
            found = fresh[piece] = array("I", tokens).tobytes(), " ".join(map(self.table.token.__getitem__, tokens))
            if len(piece) <= LONGEST_KEPT:
                self.known[piece] = found
                self.kept_bytes += ENTRY_BYTES
        for word, own in zip(new, split):
            found = [fresh.get(p) or self.known[p] for p in own]
            self.ids[word], self.texts[word] = b"".join([f[0] for f in found]), " ".join([f[1] for f in found]).encode()
            if len(word) > LONGEST_KEPT:
                self.passing.append(word)
            else:
                self.kept_bytes += ENTRY_BYTES

    def forget(self) -> None:
        """Drop long words, and everything once the kept words have reached their limit."""
        for word in self.passing:
            del self.ids[word], self.texts[word]
        self.passing = []
        if self.kept_bytes > CACHE_BYTES:
            self.known, self.ids, self.texts, self.kept_bytes = {}, {}, {}, 0

    def __call__(self, texts: list[bytes]) -> Iterator[tuple[bytes, str]]:
        """Ids (little-endian unsigned 32-bit) of each text, and the text that they decode to."""
        # Special tokens keep their case, all else is lower-cased anyway.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        self.learn(chain.from_iterable(split))
        for words in split:
            decoded = b" ".join(filter(None, map(self.texts.__getitem__, words)))
            yield b"".join(map(self.ids.__getitem__, words)), decoded.decode()
        self.forget()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The words known so far, kept from one task of a Python worker to the next."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordEncoder(path)


def _portions(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in turn, about PORTION_BYTES at a time; null is empty."""
    portion, size = [], 0
    for text in texts:
        portion.append(text or b"")
        size += len(portion[-1])
        if size >= PORTION_BYTES:
            yield portion
            portion, size = [], 0
    yield portion


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text and the text they decode to: doc_id, ids, decoded.

    ``vocabulary`` is the path of a lower-case BPE file with word ends that every executor can open. ``ids`` is binary,
    little-endian unsigned 32-bit; ``decoded`` has the token strings with a space between them. Special strings inside a
    text are their special token. A null or empty text has no ids and decodes to an empty text. Each input row gives
    one row, repeated ids too; an empty table gives none; other columns are ignored.
    """

    def rows_of(batches):
        encode = word_encoder(vocabulary)
        for batch in batches:
            done = [found for portion in _portions(batch["text"]) for found in encode(portion)]
            yield {"doc_id": batch["doc_id"], "ids": [d[0] for d in done], "decoded": [d[1] for d in done]}

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return scan(texts, rows_of, "doc_id long, ids binary, decoded string")

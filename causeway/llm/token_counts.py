"""Token counts of a byte-level BPE vocabulary, without making the tokens.

A word starts as one symbol per byte in a linked list. A heap holds its adjacent pairs by merge rank; popping the
lowest again and again applies the merges. The count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import scan

# The split pattern of byte-level BPE: contractions, then words, numbers and signs with one leading space, then space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_CACHED_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: itself if printable Latin-1, else one from U+0100 on."""
    letters, spare = [], 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class WordCounts(dict):
    """Number of tokens by word, worked out on first use. Forgets all words when it has grown to its limit."""

    def __init__(self, merges: list, limit: int = MAX_CACHED_WORDS):
        super().__init__()
        symbols = {letter: i for i, letter in enumerate(byte_letters())}
        self.limit, self.ranks = limit, {}
        for rank, (left, right) in enumerate(merges):
            merged = symbols.setdefault(left + right, len(symbols))
            self.ranks[symbols[left], symbols[right]] = (rank, merged)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.count(word.encode("utf-8", "surrogatepass"))
        return count

    def count(self, word: bytes) -> int:
        size, ranks = len(word), self.ranks
        symbols = list(word)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            if found := ranks.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, found[1]))
        heapq.heapify(heap)
        count = size
        while heap:
            rank, i, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= size or ranks.get((symbols[i], symbols[j])) != (rank, merged):
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = merged, -1
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := ranks.get((merged, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            if (k := before[i]) >= 0 and (found := ranks.get((symbols[k], merged))):
                heapq.heappush(heap, (found[0], k, found[1]))
        return count


class TokenCounter:
    """Counts tokens as the vocabulary file has it; its special strings inside a text count as one token each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words = regex.compile(WORD_PATTERN).findall
        self.counts = WordCounts(merges)

    def __call__(self, text: str) -> int:
        count = self.counts.__getitem__
        if self.special is None:
            return sum(map(count, self.words(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(count, self.words(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can open. A null or empty text has no
    tokens. Each input row gives one row, repeated ids too; other columns are ignored.
    """

    def rows_of(batches):
        counter = TokenCounter(vocabulary)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [counter(t) if t else 0 for t in batch["text"]]}

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return scan(sized, rows_of, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)

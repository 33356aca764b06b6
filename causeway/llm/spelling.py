"""Spelling variants: words one edit apart, and the form that each word probably stands for.

The vocabulary is sorted, so that neighbours in the list share prefixes. For each word the list is scanned with one banded row
of the edit matrix per shared prefix: words with a longest common prefix (LCP) of d letters use the same row d, and a range whose
shared prefix is already more than one edit away is skipped. All words of a task take each step together.

No task needs the whole vocabulary. Two words one edit apart agree in one half at least, before or after the edit. So they
meet where all words share that half, and halves that too many words share are halved again.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import groups_for, scan, written

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000
# Words that may share one key, letters for one task, and words that are scanned together.
GROUP_WORDS = 50_000
TASK_LETTERS = 1_000_000
SCANNED_WORDS = 10_000
FAR = np.int8(9)


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) with at least ``min_letters`` letters and ``min_count`` occurrences: word, n."""
    pattern = f"[{LETTERS}]{{{min_letters},}}"

    def rows_of(batches):
        find, counts = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(find(text.lower().decode("utf-8", "replace")))  # bytes: only A-Z change
                    if len(counts) > HELD_WORDS:
                        yield {"word": list(counts), "n": list(counts.values())}
                        counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return scan(texts, rows_of, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halved(groups: DataFrame) -> DataFrame:
    """Each word under two keys: the half after the shared first letters, and the half before the shared last ones.

    ``size`` is the shorter length of a pair, ``head`` and ``tail`` are how many first and last letters all words of a key
    share. A pair belongs to the one key of its ``size`` that has ``head`` <= LCP < ``below``.
    """
    free = F.col("size") - F.col("head") - F.col("tail")
    half = F.floor(free / 2).cast("int")
    first = groups.withColumn("head", F.col("head") + half)
    last = groups.withColumn("below", F.col("head") + half).withColumn("tail", (F.col("tail") + free - half).cast("int"))
    return first.unionByName(last)


def _keyed(groups: DataFrame) -> DataFrame:
    shared = F.concat_ws(" ", F.expr("left(word, head)"), F.expr("right(word, tail)"))
    return groups.withColumn("key", F.xxhash64("size", "head", "tail", "below", shared))


def _meeting_places(words: DataFrame, limit: int) -> DataFrame:
    """Rows (word, n, size, head, tail, below, key); each near pair has one key in common that it belongs to."""
    sizes = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    groups = _halved(words.select("word", "n", sizes, F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(2**30).alias("below")))
    done = None
    while True:
        groups = written(_keyed(groups), "spelling-keys")
        full = groups.groupBy("key").count().where(F.col("count") > limit).select("key")
        can_split = F.col("size") - F.col("head") - F.col("tail") > 1
        split = groups.where(can_split).join(full, "key", "left_semi") if full.take(1) else None
        if split is None or not split.take(1):
            return groups if done is None else done.unionByName(groups)
        rest = groups.join(full, "key", "left_anti").unionByName(groups.where(~can_split).join(full, "key", "left_semi"))
        done = rest if done is None else done.unionByName(rest)
        groups = _halved(split.drop("key"))


def near_pairs(keys: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of all pairs with the same key that are one edit apart.

    ``letters`` has one word a row, padded with two zeros at least; rows are sorted by key, then by letters, and distinct.
    """
    lcp = np.full(len(keys), -1)
    lcp[1:] = np.where(keys[1:] == keys[:-1], (letters[1:] != letters[:-1]).argmax(axis=1), -1)
    lengths = (letters != 0).sum(axis=1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(keys), SCANNED_WORDS):
        found.extend(_scan(np.arange(at, min(at + SCANNED_WORDS, len(keys))), letters, lengths, lcp))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _scan(word: np.ndarray, letters: np.ndarray, lengths: np.ndarray, lcp: np.ndarray):
    """Compare some words with all later ones of their keys; yields places of pairs one edit apart."""
    # First places of the ranges whose words share ``depth`` letters, the range that each word is compared with, and
    # row ``depth`` of their edit matrix at columns depth - 1, depth and depth + 1.
    starts = np.flatnonzero(lcp < 0)
    at = np.searchsorted(starts, word, side="right") - 1
    row = np.tile(np.array([FAR, 0, 1], np.int8), (len(word), 1))
    for depth in range(letters.shape[1] - 1):
        inner = np.flatnonzero(lcp <= depth)
        first, ends = np.append(np.searchsorted(inner, starts), len(inner)), np.append(inner[1:], len(lcp))
        # On to every longer shared prefix within each range.
        fan = first[at + 1] - first[at]
        source = np.repeat(np.arange(len(at)), fan)
        child = np.arange(len(source)) + np.repeat(first[at] - np.cumsum(fan) + fan, fan)
        ahead = ends[child] > word[source] + 1
        source, child = source[ahead], child[ahead]
        word, row, letter = word[source], row[source], letters[inner[child], depth]
        if (ended := letter == 0).any():
            rest = lengths[word[ended]] - depth
            close = np.abs(rest) <= 1
            owner, other, last = word[ended][close], inner[child[ended]][close], row[ended][close]
            near = (last[np.arange(len(owner)), rest[close] + 1] <= 1) & (other > owner)
            yield owner[near], other[near]
            word, row, letter, child = word[~ended], row[~ended], letter[~ended], child[~ended]
        new = np.empty_like(row)
        new[:, 0] = np.minimum(row[:, 0] + (letters[word, depth - 1] != letter), row[:, 1] + 1)
        new[:, 1] = np.minimum(np.minimum(row[:, 1] + (letters[word, depth] != letter), row[:, 2] + 1), new[:, 0] + 1)
        new[:, 2] = np.minimum(row[:, 2] + (letters[word, depth + 1] != letter), new[:, 1] + 1)
        close = new.min(axis=1) <= 1
        word, at, row, starts = word[close], child[close], new[close], inner
        if not len(word):
            return


def _links(frame: pd.DataFrame) -> pd.DataFrame:
    """Near words of each word under the keys of one task: their number, and the most frequent one."""
    parts = []
    for _, part in frame.groupby(frame["size"].map(int.bit_length)):  # words of similar length, so that rows need little padding
        words = part["word"].to_numpy().astype("U")
        order = np.lexsort((words, part["key"].to_numpy()))
        words, keys, counts, below, size = words[order], *(part[c].to_numpy()[order] for c in ("key", "n", "below", "size"))
        letters = np.pad(words.view(np.uint32).reshape(len(words), -1), ((0, 0), (0, 2)))
        one, other = near_pairs(keys, letters)
        lengths = (letters != 0).sum(axis=1)
        own = (letters[one] != letters[other]).argmax(axis=1) < below[one]
        own &= np.minimum(lengths[one], lengths[other]) == size[one]
        one, other = np.concatenate([one[own], other[own]]), np.concatenate([other[own], one[own]])
        place = np.empty(len(words), np.int64)
        place[np.lexsort((words, -counts))] = np.arange(len(words))
        order = np.lexsort((place[other], one))
        one, other = one[order], other[order]
        at, n_near = np.unique(one, return_index=True, return_counts=True)[1:]
        parts.append(pd.DataFrame({"word": words[one[at]], "n_near": n_near, "form": words[other[at]], "form_n": counts[other[at]]}))
    return pd.concat(parts)


def near_words(words: DataFrame, limit: int = GROUP_WORDS) -> DataFrame:
    """Adds n_near, form and form_n (the most frequent near word, ties to the first in code-point order) to distinct words with n."""
    meeting = _meeting_places(words, limit)
    amount = words.agg(F.sum(F.length("word"))).first()[0] or 0
    dealt = meeting.groupBy(F.pmod("key", F.lit(groups_for(4 * amount, TASK_LETTERS))))
    links = dealt.applyInPandas(_links, "word string, n_near long, form string, form_n long")
    # The smallest (-n, word) is the most frequent near word.
    best = F.min(F.when(F.col("form_n").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))).alias("best")
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    both = every.unionByName(links.withColumn("n", F.lit(None).cast("long")))
    joined = both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return joined.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one, by doubling the steps; forms grow in frequency, so there are no circles."""
    steps = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = joined.select("word", "root")
        if not joined.where("moved").take(1):
            return steps


def group_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, limit: int = GROUP_WORDS) -> DataFrame:
    """Words of whole texts with the form each probably stands for: word, n, n_near, form, form_n, root.

    Words are runs of Latin letters, A-Z in lower case, with at least ``min_letters`` letters and ``min_count`` occurrences (n).
    n_near is how many words are one inserted, deleted or replaced letter away. A word's form is the most frequent of them
    (ties: first in code-point order) if it occurs ``ratio`` times as often; else form and form_n are null. root follows
    the forms to the last. ``limit`` is how many words may meet under one key before it is split.

    Null and empty texts have no words; repeated rows count each; other columns are ignored; an empty table gives no rows.
    """
    if min_letters < 3 or ratio < 2:
        raise ValueError("words need 3 letters and forms twice the frequency at least")
    words = written(count_words(docs, min_letters, min_count), "spelling-words")
    fits = F.col("form_n") >= ratio * F.col("n")
    near = written(near_words(words, limit), "spelling-near").select("word", "n", "n_near", F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n"))
    roots = _roots(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

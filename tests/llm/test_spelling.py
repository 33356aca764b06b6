import random
import re
from collections import Counter

import numpy as np
import pytest

from causeway.llm import spelling
from rows import ODD_TEXTS, documents, with_odd_columns


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, min_letters=6, min_count=5, ratio=5):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    small = Counter()
    for word, n in counts.items():
        small[word.translate({c: c + 32 for c in range(65, 91)})] += n
    words = {w: n for w, n in small.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, n, len(near[word]), form[word], words.get(form[word]), root))
    return rows


def _found(docs, **options):
    rows = spelling.group_variants(docs, **options).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("limit", [3, 50_000])
def test_same_as_brute_force(spark, limit):
    # Made-up words over few letters, so that many are near each other, with very different frequencies.
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(5, 9))) for _ in range(300)] + ["A" * 70, "a" * 71, "a" * 70 + "b"]
    texts = [" ".join(w for w in words for _ in range(int(6 ** draw.uniform(0, 3.5)))) for _ in range(2)] + ODD_TEXTS
    docs = with_odd_columns(documents(spark, texts), "word", "n")
    assert _found(docs, limit=limit) == brute_force(texts)


def test_forms_are_followed_to_the_last(spark):
    # Made-up chain: each word is one letter from the next, which is five times as frequent.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    docs = documents(spark, [" ".join(w for i, w in enumerate(chain) for _ in range(5 * 5**i))])
    assert {r[5] for r in _found(docs)} == {"aabbbb"}


def test_pairs_in_portions(monkeypatch):
    draw = random.Random(2)
    words = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(1, 6))) for _ in range(300)})
    letters = np.pad(np.array(words).view(np.uint32).reshape(len(words), -1), ((0, 0), (0, 2)))
    monkeypatch.setattr(spelling, "SCANNED_WORDS", 7)
    pairs = zip(*(p.tolist() for p in spelling.near_pairs(np.zeros(len(words), np.int64), letters)))
    assert sorted(pairs) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and _near(a, b)]


def test_no_words(spark):
    assert _found(documents(spark, [])) == _found(documents(spark, [None, "", "short words"])) == set()

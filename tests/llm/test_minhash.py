import random
import re

import numpy as np

from causeway.llm import minhash
from causeway.llm.graph import components
from causeway.llm.shingles import normal_words, shingle_hashes
from rows import ODD_TEXTS, documents, with_odd_columns


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Sizes and components by comparing all pairs."""
    sets = [_set(t) for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (x, _) in enumerate(rows):
        for j, (y, _) in enumerate(rows[:i]):
            common = len(sets[i] & sets[j])
            if x == y or common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {(d, len(s), find(d), find(d) == d) for (d, _), s in zip(rows, sets)}


def _edited(draw, words, changes):
    out = list(words)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"new{draw.random()}"
    return out


def test_groups_match_brute_force(spark):
    draw = random.Random(9)
    texts = []
    for group in range(40):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.randint(3, 200))]
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 1, 2, 12])):
            texts.append("  ".join(_edited(draw, words, draw.randint(0, 1 + len(words) // 40))).upper())
    draw.shuffle(texts)
    rows = list(enumerate(texts, 10))
    got = {tuple(r) for r in minhash.near_duplicates(documents(spark, texts, first=10)).collect()}
    assert got == brute_force(rows)


def test_copies_linked_only_through_their_original(spark):
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    texts = [" ".join(_edited(draw, words, 5)) for _ in range(700)]
    texts.insert(431, " ".join(words))
    rows = list(enumerate(texts))
    want = brute_force(rows)
    assert sum(kept for *_, kept in want) < 5
    assert {tuple(r) for r in minhash.near_duplicates(documents(spark, texts)).collect()} == want


def test_odd_rows_and_repeated_ids(spark):
    texts = [*ODD_TEXTS, "a", "A ", "word " * 9_000 + "more"]
    docs = with_odd_columns(documents(spark, texts), "node", "digest", "kept", "component_id")
    again = docs.where("doc_id in (1, 5)").selectExpr("doc_id + 1 doc_id", "* except (doc_id)")
    rows = [(r.doc_id, r.text) for r in docs.union(docs).union(again).collect()]
    got = minhash.near_duplicates(docs.union(docs).union(again)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == brute_force(rows)
    nameless = docs.selectExpr("cast(null as long) doc_id", "* except (doc_id)")
    assert {(r.component_id, r.kept) for r in minhash.near_duplicates(nameless).collect()} == {(None, True)}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_shingle_hashes_are_equal_for_equal_words_only():
    words = normal_words(b"a b c d e A b c D e f")
    hashes = shingle_hashes(words)
    assert len(hashes) == 7 and hashes[0] == hashes[5] and len(set(hashes.tolist())) == 6
    assert shingle_hashes([b"a", b"b"]).tolist() != shingle_hashes([b"ab"]).tolist() and len(shingle_hashes([])) == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500 + i, 7) for i in range(50)]
    links = [*chain, *star, (3, 3), (160, 99), (8, 9), (9, 8), (9, 10)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    got = {r.node: r.component for r in rows}
    want = {i: 99 for i in range(99, 161)} | {500 + i: 7 for i in range(50)} | {7: 7, 8: 8, 9: 8, 10: 8}
    assert got == want and len(rows) == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bands_collide_as_often_as_designed():
    draw = np.random.default_rng(2)
    found = 0
    for _ in range(400):
        common, left, right = (draw.integers(0, 2**63, n, np.uint64) for n in (300, 50, 50))  # a similarity of 0.75
        a, b = (minhash.bands(minhash.lowest_hashes(np.concatenate([common, own]))) for own in (left, right))
        same = np.array(a) == np.array(b)
        found += same[: minhash.BANDS].any() and same[minhash.BANDS :].any()
    assert found >= 392

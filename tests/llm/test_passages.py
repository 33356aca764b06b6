import random

import numpy as np
import pytest

from causeway.llm import packs, passages
from causeway.llm.shingles import normal_words, shingle_hashes
from rows import ODD_TEXTS, documents, with_odd_columns


@pytest.mark.parametrize("piece", [2**17, 64])
def test_windows_match_brute_force(monkeypatch, piece):
    monkeypatch.setattr(passages, "_SLICE", piece)
    draw = np.random.default_rng(4)
    hashes = draw.integers(2**30, 2**63, 400, np.uint64)
    hashes[[90, 91, 250]] = 0
    lowest = [[i + int(np.argmin(v[i : i + 20])) for i in range(381)] for v in (hashes * f for f in passages._FACTORS[2])]
    first, place = passages.compact_windows(hashes * passages._FACTORS[2][0], 20)
    assert np.repeat(place, np.diff(first, append=381)).tolist() == lowest[0]
    key, first, runs = passages.joined_windows(hashes, 2, 20)
    found = {i: k for k, at, n in zip(key.tolist(), first.tolist(), runs.tolist()) for i in range(at, at + n)}
    assert set(found) == {i for i in range(381) if hashes[i : i + 20].all()}
    pairs = {i: (lowest[0][i], lowest[1][i]) for i in found}
    assert len(set(found.values())) == len(set(pairs.values())) == len(set(zip(found.values(), pairs.values()))) == len(key)


def test_near_copies_rarely_share_no_key():
    draw, missed = np.random.default_rng(8), 0
    for _ in range(3000):
        common, left, right = (draw.integers(2**20, 2**63, n, np.uint64) for n in (42, 7, 7))  # a similarity of 0.75
        a, b = np.concatenate([common, left]), np.concatenate([common, right])
        missed += all(passages.joined_windows(a, j, 49)[0] != passages.joined_windows(b, j, 49)[0] for j in range(passages.JOINS))
    assert missed < 24


def _words(draw, n):
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


@pytest.mark.parametrize("pack", [2**21, 4_000])
def test_repeated_passages_are_cut_from_later_documents_only(spark, monkeypatch, pack):
    monkeypatch.setattr(packs, "PACK_BYTES", pack)
    monkeypatch.setattr(packs, "GROUP_BYTES", 50_000)
    draw = random.Random(6)
    shared = [_words(draw, n) for n in (50, 55, 80, 200, 400)]
    texts, want = [], []
    for i in range(120):
        before, after = _words(draw, draw.randint(0, 120)), _words(draw, draw.randint(0, 120))
        kind = i % 8
        middle = list(shared[kind]) if kind < 5 else _words(draw, 60) if kind < 7 else list(shared[4][:40])  # 40 words are too few
        if kind >= 2 and kind < 5 and i % 3 == 0:
            middle[len(middle) // 2] = "changed"
        texts.append(" ".join([*before, *middle, *after]))
        want.append(" ".join([*before, *after]) if kind < 5 and i >= 8 else texts[-1])
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts).repartition(3)).collect()}
    assert len(rows) == 120
    for i, text in enumerate(want):
        assert " ".join(rows[i].kept.split()) == text, i
        assert rows[i].n_words - rows[i].n_repeated == len(text.split())
        assert all(p.source < i and p.similarity >= 0.75 and p.end - p.start >= 50 for p in rows[i].passages)


@pytest.mark.parametrize("pack", [2**20, 4_000])
def test_a_partial_quote_before_full_copies_hides_none(spark, monkeypatch, pack):
    monkeypatch.setattr(packs, "PACK_BYTES", pack)
    draw = random.Random(12)
    texts, copies = [], []
    for _ in range(15):
        passage = _words(draw, 50)
        for part in (passage[:40], passage[8:48], passage, passage):
            before, after = _words(draw, 70), _words(draw, 70)
            texts.append(" ".join([*before, *part, *after]))
        copies.append((len(texts) - 1, " ".join([*before, *after])))
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [(i, " ".join(rows[i].kept.split())) for i, _ in copies] == copies
    assert sum(r.n_repeated > 0 for r in rows.values()) == len(copies)


@pytest.mark.parametrize("part", [1024, 5])
def test_partial_quotes_hide_no_near_copy(spark, monkeypatch, part):
    monkeypatch.setattr(passages, "_PART", part)
    draw = random.Random(21)
    texts, copies = [], []
    for _ in range(12):
        passage = _words(draw, 50)
        near = [*passage[:5], "changed", *passage[6:]]
        for piece in (*[passage[:40], passage[10:], passage[5:45]] * 8, passage, near):
            before, after = _words(draw, 60), _words(draw, 60)
            texts.append(" ".join([*before, *piece, *after]))
        copies.append((len(texts) - 1, len(texts) - 2, " ".join([*before, *after])))
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [(i, [p.source for p in rows[i].passages], " ".join(rows[i].kept.split())) for i, _, _ in copies] == [(i, [s], kept) for i, s, kept in copies]
    assert sum(r.n_repeated > 0 for r in rows.values()) == len(copies)


def test_odd_rows(spark):
    docs = with_odd_columns(documents(spark, ODD_TEXTS), "pack", "item", "key", "kept")
    nameless = docs.selectExpr("cast(null as long) doc_id", "* except (doc_id)")
    rows = passages.remove_repeated_passages(docs.union(docs).union(nameless)).collect()
    assert len(rows) == 3 * len(ODD_TEXTS)
    long = ODD_TEXTS.index("word " * 9_000)
    for r in rows:
        if r.doc_id is not None:
            assert r.kept == (ODD_TEXTS[r.doc_id] or "")
    assert sum(r.n_repeated for r in rows if r.doc_id is None) == 9_000
    assert long and passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_changed_words_within_a_passage():
    draw = random.Random(2)
    own = _words(draw, 300)
    other = own[:100] + ["x"] + own[101:150] + _words(draw, 3) + own[150:]
    hashes = [shingle_hashes(normal_words(" ".join(w).encode())) for w in (own, other)]
    (start, end, similarity),  = passages.common_passages(*hashes)
    assert (start, end) == (0, 296) and similarity > 0.9

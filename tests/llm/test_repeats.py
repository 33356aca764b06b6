import random

import numpy as np
import pytest

from causeway.llm import packs, repeats
from causeway.llm.suffixes import common_prefixes, suffix_order
from rows import ODD_TEXTS, documents, with_odd_columns


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefghij"])
def test_suffix_order_and_common_prefixes(letters):
    draw = random.Random(8)
    text = "".join(draw.choice(letters) for _ in range(700)).encode() + b"\0"
    if letters != "a":
        text = text[:200] + text[:150] + text[200:]
    order = suffix_order(np.frombuffer(text, np.uint8), 50)
    assert sorted(order.tolist()) == list(range(len(text)))
    wanted = np.arange(len(text)) % 70 < 20
    some = suffix_order(np.frombuffer(text, np.uint8), 50, wanted).tolist()
    assert sorted(some) == np.flatnonzero(wanted).tolist()
    assert [text[i : i + 50] for i in some] == [text[i : i + 50] for i in order if wanted[i]]
    starts = [text[i : i + 50] for i in order]
    assert starts == sorted(starts)
    common = lambda a, b: next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
    assert common_prefixes(np.frombuffer(text, np.uint8), order, 50).tolist()[1:] == [common(a, b) for a, b in zip(starts, starts[1:])]


def brute_force(rows):
    """Removed bytes of each document by looking up every string of 50 bytes."""
    first = {}
    late = lambda i: 2**63 if i is None else i
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(first.get(s, 2**64), late(doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < late(doc_id):
                gone[i : i + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def _check(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = [(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == brute_force(rows)


@pytest.mark.parametrize("pack", [2**21, 3_000])
def test_matches_brute_force(spark, monkeypatch, pack):
    monkeypatch.setattr(packs, "PACK_BYTES", pack)
    monkeypatch.setattr(packs, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 2_000)
    draw = random.Random(pack)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 8)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(250):
        parts = [" ".join(word() for _ in range(draw.randint(0, 40)))]
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            passage = draw.choice(passages)
            cut = draw.randrange(len(passage))
            parts += [draw.choice([passage, passage[cut:], passage[:cut]]), word()]
        texts.append("".join(parts))
    texts += texts[:20] + ["ab" * 400, "xx" + "ab" * 300, "a" * 500, "a" * 49, "a" * 50]
    _check(spark, documents(spark, texts).repartition(5))


def test_odd_rows(spark):
    zeros = ["\0" * 30, "\0" * 80, "b" * 30 + "\0" * 60, "b" * 30 + "\0" * 20]
    docs = with_odd_columns(documents(spark, [*ODD_TEXTS, *zeros]), "pack", "spans", "group")
    again = docs.selectExpr("doc_id + 5 doc_id", "* except (doc_id)")
    nameless = docs.selectExpr("cast(null as long) doc_id", "* except (doc_id)")
    _check(spark, docs.union(docs).union(again).union(nameless))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0

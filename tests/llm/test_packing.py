import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from causeway.llm import packing
from rows import ODD_TEXTS, documents, with_odd_columns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_library_s_ids_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, "End. of, A.B., it's, I'S. x.. <|ENDOFTEXT|>. é. É, a. ,b", *(f"text number {i} " * (i % 90) for i in range(300))]
    docs = with_odd_columns(documents(spark, texts), "piece", "length", "_group")
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    library, by_doc, by_sequence = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc) == len(texts)
    for doc_id, own in by_doc.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        for r in own:
            part = ids[r.start : r.start + 4096]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes())), repr(texts[doc_id])[:40]
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 4096 + 2
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
    assert packing.pack_documents(docs.unionByName(docs), VOCABULARY).count() == 2 * len(rows)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    lengths = np.random.default_rng(3).integers(1, 900, 3_000)
    capacity = (1_000.0, 5.0, 500_000.0)
    sequence, offset = packing.best_fit(lengths, capacity, (1.0, 0.2, 0.2), score)
    tokens = np.bincount(sequence, lengths)
    assert tokens.max() <= 1_000 and np.bincount(sequence).max() <= 5
    alone = np.bincount(sequence) == 1
    assert (np.bincount(sequence, lengths.astype(float) ** 2)[~alone] <= 500_000).all()
    assert (offset < 1_000).all() and (offset >= 0).all()

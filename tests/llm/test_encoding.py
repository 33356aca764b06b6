import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from causeway.llm import encoding, jobs
from rows import ODD_TEXTS, documents, with_odd_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up words: few letters give many competing merges; the last set mixes scripts, signs and joining marks.
ALPHABETS = ["ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "ABC'sd1.,!?-/<>|w ", "aé\u0301\u0307I KÅσΣ日本"]


def _made_up(draw, n):
    return ["".join(draw.choice(letters) for _ in range(draw.randint(1, 14))) for letters in ALPHABETS for _ in range(n)]


def test_ids_and_decoded_text_are_those_of_the_library(spark):
    texts = [*ODD_TEXTS, *_made_up(random.Random(3), 300), "ab" * 3_000, "日本語" * 20_000]
    library = Tokenizer.from_file(PATH)
    rows = encoding.encode_texts(with_odd_columns(documents(spark, texts), "ids", "decoded"), PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_proposals_pass_exactly_when_the_merges_give_them():
    table = encoding.word_encoder(PATH).table
    words = sorted({"".join(random.Random(i).choices("aeinrsth", k=2 + i % 9)) for i in range(3_000)})
    passed = 0
    for word in words:
        proposed, exact = table.propose(word), table.merge_long(word)
        pairs = np.array([proposed[:-1], proposed[1:]], np.int64)
        assert bool(table.compatible(*pairs).all()) == (proposed == exact)
        assert table.merge([word]) == [exact]
        passed += proposed == exact
    assert 0 < passed < len(words)


def test_cached_words_are_bounded(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 3_000)
    encoder = encoding.WordEncoder(PATH)
    first = list(encoder([b"one two three", b"x" * 500]))
    for i in range(50):
        list(encoder([f"word{i} other{i}".encode()]))
    assert len(encoder.ids) < 20 and not any(len(w) > encoding.LONGEST_KEPT for w in encoder.ids)
    assert list(encoder([b"one two three", b"x" * 500])) == first


def test_job_gives_digests(spark, tmp_path):
    documents(spark, ["Hello, World", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.encoded_documents(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(PATH)
    ids = library.encode("Hello, World", add_special_tokens=False).ids
    decoded = library.decode(ids, skip_special_tokens=False).encode()
    assert tuple(rows[0]) == (0, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
    assert tuple(rows[1]) == (1, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    documents(spark, []).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert jobs.encoded_documents(spark, str(tmp_path / "none")).count() == 0

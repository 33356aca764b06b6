import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from causeway.llm.token_counts import TokenCounter, WordCounts, count_tokens
from rows import ODD_TEXTS, documents, with_odd_columns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_odd_texts_count_as_in_the_library(spark, library):
    docs = with_odd_columns(documents(spark, ODD_TEXTS), "n_bytes", "n_tokens")
    got = {r.doc_id: r for r in count_tokens(docs, VOCABULARY).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 512), repr(text)[:40]
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
    assert count_tokens(docs.unionByName(docs), VOCABULARY).count() == 2 * len(ODD_TEXTS)


def test_any_text_counts_as_in_the_library(library):
    counter = TokenCounter(VOCABULARY)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=60))
    def check(text):
        assert counter(text) == len(library.encode(text, add_special_tokens=False).ids)

    check()


def test_cache_stays_within_its_limit():
    counts = WordCounts([["a", "b"], ["ab", "c"]], limit=3)
    assert [counts[w] for w in ("abc", "ab", "cab", "abab", "abcabc", "")] == [1, 1, 2, 2, 2, 0]
    assert len(counts) <= 3

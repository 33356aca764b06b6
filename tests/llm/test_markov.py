import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from causeway.llm import markov
from rows import ODD_TEXTS, documents, with_odd_columns


def _model(draw, states=3, symbols=4):
    some = lambda *shape: draw.random(shape) + 0.05
    start, move, emit = some(states), some(states, states), some(symbols, states)
    return markov.Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _paths(model, sequence):
    """Probability of each path of states."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.emit[sequence[0], path[0]]
        for t in range(1, len(sequence)):
            p *= model.move[path[t - 1], path[t]] * model.emit[sequence[t], path[t]]
        yield path, p


def test_likelihoods_and_counts_match_all_paths():
    model = _model(np.random.default_rng(5))
    sequences = [np.array(s, np.uint16) for s in ([1, 0, 3, 2, 1], [2], [0, 0, 3], [3, 1, 2, 2, 0])]
    starts, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for sequence, got in zip(sequences, markov.log_likelihoods(model, sequences)):
        paths = list(_paths(model, sequence))
        total = sum(p for _, p in paths)
        assert math.isclose(got, math.log10(total), rel_tol=1e-9)
        for path, p in paths:
            starts[path[0]] += p / total
            for t, state in enumerate(path):
                emits[sequence[t], state] += p / total
                if t:
                    moves[path[t - 1], state] += p / total
    for got, want in zip(markov.expected_counts(model, sequences), (starts, moves, emits)):
        np.testing.assert_allclose(got, want, rtol=1e-4, atol=1e-5)


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(markov, "SYMBOL_SHARE", 1 / 40)
    monkeypatch.setattr(markov, "SHARED_SHARE", 1 / 150)


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), None]


def _two_languages(n):
    """Texts made up for the test, each in words of one of two kinds."""
    draw = random.Random(3)
    kinds = [[f"{a}{b}" for b in range(60)] for a in "xy"]
    return [" ".join(draw.choices(draw.choice(kinds), k=draw.randint(5, 60))) for _ in range(n)]


def test_counts_match_brute_force_and_the_model_beats_them(spark, small_shares):
    texts = [*_two_languages(300), *ODD_TEXTS]
    docs = with_odd_columns(documents(spark, texts), "row", "n", "word").withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows = {r.doc_id: r for r in markov.score_texts(docs).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    unseen = [r for r in rows.values() if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_probabilities_of_all_words_sum_to_one(spark, small_shares):
    texts = ["a b c a", "b c d e", "a a a b"]
    words = "a b c d e".split()
    asked = documents(spark, [f"{w}" for w in words], first=10).withColumn("held_out", F.lit(True))
    scores = markov.score_texts(documents(spark, texts).withColumn("held_out", F.lit(False)).union(asked)).where("held_out").collect()
    assert 0.0 < sum(10**r.score for r in scores) < 1.0


def test_empty_tables_and_nothing_to_learn(spark):
    docs = documents(spark, ODD_TEXTS[:8]).withColumn("held_out", F.lit(True))
    rows = markov.score_texts(docs).collect()
    assert len(rows) == 8 and all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 and math.isfinite(r.score) for r in rows)
    assert markov.score_texts(docs.limit(0)).count() == 0

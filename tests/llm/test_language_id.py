import random

import numpy as np

from causeway.llm import language_id
from causeway.llm.language_id import PAD, ByteNetwork
from rows import ODD_TEXTS, documents, with_odd_columns

# Syllables made up for the test; each "language" draws its words from its own.
SYLLABLES = {"aa": "ka lo mi ru te".split(), "bb": "sch ein ung lich ver".split(), "cc": "ção nho lhe ã que".split()}


def _texts(language, n, seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
    return [" ".join(word() for _ in range(draw.randint(3, 120))) for _ in range(n)]


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(1)
    network = ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    codes = draw.integers(0, 4, (6, 5))
    codes[4:, 2] = PAD
    labels = np.array([0, 1, 1, 0, 1])
    _, grads = network.gradients(codes, labels)
    for name in ("f_gates", "f_new", "b_gates_h", "f_new_h", "b_out", "out_b"):
        at = (2, 1) if name.endswith(("gates", "new")) else tuple(0 for _ in network.weights[name].shape)
        step, losses = 1e-3, []
        for sign in (1, -2):
            network.weights[name][at] += sign * step
            losses.append(network.gradients(codes, labels)[0])
        network.weights[name][at] += step
        assert abs((losses[0] - losses[1]) / (2 * step) - grads[name][at]) < 2e-4, name


def test_held_out_texts_are_recognised(spark):
    labelled = [documents(spark, _texts(x, 150, 1), x, 1_000 * i) for i, x in enumerate(SYLLABLES)]
    network = language_id.train(labelled[0].union(labelled[1]).union(labelled[2]))
    assert network.languages == ["aa", "bb", "cc"]
    for language in SYLLABLES:
        rows = language_id.predict(documents(spark, _texts(language, 60, 2)), network).collect()
        assert sum(r.lang_pred == language for r in rows) >= 58
        assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = with_odd_columns(documents(spark, ODD_TEXTS), "lang_pred", "score", "order", "place")
    network = language_id.train(documents(spark, _texts("aa", 20, 3) + [None, "", "12"], "aa"))
    rows = {r.doc_id: r for r in language_id.predict(docs, network).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert rows[i].lang_pred == ("aa" if any(c.isalpha() for c in text or "") else "und")
        assert rows[i].text == text
    assert language_id.train(documents(spark, ["no language"])) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), network).count() == 0

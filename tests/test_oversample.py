"""SMOTE on built rows: neighbour slots against a brute-force search, and the balanced output."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from causeway.operators.oversample import _scales, collapse, neighbour_slots, smote

FEATURES = ["age", "grp", "code"]


def _rows():
    rows = []
    rid = 0

    def add(y, age, grp, code, copies=1):
        nonlocal rid
        for _ in range(copies):
            rid += 1
            rows.append((rid, float(y), float(age), float(grp), float(code)))

    add(1, 30, 0, 1, copies=40)  # majority mass
    add(1, 50, 1, 2, copies=25)
    add(0, 30, 0, 1, copies=12)  # a dense minority cell: all neighbours are copies
    add(0, 31, 0, 1, copies=2)
    add(0, 29, 0, 1)  # ties: 29 and 31 are equally far from 30
    add(0, 33, 0, 2)
    add(0, 60, 1, 0)  # isolated in age and in its code block
    add(0, 45, 1, 2, copies=3)
    add(0, 44, 0, 0)
    add(0, 90, 0, 1)  # far from everything
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "rec_id long, y double, age double, grp double, code double")


def _brute_nearest(minor: np.ndarray, inv: np.ndarray, k: int):
    """Per distinct vector: squared distances of its k nearest other minority rows."""
    scaled = minor * inv
    out = {}
    for i, x in enumerate(minor):
        key = tuple(x)
        if key in out:
            continue
        d2 = ((scaled - scaled[i]) ** 2).sum(axis=1)
        d2 = np.delete(d2, i)
        out[key] = np.sort(d2)[:k]
    return out


def test_neighbour_slots_match_brute_force(spark, frame):
    base = frame
    inv, extent = _scales(base, FEATURES, "age")
    minor_df = base.where(F.col("y") == 0)
    cells = collapse(minor_df, FEATURES, "age", inv)
    k = 5
    slots = neighbour_slots(cells, FEATURES, "age", inv, extent, k).collect()
    minor = np.array([[r[f] for f in FEATURES] for r in minor_df.collect()])
    inv_vec = np.array([inv[f] for f in FEATURES])
    want = _brute_nearest(minor, inv_vec, k)
    counts = {tuple(r["_v"]): r["_n"] for r in cells.collect()}
    got = {}
    for r in slots:
        got.setdefault(tuple(r["_q"]), []).append((r["_j"], tuple(r["_c"])))
    sparse = {v for v, n in counts.items() if n <= k}
    assert set(got) == sparse
    for q, entries in got.items():
        entries.sort()
        assert [j for j, _ in entries] == list(range(k))
        d2 = np.sort([(((np.array(q) - np.array(c)) * inv_vec) ** 2).sum() for _, c in entries])
        np.testing.assert_allclose(d2, want[q], rtol=1e-9, atol=1e-12)
        assert sum(1 for _, c in entries if c == q) == counts[q] - 1


def test_smote_balances_and_interpolates(spark, frame):
    out = smote(frame, FEATURES, "y", ["rec_id"], "age", k=5, seed=7)
    rows = out.collect()
    by_class = {}
    for r in rows:
        by_class[r["y"]] = by_class.get(r["y"], 0) + 1
    assert by_class[0.0] == by_class[1.0] == 65
    original = {r[0]: np.array(r[2:]) for r in _rows()}
    minor = np.array([v for r in _rows() if r[1] == 0.0 for v in [r[2:]]])
    inv, _ = _scales(frame, FEATURES, "age")
    inv_vec = np.array([inv[f] for f in FEATURES])
    kth = {q: d[-1] for q, d in _brute_nearest(minor, inv_vec, 5).items()}
    synthetic = [r for r in rows if r["synthetic"] > 0]
    assert len(synthetic) == 65 - len(minor)
    per_source = {}
    for r in synthetic:
        per_source[r["rec_id"]] = per_source.get(r["rec_id"], 0) + 1
        assert r["y"] == 0.0
        x = original[r["rec_id"]]
        p = np.array([r[f] for f in FEATURES])
        if np.allclose(p, x):
            continue
        # p = x + u (c - x) for a minority row c among the five nearest of x.
        ok = False
        for c in minor:
            diff = c - x
            if not diff.any():
                continue
            u = float(np.dot(p - x, diff) / np.dot(diff, diff))
            close = ((diff * inv_vec) ** 2).sum() <= kth[tuple(x)] + 1e-12
            if close and -1e-12 <= u <= 1 + 1e-12 and np.allclose(x + u * diff, p):
                ok = True
                break
        assert ok, (r, x)
    # Every minority row gets the same number of synthetic rows, give or take one.
    made = [per_source.get(r[0], 0) for r in _rows() if r[1] == 0.0]
    assert max(made) - min(made) <= 1

import numpy as np
import pytest

from causeway.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine=0.95):
    """Links and components over all pairs of rows."""
    points = []
    for _, v in rows:
        ok = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        points.append(np.array(v, np.float32).astype(float) if ok else None)
    n, links, root = len(rows), np.zeros(len(rows), int), list(range(len(rows)))
    for i in range(n):
        for j in range(i):
            x, y = points[i], points[j]
            if x is not None and y is not None and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min((rows[k][0] for k in range(n) if root[k] == r)) for r in set(root)}
    return sorted((rows[i][0], links[i], smallest[root[i]], rows[i][0] == smallest[root[i]]) for i in range(n))


def _clustered(seed, n, dim=12):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(max(2, n // 12), dim))
    spread = draw.choice([0.0, 0.03, 0.1, 0.2, 0.4], n)[:, None]
    return (centres[draw.integers(0, len(centres), n)] + spread * draw.normal(size=(n, dim))).astype(np.float32)


@pytest.mark.parametrize("cell", [4096, 60])
def test_links_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL_VECTORS", cell)
    points = _clustered(cell, 500)
    rows = [(int(i), p.tolist()) for i, p in zip(np.random.default_rng(1).permutation(500), points)]
    rows += [(600 + i, rows[7][1]) for i in range(40)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [1.0, 2.0, 0.0], [1e-30, 2e-30], [-1.0, -2.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(6, [1.0, 2.0]), (6, [5.0, -1.0])]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA).selectExpr("*", "'x' node", "'x' v", "'x' component")
    got = sorted(tuple(r) for r in vectors.near_duplicate_vectors(df).collect())
    assert got == brute_force(rows)
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_trees_cover_their_points():
    points = vectors._unit(_clustered(3, 700))
    order, levels = vectors.nest(points)
    tree = vectors.CoverTree(points[order], levels)
    assert (np.sort(order) == np.arange(700)).all()
    for radius, lows, highs, own in zip(vectors.RADII, tree.lows, tree.highs, tree.radii):
        assert (own <= radius + 1e-9).all() and highs[-1] == 700 and (lows[1:] == highs[:-1]).all()

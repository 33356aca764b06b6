"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are scaled to length 1, so that a cosine threshold is a distance threshold. They are dealt into cells around
far-apart pivots, the top level; in each cell a cover tree nests centres whose radii halve from level to level.
Two trees are walked together: a pair of nodes too far apart for any of its points to match is dropped, a pair so close
that all of them match is counted as a whole, and only what remains is opened. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.graph import components
from causeway.llm.steps import groups_for, written

CELL_VECTORS = 4096
PIVOT_SAMPLE = 2048
RADII = (0.5, 0.25, 0.125)
_PAIRS = 200_000  # compared at once
_SLACK = 1e-9  # bounds allow for rounding; the last comparison is by cosine


def nest(points: np.ndarray, radii: tuple[float, ...] = RADII) -> tuple[np.ndarray, np.ndarray]:
    """Order of unit vectors in which every node is a slice, and by level the number of each vector's node."""
    order, starts = np.arange(len(points)), np.array([0])
    levels = []
    for radius in radii:
        parts: list[np.ndarray] = []
        for lo, hi in zip(starts, [*starts[1:], len(order)]):
            members = order[lo:hi]
            own = points[members]
            while len(members) > 1:
                near = own @ own[0] >= 1 - radius * radius / 2
                near[0] = True  # the first point is the centre
                parts.append(members[near])
                members, own = members[~near], own[~near]
            if len(members):
                parts.append(members)
        sizes = [len(p) for p in parts]
        order = np.concatenate(parts)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        levels.append(np.repeat(np.arange(len(parts)), sizes))
    return order, np.array(levels)


class CoverTree:
    """Unit vectors in tree order, and by level the nodes as slices of that order with centre and covering radius."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.points = np.ascontiguousarray(points)
        self.lows = [*(np.flatnonzero(np.diff(level, prepend=-1)) for level in levels), np.arange(len(points))]
        self.highs = [np.append(lows[1:], len(points)) for lows in self.lows]
        self.radii = []
        for lows, highs in zip(self.lows, self.highs):
            centre = np.repeat(lows, highs - lows)
            self.radii.append(np.maximum.reduceat(np.linalg.norm(self.points - self.points[centre], axis=1), lows))
        #: By level: the first child of each node, and the number of its children.
        self.first = [np.searchsorted(below, lows) for lows, below in zip(self.lows, self.lows[1:])]
        self.children = [np.diff(np.append(f, len(below))) for f, below in zip(self.first, self.lows[1:])]


def _expand(first_a, count_a, first_b, count_b):
    """All pairs of a child of a and a child of b, for each pair (a, b)."""
    sizes = count_a * count_b
    pair = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first_a[pair] + within // count_b[pair], first_b[pair] + within % count_b[pair]


def matches(a: CoverTree, b: CoverTree, cosine: float, weight_a: np.ndarray, weight_b: np.ndarray):
    """Total weight of the matches of each point of a and of b, and links that connect what matches.

    Weights, counts and links are in tree order. Links (point of a, point of b) connect all matching points,
    but there are fewer of them than matches where whole nodes match.
    """
    reach = np.sqrt(2 - 2 * cosine)
    count_a, count_b = np.zeros(len(a.points)), np.zeros(len(b.points))
    links: list[tuple[np.ndarray, np.ndarray]] = []
    sum_a, sum_b = np.append(0, np.cumsum(weight_a)), np.append(0, np.cumsum(weight_b))
    last = len(a.lows) - 1
    todo = []
    tops_a, tops_b = (tree.points[tree.lows[0]].astype(np.float32) for tree in (a, b))
    # The first level: all pairs of its nodes, by matrix products in single precision and a bound with room for that.
    least = 1 - (a.radii[0] + b.radii[0].max() + reach) ** 2 / 2 - 1e-5
    for at in range(0, len(tops_a), 512):
        i, j = np.nonzero(tops_a[at : at + 512] @ tops_b.T >= least[at : at + 512, None].astype(np.float32))
        todo.append((0, i + at, j))
    while todo:
        level, i, j = todo.pop()
        if not len(i):
            continue
        if len(i) > _PAIRS:
            todo += [(level, i[k : k + _PAIRS], j[k : k + _PAIRS]) for k in range(0, len(i), _PAIRS)]
            continue
        x, y = a.lows[level][i], b.lows[level][j]
        dots = np.einsum("ij,ij->i", a.points[x], b.points[y])
        if level == last:
            same = dots >= cosine
            x, y = x[same], y[same]
            np.add.at(count_a, x, weight_b[y])
            np.add.at(count_b, y, weight_a[x])
            links.append((x, y))
            continue
        apart, spread = np.sqrt(np.maximum(0, 2 - 2 * dots)), a.radii[level][i] + b.radii[level][j]
        whole = apart + spread + 1e-7 <= reach
        for p, q in zip(i[whole], j[whole]):
            (la, ha), (lb, hb) = (a.lows[level][p], a.highs[level][p]), (b.lows[level][q], b.highs[level][q])
            count_a[la:ha] += sum_b[hb] - sum_b[lb]
            count_b[lb:hb] += sum_a[ha] - sum_a[la]
            links += [(np.arange(la, ha), np.full(ha - la, lb)), (np.full(hb - lb, la), np.arange(lb, hb))]
        open_ = ~whole & (apart <= spread + reach + 1e-7)
        i, j = i[open_], j[open_]
        sizes = np.cumsum(a.children[level][i] * b.children[level][j])
        for part in np.split(np.arange(len(i)), np.searchsorted(sizes, np.arange(_PAIRS, sizes[-1] if len(sizes) else 0, _PAIRS))):
            p, q = i[part], j[part]
            todo.append((level + 1, *_expand(a.first[level][p], a.children[level][p], b.first[level][q], b.children[level][q])))
    x, y = (np.concatenate([link[k] for link in links]) if links else np.empty(0, np.int64) for k in (0, 1))
    return count_a, count_b, x, y


def _spanning(x: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per point that connects what the links (x, y) connect."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all():
            break
    tied = np.flatnonzero(root != np.arange(size))
    return tied, root[tied]


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Far-apart points: each the farthest from those before it."""
    chosen, nearest = [0], np.full(len(sample), -2.0)
    for _ in range(min(count, len(sample)) - 1):
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
        chosen.append(int(np.argmin(nearest)))
    return sample[chosen]


def _unit(column) -> np.ndarray:
    points = np.array([np.asarray(v, float) for v in column])
    points /= np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and groups of vectors by cosine: vec_id, n_links, component_id, kept.

    n_links counts the other rows whose cosine is at least ``cosine``, copies included. component_id is the smallest vec_id
    reachable by links, and that row is kept. Vectors that are null, empty, zero or hold null or non-finite
    components, and vectors of different lengths, link with nothing. Each row gives one row, repeated ids too.

    Equal vectors stand behind one of them. Pairs of cells that cannot hold a match are never brought together;
    where vectors have no structure at all, every pair of cells is compared once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))
    distinct = usable.groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = written(distinct.withColumns({"node": F.monotonically_increasing_id(), "dim": F.size("v")}), "vectors")

    cells = _cells(distinct, cosine)
    found = written(cells.groupBy("dim", "low", "high").applyInPandas(_compare(cosine), "a long, b long, n long"), "matches")
    groups = components(found.where("b is not null"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = distinct.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    result = named.join(smallest, "group").join(counts, "node", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(result, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _cells(distinct: DataFrame, cosine: float) -> DataFrame:
    """Each vector once per pair of cells (low, high) that may hold a match: dim, low, high, cell, node, copies, v, and
    the vector's place in the cover tree of its cell.

    A cell is what lies nearest to one pivot, cut into parts where that is too much for one task.
    """
    spark = distinct.sparkSession
    sizes = {r.dim: r.n for r in distinct.groupBy("dim").agg(F.count("*").alias("n")).collect()}
    pivots: dict[int, np.ndarray] = {}
    for dim, n in sizes.items():
        sample = distinct.where(F.col("dim") == dim).orderBy(F.xxhash64("v")).limit(PIVOT_SAMPLE).select("v")
        pivots[dim] = _pivots(_unit(r.v for r in sample.collect()), groups_for(n, CELL_VECTORS))

    def nearest(batches):
        for batch in batches:
            cell, far = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for dim in batch["dim"].unique():
                own = (batch["dim"] == dim).to_numpy()
                dots = _unit(batch["v"][own]) @ pivots[dim].T
                cell[own] = dots.argmax(axis=1)
                far[own] = np.sqrt(np.maximum(0, 2 - 2 * dots.max(axis=1)))
            yield batch[["dim", "node", "copies", "v"]].assign(pivot=cell, far=far)

    placed = written(distinct.select("dim", "node", "copies", "v").mapInPandas(nearest, "dim int, node long, copies long, v array<double>, pivot int, far double"), "cells")
    around = placed.groupBy("dim", "pivot").agg(F.count("*").alias("n"), F.max("far").alias("radius")).orderBy("dim", "pivot").collect()
    parts = [(r.dim, r.pivot, part, r.radius) for r in around for part in range(groups_for(r.n, 2 * CELL_VECTORS))]
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    pairs = []
    for i, (dim, p, part, radius) in enumerate(parts):
        for j, (other_dim, q, _, other_radius) in enumerate(parts):
            if dim == other_dim and np.linalg.norm(pivots[dim][p] - pivots[dim][q]) <= radius + other_radius + reach:
                pairs.append((dim, p, part, i, min(i, j), max(i, j)))
    meeting = spark.createDataFrame(pairs, "dim int, pivot int, part int, cell int, low int, high int")
    cuts = spark.createDataFrame([(r.dim, r.pivot, groups_for(r.n, 2 * CELL_VECTORS)) for r in around], "dim int, pivot int, parts int")
    dealt = placed.join(cuts, ["dim", "pivot"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        order, levels = nest(_unit(rows["v"]))
        return rows[["dim", "pivot", "part", "node", "copies", "v"]].iloc[order].assign(place=np.arange(len(rows)), levels=list(levels.T))

    schema = "dim int, pivot int, part int, node long, copies long, v array<double>, place int, levels array<int>"
    trees = written(dealt.groupBy("dim", "pivot", "part").applyInPandas(plant, schema), "trees")
    return trees.join(meeting, ["dim", "pivot", "part"]).select("dim", "low", "high", "cell", "place", "levels", "node", "copies", "v")


def _compare(cosine: float):
    """Matches between two cells or within one: (a, b) for links, (a, null, n) for counts."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for cell in sorted({rows["low"].iloc[0], rows["high"].iloc[0]}):
            own = rows[rows["cell"] == cell].sort_values("place")
            tree = CoverTree(_unit(own["v"]), np.stack(own["levels"]).T) if len(own) else None
            sides.append((tree, own["node"].to_numpy(), own["copies"].to_numpy(float)))
        if any(tree is None for tree, _, _ in sides):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        (a, node_a, copies_a), (b, node_b, copies_b) = sides[0], sides[-1]
        count_a, count_b, x, y = matches(a, b, cosine, copies_a, copies_b)
        nodes, counts = node_a, count_a
        if a is b:
            counts = counts - copies_a * (np.einsum("ij,ij->i", a.points, a.points) >= cosine)  # itself
        else:
            nodes, counts, y = np.concatenate([nodes, node_b]), np.concatenate([count_a, count_b]), y + len(a.points)
        x, y = _spanning(x, y, len(nodes))
        some = counts > 0.5
        return pd.concat(
            [
                pd.DataFrame({"a": nodes[x], "b": pd.array(nodes[y], "Int64"), "n": 0}),
                pd.DataFrame({"a": nodes[some], "b": pd.array([None] * int(some.sum()), "Int64"), "n": counts[some].round().astype(np.int64)}),
            ]
        )

    return compare

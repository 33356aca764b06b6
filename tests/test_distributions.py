"""Histograms, densities and box statistics against numpy."""

import numpy as np
import pytest

from causeway.operators.describe import box_stats, histogram, kernel_density

GROUPS = {"a": [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 30.0], "b": [7.0, 7.0, 7.0]}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(g, v) for g, own in GROUPS.items() for v in [*own, None]]
    return spark.createDataFrame(rows, "g string, v double")


def test_histogram(values):
    rows = histogram(values, "v", 5, by=["g"]).orderBy("g", "bin").collect()
    counts, edges = np.histogram(GROUPS["a"], 5)
    density, _ = np.histogram(GROUPS["a"], 5, density=True)
    assert [r.n for r in rows[:5]] == counts.tolist() and [r.density for r in rows[:5]] == pytest.approx(density)
    assert [r.bin_low for r in rows[:5]] + [rows[4].bin_high] == pytest.approx(edges)
    assert [(r.n, r.density) for r in rows[5:]] == [(3, None)] + [(0, None)] * 4


def test_kernel_density(values):
    rows = kernel_density(values, "v", by=["g"], points=9).orderBy("g", "k").collect()
    own = np.array(GROUPS["a"])
    width = own.std(ddof=1) * len(own) ** -0.2
    at = np.linspace(1, 30, 9)
    want = np.exp(-0.5 * ((at[:, None] - own) / width) ** 2).sum(axis=1) / (len(own) * width * np.sqrt(2 * np.pi))
    assert [r.x for r in rows[:9]] == pytest.approx(at) and [r.density for r in rows[:9]] == pytest.approx(want)
    assert {r.density for r in rows[9:]} == {None}


def test_box_stats(values):
    got = {r.g: r for r in box_stats(values, "v", ["g"]).collect()}
    assert tuple(got["a"])[2:5] == pytest.approx(np.quantile(GROUPS["a"], [0.25, 0.5, 0.75]))
    assert (got["a"].lower_whisker, got["a"].upper_whisker, got["a"].n_outliers) == (1, 5, 1)
    assert tuple(got["b"])[1:] == (3, 7, 7, 7, 7, 7, 0)

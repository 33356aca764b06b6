import numpy as np
import pytest

from causeway.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def _table(spark, vectors, repeats=()):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], None, "odd") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [rows[i] for i in repeats], SCHEMA)


def _integers(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000


def test_same_as_a_plain_eigensolver(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 6)) * [4, 3, 2, 1, 0.5, 0.1]
    odd = [None, [], [1.0, None, 0, 0, 0, 0], [np.nan, 0, 0, 0, 0, 0], [np.inf, 0, 0, 0, 0, 0], [2.0**31, 0, 0, 0, 0, 0], [1.0, 2.0]]
    got = whitening.whiten(_table(spark, [*vectors, *odd], repeats=[7]), components=4).toPandas()
    x = _integers([*vectors, vectors[7]])
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * 301 and set(got["n"]) == {301} and got["identity_error"].max() < 1e-12
    for k, part in got.groupby("component"):
        want = (centred @ axes[:, k - 1] / np.sqrt(values[k - 1]))[part["vec_id"]]
        assert np.abs(part["whitened"] * np.sign(part["whitened"] @ want) - want).max() < 1e-9
        assert np.allclose(part["explained"], values[k - 1] / values.sum(), rtol=1e-12)
    sums = [int(s) for s in x.sum(axis=0)]
    for row in got.drop_duplicates("vec_id").itertuples():
        assert int(row.deviation) == sum((301 * int(a) - s) ** 2 for a, s in zip(x[row.vec_id], sums))


def test_equal_variances_give_orthogonal_components(spark):
    corners = [[a, b, c] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    got = whitening.whiten(_table(spark, corners)).toPandas()
    assert set(got["component"]) == {1, 2, 3} and got["identity_error"].max() < 1e-12
    assert np.allclose(got["explained"], 1 / 3)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[3.0, 4.0]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whitening.whiten(_table(spark, vectors)).count() == 0


def test_large_entries_stay_exact(spark):
    vectors = [[2.0**29, -(2.0**29), 1], [-(2.0**29), 2.0**28, 5], [3, 2.0**25, 2]]
    got = whitening.whiten(_table(spark, vectors)).toPandas()
    x = [[int(v) for v in row] for row in _integers(vectors)]
    sums = [sum(column) for column in zip(*x)]
    assert set(got["component"]) == {1, 2} and got["identity_error"].max() < 1e-9
    for row in got.itertuples():
        assert int(row.deviation) == sum((3 * a - s) ** 2 for a, s in zip(x[row.vec_id], sums))


def test_polynomial_and_its_roots(spark):
    roots = [900, 900, 41, 7, 7, 0]
    turn = np.eye(6, dtype=int)[[3, 0, 5, 1, 4, 2]]
    matrix = (turn @ np.diag(roots) @ turn.T).astype(object)
    polynomial = whitening.characteristic_polynomial(spark.range(1), matrix)
    assert polynomial == [round(c) for c in np.poly(roots)[::-1]]
    assert [float(r) for r in whitening.largest_roots(polynomial, 8)] == pytest.approx(roots[:5], rel=1e-15)


def test_primes():
    assert whitening.primes_below(100, 5) == [97, 89, 83, 79, 73]
    assert whitening.primes_below(2**31, 2) == [2**31 - 1, 2**31 - 19]


def test_job_returns_a_long_deviation(spark, tmp_path):
    _table(spark, np.random.default_rng(2).normal(size=(20, 9))).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = jobs.whitened_embeddings(spark, str(tmp_path))
    assert dict(rows.dtypes)["deviation"] == "bigint" and dict(rows.dtypes)["component"] == "int"
    assert rows.count() == 160 and rows.where("deviation is null or whitened is null").count() == 0

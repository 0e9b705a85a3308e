import numpy as np
import pytest

from arledger.llm import vector_duplicates, whitening

NAN, INF = float("nan"), float("inf")
#: Vectors that have no direction or no values.
ODD = [None, [], [0.0, 0.0, 0.0, 0.0], [1.0, None, 0.0, 0.0], [NAN, 1.0, 0.0, 0.0], [INF, 1.0, 0.0, 0.0]]


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, component string")


@pytest.mark.parametrize("size", [1, 3, 40, 150])
def test_eigenpairs_equal_those_of_the_whole_matrix(size):
    rows = np.random.default_rng(size).normal(size=(size + 9, size)) * np.linspace(1, 50, size)
    matrix = np.cov(rows.T, bias=True).reshape(size, size)
    values, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, size, 12)
    want = np.linalg.eigvalsh(matrix)[::-1][:12]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * want[0])
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    given = np.random.default_rng(3).normal(size=(700, 6)) @ np.diag([9, 5, 3, 1, 1, 0])
    odd = [*ODD, [1.0] * 3, [1e300] * 6]
    found = whitening.whitened(table(spark, [*given, *odd]), 4).toPandas()
    assert sorted(found.vec_id) == sorted(list(range(700)) * 4)
    x = np.floor(64 * given).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert (found[found.component == 1].sort_values("vec_id").deviation == ((n * x - sums) ** 2).sum(1)).all()
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 5):
        rows = found[found.component == c].sort_values("vec_id")
        want = centred @ vectors[:, -c] / values[-c] ** 0.5
        assert min(np.abs(rows.whitened - want).max(), np.abs(rows.whitened + want).max()) < 1e-9
        assert np.allclose(rows.explained, values[-c] / values.sum(), rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-10


def test_vectors_that_do_not_vary_give_no_component(spark):
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 5)).isEmpty()
    assert whitening.whitened(table(spark, ODD)).isEmpty()
    assert whitening.whitened(table(spark, [])).isEmpty()
    line = whitening.whitened(table(spark, [[k, 2 * k] for k in range(9)])).collect()
    assert {r.component for r in line} == {1}


def test_large_deviations_are_exact_or_null():
    x = np.array([[1_000_000 + 2**40], [1_000_000]])
    assert whitening.deviations(x, 2, [int(x.sum())]) == [None, None]
    x = np.array([[1_000_000 + 2**30], [1_000_000]])
    assert whitening.deviations(x, 2, [int(x.sum())]) == [2**60, 2**60]


@pytest.mark.parametrize("place_rows", [2048, 3])
def test_links_equal_those_of_all_pairs(spark, place_rows):
    # made-up groups: tight ones, a chain, copies and scaled copies
    draw = np.random.default_rng(5)
    tight = [c + draw.normal(size=16) * 0.02 for c in draw.normal(size=(4, 16)) for _ in range(30)]
    turns = np.arange(40) * 0.2
    chain = [np.r_[np.zeros(14), np.cos(t), np.sin(t)] for t in turns]
    vectors = [*tight, *chain, *[tight[0]] * 20, tight[1] * 4, *draw.normal(size=(60, 16))]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(unit))
    for _ in component:
        component = np.array([component[row].min() for row in linked])
    found = vector_duplicates.near_duplicate_vectors(table(spark, [*vectors, *ODD]), place_rows=place_rows).toPandas().sort_values("vec_id")
    assert found.n_links.tolist() == [*(linked.sum(1) - 1), *[0] * len(ODD)]
    assert found.component.tolist() == [*component, *range(len(unit), len(found))]
    assert (found.kept == (found.vec_id == found.component)).all()


def test_vectors_of_other_lengths_and_empty_tables(spark):
    found = vector_duplicates.near_duplicate_vectors(table(spark, [[1, 0], [1, 0.1], [1, 0, 0], [-1, 0]])).collect()
    assert sorted((r.vec_id, r.n_links, r.component) for r in found) == [(0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 0, 3)]
    assert vector_duplicates.near_duplicate_vectors(table(spark, [])).isEmpty()

"""Whitened embeddings against numpy on all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from sessionlens.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, results string"


def plain(vectors, components):
    x = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    sums, rows = x.sum(axis=0), len(x)
    centred = x - sums / rows
    variance, axes = np.linalg.eigh(centred.T @ centred / rows)
    variance, axes = variance[::-1], axes[:, ::-1]
    deviations = [sum((rows * int(c) - int(s)) ** 2 for c, s in zip(one, sums)) for one in x]
    return centred @ axes[:, :components] / np.sqrt(variance[:components]), deviations, variance / variance.sum()


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening(spark, count_copies):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    # A third of all rows hold one vector.
    given = vectors + [vectors[7]] * 150
    odd = [None, [], [1.0] * 11, [float("nan")] + vectors[0][1:], [None] + vectors[0][1:], [float("inf")] * 12, [1e300] * 12]
    rows = [(n, vector, "x") for n, vector in enumerate(given + odd)] + [(None, vectors[0], "x"), (0, vectors[0], "x")]
    used = given + [vectors[0], vectors[0]] if count_copies else vectors
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 5, count_copies).toPandas()
    want, deviations, explained = plain(used, 5)
    assert len(found) == 5 * (len(given) + 2) and set(found["n"]) == {len(used)}
    assert found["identity_error"].max() < 1e-9
    for component, own in found[found["vec_id"] < len(vectors)].groupby("component"):
        own = own.drop_duplicates("vec_id").sort_values("vec_id")
        expected = want[: len(vectors), component - 1]
        sign = np.sign(expected[0] * own["whitened"].iloc[0])
        assert np.allclose(own["whitened"], sign * expected, atol=1e-8)
        assert own["explained"].iloc[0] == pytest.approx(explained[component - 1])
        assert list(map(int, own["deviation"])) == deviations[: len(vectors)]


def test_flat_and_missing_vectors(spark):
    line = [(n, [float(n), 2.0 * n, 5.0], "x") for n in range(9)]
    found = whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(found) == 27
    assert all((row["whitened"] is None) == (row["component"] > 1) == (row["explained"] == 0) for row in found)
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).collect()
    assert len(same) == 6 and all(row["whitened"] is None and row["deviation"] == 0 and row["n"] == 3 for row in same)
    assert whitening.whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0


def test_large_deviations_are_exact():
    model = whitening.Whitening(10**9, np.array([3, 10**17]), np.zeros((2, 0)), np.zeros(0))
    x = np.array([[7, 10], [100_000, 200_000_000]])
    assert model.deviations(x) == [(7 * 10**9 - 3) ** 2 + (10**10 - 10**17) ** 2, (10**14 - 3) ** 2 + (10**17) ** 2]


def test_embedding_columns(spark, tmp_path):
    rows = [(n, [float(n % 7), float(n % 5), 1.0 * n], 1) for n in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path))
    assert dict(found.dtypes) == {
        "vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double",
    }
    assert found.count() == 120

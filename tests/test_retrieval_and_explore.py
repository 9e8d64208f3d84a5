"""Approximate retrieval against exact lists, and the principal-axis map."""

import numpy as np
import pytest
from shelfrec.operators.recommend import top_k_by_dot
from shelfrec.plans.explore import project_factors

FACTORS = "id bigint, features array<float>"


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(11)
    users = [(int(u), [float(x) for x in rng.gamma(2.0, 1.0, 4)]) for u in range(80)]
    books = [(int(b), [float(x) for x in rng.gamma(2.0, 1.0, 4)]) for b in range(400)]
    return spark.createDataFrame(users, FACTORS), spark.createDataFrame(books, FACTORS)


def test_projection_matches_numpy_pca(spark, factors):
    uf, bf = factors
    labels = spark.createDataFrame([(0, "essays"), (1, "horror")], "book_id bigint, genre string")
    out = project_factors(uf, bf, labels)
    books = out.where("side = 'book'").orderBy("id").toPandas()
    m = np.array([r.features for r in bf.orderBy("id").collect()], dtype=np.float64)
    centred = m - m.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    axes = vecs[:, ::-1][:, :2]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    want = centred @ axes
    assert np.allclose(books[["x", "y"]].to_numpy(), want, atol=1e-6)
    assert books.x.var() >= books.y.var()
    assert set(out.where("side = 'user'").select("genre").distinct().toPandas().genre) == {None}
    assert books.set_index("id").loc[1, "genre"] == "horror"

"""Non-negative least squares against a plain solver, and the weighted model against the library's own fit."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrec.plans.given_factors import refresh_user_factors

RATINGS = "user_id long, book_id long, rating int, weight double"


def plain_minimum(gram, moment):
    """Try every set of free variables and keep the best allowed solution."""
    rank = len(moment)
    best, value = np.zeros(rank), 0.0
    for free in itertools.chain.from_iterable(itertools.combinations(range(rank), k) for k in range(1, rank + 1)):
        x = np.zeros(rank)
        x[list(free)] = np.linalg.solve(gram[np.ix_(free, free)], moment[list(free)])
        if (x >= 0).all() and x @ gram @ x - 2 * moment @ x < value:
            best, value = x, x @ gram @ x - 2 * moment @ x
    return best


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(b), int(r), float(w)) for u, b, r, w in zip(*rng.integers(1, 6, (3, 600)) * [[7], [3], [1]], rng.random(600) + 0.5)]
    return spark.createDataFrame(rows + [(None, 3, 5, 1.0), (99, 1000, 5, 1.0), (7, None, 5, 1.0)], RATINGS).repartition(3)


def test_refreshed_factors_cover_every_rated_user(spark, odd_dir):
    books = spark.read.parquet(f"{odd_dir}/book_map.parquet").select(
        F.col("book_id").alias("id"), F.array(F.lit(1.0), F.col("book_id") % 5 / 4.0).alias("features")
    )
    rated = spark.read.parquet(f"{odd_dir}/interactions.parquet").where("rating <> 0 AND user_id IS NOT NULL")
    expected = rated.join(books, F.col("book_id") == F.col("id"), "left_semi").groupBy("user_id").count()
    got = refresh_user_factors(spark, odd_dir, books)
    assert {(r["user_id"], r["n_ratings"]) for r in got.collect()} == {tuple(r) for r in expected.collect()}

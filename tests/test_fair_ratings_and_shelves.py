"""Adjusted ratings against a direct solution, segments, and ordered shelves."""

import numpy as np
from shelfrec.plans.catalog_jobs import adjusted_book_ratings
from shelfrec.operators import fair_ratings
from shelfrec.operators.fair_ratings import adjusted_ratings


def test_adjusted_ratings_equal_the_direct_solution(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/interactions.parquet").toPandas()
    rows = raw[raw["rating"].notna() & (raw["rating"] != 0)].dropna(subset=["user_id", "book_id"])
    users, u = np.unique(rows["user_id"], return_inverse=True)
    books, b = np.unique(rows["book_id"], return_inverse=True)
    system = 10 * np.eye(len(users) + len(books))
    for i, j in ((u, u), (b + len(users), b + len(users)), (u, b + len(users)), (b + len(users), u)):
        np.add.at(system, (i, j), 1)
    stars = rows["rating"].to_numpy(float)
    side = np.bincount(np.append(u, b + len(users)), np.tile(stars - stars.mean(), 2))
    merit = np.linalg.solve(system, side)[len(users) :]
    got = adjusted_book_ratings(spark, odd_dir).toPandas().sort_values("book_id")
    assert got["book_id"].tolist() == books.tolist() and got["n_ratings"].tolist() == np.bincount(b).tolist()
    np.testing.assert_allclose(got["mean_rating"], np.bincount(b, stars) / np.bincount(b))
    np.testing.assert_allclose(got["adjusted_rating"], stars.mean() + merit, rtol=1e-5)


def test_equal_ratings_stay_as_they_are(spark):
    rows = spark.createDataFrame([(u, b, 4) for u in range(5) for b in range(u + 1)], "user_id long, book_id long, rating int")
    assert {round(r["adjusted_rating"], 9) for r in adjusted_ratings(rows).collect()} == {4.0}
    assert adjusted_ratings(rows.limit(0)).count() == 0


def test_a_step_joins_the_pairs_where_they_lie(spark, monkeypatch):
    plans = []
    spread = fair_ratings._spread

    def noted(*args):
        found = spread(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(fair_ratings, "_spread", noted)
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        adjusted_ratings(spark.createDataFrame([(u, b, 1 + (u * b) % 5) for u in range(9) for b in range(7)], "user_id long, book_id long, rating int"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    lines = plans[0].splitlines()
    scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
    assert len(scans) == 2
    for at in scans:  # between a join and the pairs on its left lies no shuffle
        join = max(i for i in range(at) if "SortMergeJoin" in lines[i])
        assert not any("Exchange" in line for line in lines[join:at])

"""Scoring with factor tables, rounding, RMSE and ranking metrics."""

import math

import pytest
from shelfrec.operators.scoring import predict, rmse_by_group, round_predictions

FACTORS = "id bigint, features array<float>"


def test_predict_drops_or_keeps_cold_pairs(spark):
    uf = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, 0.5])], FACTORS)
    bf = spark.createDataFrame([(10, [2.0, 1.0]), (11, [1.0, 1.0])], FACTORS)
    pairs = spark.createDataFrame(
        [(1, 10, 5), (2, 11, 1), (3, 10, 4), (1, 99, 2), (None, 10, 3), (1, 10, 5)],
        "user_id bigint, book_id bigint, rating int",
    )
    dropped = sorted(tuple(r) for r in predict(pairs, uf, bf).collect())
    assert dropped == [(1, 10, 5, 4.0), (1, 10, 5, 4.0), (2, 11, 1, 1.0)]
    kept = predict(pairs, uf, bf, keep_cold=True)
    assert kept.count() == 6
    assert kept.where("prediction IS NULL").count() == 3


def test_rounding_half_up_without_clamping(spark):
    df = spark.createDataFrame([(0.4,), (2.5,), (5.6,), (1.49,)], "prediction float")
    assert [r.prediction for r in round_predictions(df).collect()] == [0.0, 3.0, 6.0, 1.0]


def test_rmse_is_null_when_nothing_scored(spark):
    df = spark.createDataFrame(
        [("test", 3, None), ("test", 4, float("nan")), ("validation", 4, 3.0), ("validation", 2, 4.0)],
        "split string, rating int, prediction double",
    )
    got = {r.split: r for r in rmse_by_group(df).collect()}
    assert got["test"].n_rows == 2 and got["test"].n_scored == 0 and got["test"].rmse is None
    assert got["validation"].rmse == pytest.approx(math.sqrt(2.5))


def _lists(spark, lists):
    rows = [(u, r + 1, b) for u, items in lists.items() for r, b in enumerate(items)]
    return spark.createDataFrame(rows, "user_id bigint, rank int, book_id bigint")


def _truth(spark, truth):
    rows = [(u, b) for u, items in truth.items() for b in items] + [(3, None)]
    return spark.createDataFrame(rows, "user_id bigint, book_id bigint")


HAND = {"lists": {1: [1, 2, 3, 4], 2: [5, 6], 3: [1, 2]}, "truth": {1: [1, 3, 9, 9], 2: [6, 7, 8, 9]}}

"""Small table operators, and agreement with MLlib's model and evaluators."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from shelfrec.operators import prepare as prep
from shelfrec.operators.model import als_fit
from shelfrec.operators.recommend import top_k_by_dot
from shelfrec.operators.scoring import predict, rmse_by_group
from shelfrec.sources.tables import sql_view

SCHEMA = "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int"


def test_small_operators(spark):
    df = spark.createDataFrame([(2, 5, 1, 4, 0), (1, 7, 1, 3, 1), (1, 6, 0, 5, 0), (None, 1, 1, 2, 0)], SCHEMA)
    assert prep.project_ratings(df).columns == ["user_id", "book_id", "rating"]
    assert {r.split for r in prep.tag_rows(df, "split", "train").collect()} == {"train"}
    ordered = [(r.user_id, r.book_id) for r in prep.sort_by_user(df, "book_id").collect()]
    assert ordered == [(None, 1), (1, 6), (1, 7), (2, 5)]
    assert [(r.user_id, r.book_id) for r in prep.preview(df, 2, ("user_id", "book_id")).collect()] == [(None, 1), (1, 6)]
    numbered = spark.createDataFrame([(i,) for i in range(1, 6)], "row_num long")
    assert [r.row_num for r in prep.parity_filter(numbered, odd=True).collect()] == [1, 3, 5]
    got = sql_view(spark, "SELECT count(*) AS n FROM {t} WHERE rating > 3", t=df).first().n
    assert got == 2


def test_drop_unseen_items(spark):
    train = spark.createDataFrame([(1, 10, 1, 5, 0), (1, None, 1, 5, 0)], SCHEMA)
    held = spark.createDataFrame([(2, 10, 1, 4, 0), (2, 11, 1, 4, 0), (2, None, 1, 4, 0), (3, 10, 1, 2, 0)], SCHEMA)
    assert sorted(tuple(r) for r in prep.drop_unseen_items(held, train).collect()) == [(2, 10, 1, 4, 0), (3, 10, 1, 2, 0)]


@pytest.fixture(scope="module")
def fitted(spark, odd_dir):
    rows = prep.active_user_rows(prep.rating_filter(spark.read.parquet(f"{odd_dir}/interactions.parquet")))
    accepted, _ = prep.validate_training_ids(rows)
    train, test = accepted.randomSplit([0.8, 0.2], seed=3)
    train, test = train.cache(), test.cache()
    return als_fit(train, rank=8, reg_param=0.1, max_iter=5), train, test


def test_factors_are_non_negative_and_cover_train(fitted):
    f, train, _ = fitted
    feats = f.users.unionByName(f.items).select(F.explode("features").alias("x"))
    assert feats.where("x < 0 OR isnan(x)").count() == 0
    assert f.users.count() == train.select("user_id").distinct().count()


def test_scoring_and_rmse_match_mllib(spark, fitted):
    f, _, test = fitted
    ours = predict(test, f.users, f.items)
    theirs = f.model.setColdStartStrategy("drop").transform(
        test.select(F.col("user_id").cast("int"), F.col("book_id").cast("int"), F.col("rating").cast("float"))
    )
    assert ours.count() == theirs.count()
    mine = rmse_by_group(ours, None).first().rmse
    ref = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(theirs)
    assert mine == pytest.approx(ref, rel=1e-5)


def test_fit_on_no_rows_is_a_clear_error(spark):
    empty = spark.createDataFrame([], "user_id bigint, book_id bigint, rating int")
    with pytest.raises(ValueError, match="no training rows"):
        als_fit(empty, rank=4)

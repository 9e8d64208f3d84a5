"""Cleaning, sampling, id validation, splits and distributed row numbering."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrec.operators import prepare as prep
from shelfrec.operators import split as sp

SCHEMA = "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_rating_filter_drops_zero_and_null_only(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 0, 0), (1, 2, 1, None, 0), (1, 3, 1, -1, 0), (1, 4, 1, 7, 0), (None, 5, None, 3, None)], SCHEMA
    )
    got = rows_of(prep.rating_filter(df))
    assert got == Counter([(1, 3, 1, -1, 0), (1, 4, 1, 7, 0), (None, 5, None, 3, None)])


def test_activity_keeps_more_than_ten(spark):
    ten = [(1, b, 1, 5, 0) for b in range(10)]
    eleven = [(2, b, 1, 5, 0) for b in range(11)]
    twelve_two_unrated = [(3, b, 1, 5 if b < 10 else 0, 0) for b in range(12)]
    nulls = [(None, b, 1, 5, 0) for b in range(20)]
    df = prep.rating_filter(spark.createDataFrame(ten + eleven + twelve_two_unrated + nulls, SCHEMA))
    assert {r.user_id for r in prep.active_user_rows(df).collect()} == {2}
    assert [tuple(r) for r in prep.user_activity(df).collect()] == [(2, 11)]


def test_repeated_rows_count_for_activity(spark):
    df = spark.createDataFrame([(4, 1, 1, 5, 0)] * 11, SCHEMA)
    assert prep.active_user_rows(df).count() == 11


def test_sample_users_is_whole_users_and_nested(spark):
    df = spark.createDataFrame([(u, b, 1, 4, 0) for u in range(0, 40) for b in range(3)], SCHEMA)
    m20 = {r.user_id for r in prep.sample_users(df, 20).collect()}
    m4 = {r.user_id for r in prep.sample_users(df, 4).collect()}
    assert m20 == {0, 20} and m20 <= m4
    assert prep.sample_users(df, 20).count() == 6


def test_validate_ids_reasons(spark):
    df = spark.createDataFrame(
        [(None, None, 1, 5, 0), (1, None, 1, 5, 0), (2**33, 1, 1, 5, 0), (-1, 2**33, 1, 5, 0), (1, 2**31, 1, 5, 0), (5, 6, 1, 5, 0)],
        SCHEMA,
    )
    accepted, rejected = prep.validate_training_ids(df)
    assert [tuple(r) for r in accepted.collect()] == [(5, 6, 1, 5, 0)]
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["null_user", "null_book", "user_out_of_range", "user_out_of_range", "book_out_of_range"]
    )


def _window_numbers(df, order, group=()):
    keys = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*group).orderBy(*keys) if group else Window.orderBy(*keys)
    return df.withColumn("row_num", F.row_number().over(w))


@pytest.mark.parametrize("group", [(), ("user_id",)])
def test_number_rows_matches_row_number(spark, odd_dir, group):
    df = spark.read.parquet(f"{odd_dir}/interactions.parquet").repartition(7)
    order = sp.USER_ROW_ORDER if group else sp.ROW_ORDER
    got = sp.number_rows(df, order, group=group)
    want = _window_numbers(df, order, group)
    assert rows_of(got) == rows_of(want.select(*got.columns))
    if not group:
        nums = sorted(r.row_num for r in got.collect())
        assert nums == list(range(1, df.count() + 1))


def test_row_split_is_stable_and_copies_share_a_split(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    a = sp.assign_row_split(df.repartition(3), 45)
    b = sp.assign_row_split(df.repartition(11), 45)
    assert rows_of(a) == rows_of(b)
    per_pair = a.groupBy("user_id", "book_id").agg(F.countDistinct("split").alias("n"))
    assert per_pair.where("n > 1").count() == 0


def test_holdout_half_per_user_law(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/interactions.parquet").where("user_id IS NOT NULL")
    out = sp.holdout_half(df, scope="user")
    stats = out.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("role") == "held_out", 1).otherwise(0)).alias("h")
    )
    assert stats.where(F.col("h") != F.floor(F.col("n") / 2)).count() == 0


def test_prepared_splits_disjoint_and_lossless(spark, odd_dir):
    df = prep.active_user_rows(prep.rating_filter(spark.read.parquet(f"{odd_dir}/interactions.parquet")))
    out = sp.prepared_split_rows(df)
    assert rows_of(out.drop("split")) == rows_of(df)
    assert {r.split for r in out.select("split").distinct().collect()} <= {"train", "validation", "test"}
    again = sp.prepared_split_rows(df.repartition(5))
    assert rows_of(out) == rows_of(again)


def test_global_and_user_scope_on_two_users(spark):
    # User A has 3 held-out rows and user B has 2.
    df = spark.createDataFrame(
        [(1, 10, 1, 5, 0), (1, 11, 1, 5, 0), (1, 12, 1, 5, 0), (2, 20, 1, 5, 0), (2, 21, 1, 5, 0)], SCHEMA
    )
    g = {(r.user_id, r.book_id) for r in sp.holdout_half(df, "global").where("role = 'held_out'").collect()}
    u = {(r.user_id, r.book_id) for r in sp.holdout_half(df, "user").where("role = 'held_out'").collect()}
    assert g == {(1, 11), (2, 20)}
    assert u == {(1, 11), (2, 21)}


def test_user_split_keeps_train_rows_for_every_user(spark, odd_dir):
    df = prep.active_user_rows(prep.rating_filter(spark.read.parquet(f"{odd_dir}/interactions.parquet")))
    out = sp.assign_user_split(df)
    users = out.select("user_id").distinct()
    with_train = out.where("split = 'train'").select("user_id").distinct()
    assert users.subtract(with_train).count() == 0
    assert out.groupBy("user_id").agg(F.countDistinct("split").alias("n")).where("n > 2").count() == 0


def test_holdout_items_withholds_whole_books(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    out = sp.holdout_items(df, 0.1, 45)
    both = out.groupBy("book_id").agg(F.countDistinct("role").alias("n")).where("n > 1")
    assert both.count() == 0
    assert out.where("book_id IS NULL").count() == 0


@pytest.mark.parametrize("by", ["row", "user"])
def test_prepare_counts_add_up_and_reruns_agree(spark, odd_dir, by):
    from shelfrec.plans.preparation import prepare

    first = prepare(spark, odd_dir, modulus=4, by=by)
    counts = {r.stage: r.n_rows for r in first.counts.collect()}
    assert counts["train"] + counts["validation"] + counts["test"] == counts["sampled"]
    assert counts["raw"] >= counts["rated"] >= counts["active"] >= counts["sampled"]
    again = prepare(spark, odd_dir, modulus=4, by=by, count_stages=False)
    assert rows_of(first.rows) == rows_of(again.rows)

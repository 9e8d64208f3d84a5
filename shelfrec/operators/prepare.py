"""Cleaning and sampling of raw interactions.

All of these are narrow filters or one aggregation on ``user_id`` with a
left-semi join back. The aggregation is combined map-side, so a user who owns
a large share of all rows costs one partial count per task, and the semi join
is left to adaptive execution: it broadcasts the active-user set when that set
turns out small at run time and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.functions.columns import in_model_range, is_rated


def rating_filter(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Keep rows with a star rating: drops rating 0 and NULL, keeps all else."""
    return df.where(is_rated(rating))


def user_activity(rated: DataFrame, more_than: int = 10, user: str = "user_id") -> DataFrame:
    """``user_id, n_rated`` for non-NULL users with more than ``more_than`` rows."""
    return (
        rated.where(F.col(user).isNotNull())
        .groupBy(user)
        .agg(F.count(F.lit(1)).alias("n_rated"))
        .where(F.col("n_rated") > more_than)
    )


def active_user_rows(rated: DataFrame, more_than: int = 10, user: str = "user_id") -> DataFrame:
    """Every row of users with more than ``more_than`` rated rows."""
    active = user_activity(rated, more_than, user).select(user)
    return rated.join(active, on=user, how="left_semi")


def sample_users(df: DataFrame, modulus: int = 100, user: str = "user_id") -> DataFrame:
    """Whole users whose id is divisible by ``modulus`` (100 keeps 1%)."""
    if modulus == 1:
        return df
    return df.where(F.col(user) % modulus == 0)


def users_by_activity(rated: DataFrame, user: str = "user_id") -> DataFrame:
    """Users ordered by how many of their rated rows carry a read flag."""
    return (
        rated.groupBy(user)
        .agg(F.count("is_read").alias("n"))
        .orderBy(F.col("n").asc(), F.col(user).asc_nulls_first())
    )


def rejection_reason(user: str = "user_id", item: str = "book_id"):
    """Why a row cannot train the factor model, or NULL when it can."""
    return (
        F.when(F.col(user).isNull(), F.lit("null_user"))
        .when(F.col(item).isNull(), F.lit("null_book"))
        .when(~in_model_range(user), F.lit("user_out_of_range"))
        .when(~in_model_range(item), F.lit("book_out_of_range"))
    )


def validate_training_ids(
    rated: DataFrame, user: str = "user_id", item: str = "book_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected-with-reason).

    The model needs non-NULL ids inside 0…2^31-1. Rejected rows keep every
    input column plus ``reason``; the first failing check names the reason.
    """
    tagged = rated.withColumn("reason", rejection_reason(user, item))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def project_ratings(df: DataFrame) -> DataFrame:
    """The three columns a rating model reads: ``user_id, book_id, rating``."""
    return df.select("user_id", "book_id", "rating")


def tag_rows(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, such as a split label."""
    return df.withColumn(name, F.lit(value))


def parity_filter(numbered: DataFrame, odd: bool, col: str = "row_num") -> DataFrame:
    """Keep odd- or even-numbered rows."""
    return numbered.where(F.col(col) % 2 == (1 if odd else 0))


def sort_by_user(df: DataFrame, *tie_breaks: str) -> DataFrame:
    """Ascending sort on ``user_id`` and then the given columns (range-partitioned)."""
    return df.orderBy(F.col("user_id").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breaks])


def preview(df: DataFrame, n: int = 20, order_by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """The first ``n`` rows in a total order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def drop_unseen_items(held_out: DataFrame, train: DataFrame, item: str = "book_id") -> DataFrame:
    """Held-out rows whose item occurs in train (a left-semi join)."""
    return held_out.join(train.where(F.col(item).isNotNull()).select(item), on=item, how="left_semi").select(
        *held_out.columns
    )

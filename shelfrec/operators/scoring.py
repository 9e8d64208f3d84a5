"""Scoring user–book pairs with factor tables, and rating-error metrics.

A factor table has ``id BIGINT, features ARRAY<FLOAT|DOUBLE>``: the output of
a fitted model or any other source of factors. Scoring is two equi-joins and
a JVM-side dot product. The factor tables grow with the number of users and
books, so no broadcast is forced; adaptive execution broadcasts a side only
when its measured size is below the threshold and splits skewed join
partitions (a single account can hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.functions.columns import dot, nan_to_null, round_half_up, squared_error


def _join_factors(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user: str,
    item: str,
    how: str,
) -> DataFrame:
    uf = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    j = pairs.join(uf, pairs[user] == uf["_uid"], how)
    return j.join(itf, j[item] == itf["_iid"], how)


def predict(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user: str = "user_id",
    item: str = "book_id",
    keep_cold: bool = False,
    out: str = "prediction",
) -> DataFrame:
    """Add ``prediction = x_user · y_item`` as FLOAT.

    With ``keep_cold=False`` a pair whose user or item has no factor is
    dropped (as is a NULL id). With ``keep_cold=True`` every input row stays
    and such pairs get a NULL prediction.
    """
    how = "left" if keep_cold else "inner"
    j = _join_factors(pairs, user_factors, item_factors, user, item, how)
    score = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(None)).otherwise(
        dot("_uf", "_if")
    )
    return j.select(*[j[c] for c in pairs.columns], nan_to_null(score).cast("float").alias(out))


def round_predictions(df: DataFrame, col: str = "prediction") -> DataFrame:
    """Replace predictions by whole stars, halves up, without clamping."""
    return df.withColumn(col, round_half_up(col))


def rmse_by_group(
    predictions: DataFrame,
    group: str | None = "split",
    prediction: str = "prediction",
    rating: str = "rating",
) -> DataFrame:
    """``n_rows, n_scored, rmse`` per group.

    Rows without a prediction (NULL or NaN) count in ``n_rows`` only; RMSE is
    over scored rows and NULL when none is scored, never NaN.
    """
    p = nan_to_null(prediction)
    err = F.when(p.isNotNull(), squared_error(p, rating))
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_scored"),
        F.sqrt(F.avg(err)).alias("rmse"),
    ]
    if group is None:
        return predictions.agg(*aggs)
    return predictions.groupBy(group).agg(*aggs)


def mean_rating(df: DataFrame, rating: str = "rating") -> float | None:
    """Mean rating of a table as a Python float (one number to the driver)."""
    return df.agg(F.avg(F.col(rating).cast("double"))).first()[0]


def constant_rmse(held_out: DataFrame, value: float | None, group: str = "split", rating: str = "rating") -> DataFrame:
    """``n_rows, train_mean, rmse`` of predicting ``value`` for every row."""
    v = F.lit(value).cast("double")
    return held_out.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(v).alias("train_mean"),
        F.sqrt(F.avg(squared_error(v, rating))).alias("rmse"),
    )

"""Jobs that score, rank and evaluate with factor tables supplied by the caller.

The factors may come from a saved model or any other source; each job takes
``user_factors`` and ``book_factors`` (``id, features``) and the base folder
of the interaction tables, and does the rest on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.operators import catalog
from shelfrec.operators import recommend as rec
from shelfrec.operators.coldstart import cold_item_factors, genre_centroids
from shelfrec.operators.metrics import mean_average_precision, ranking_metrics_at_k
from shelfrec.operators.scoring import predict, rmse_by_group, round_predictions
from shelfrec.operators.least_squares import solve_side
from shelfrec.plans.preparation import prepare, rated_rows
from shelfrec.sources.tables import INTERACTION_COLUMNS, materialize, new_run_dir, read_table, write_parquet

# Elements of refreshed factors below this are written as 0.
SMALLEST_ELEMENT = 1e-6


def predict_held_out(
    spark: SparkSession,
    base_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    split: str = "test",
    keep_cold: bool = False,
    rounded: bool = False,
    modulus: int = 1,
) -> DataFrame:
    """Predictions for one held-out split; cold pairs dropped or kept as NULL."""
    rows = prepare(spark, base_dir, modulus, count_stages=False).frame(split).select(*INTERACTION_COLUMNS)
    out = predict(rows, user_factors, book_factors, keep_cold=keep_cold)
    return round_predictions(out) if rounded else out


def rmse_held_out(
    spark: SparkSession,
    base_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    rounded: bool = False,
    modulus: int = 1,
) -> DataFrame:
    """``split, n_rows, n_scored, rmse`` on validation and test."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    scored = predict(p.held_out(), user_factors, book_factors, keep_cold=True)
    if rounded:
        scored = round_predictions(scored)
    scaffold = spark.createDataFrame([("validation",), ("test",)], "split string")
    return scaffold.join(rmse_by_group(scored, "split"), on="split", how="left").select(
        "split",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        "rmse",
    )


def map_held_out(
    spark: SparkSession,
    base_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    k: int = 500,
    modulus: int = 1,
) -> DataFrame:
    """``split, n_users, map`` of every user's top-k list on validation and test."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    recs = materialize(rec.top_k_by_dot(user_factors, book_factors, k), "lists")
    parts = [
        mean_average_precision(recs, p.frame(s)).select(F.lit(s).alias("split"), "n_users", "map")
        for s in ("validation", "test")
    ]
    return parts[0].unionByName(parts[1])


def ranking_metrics_held_out(
    spark: SparkSession,
    base_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    ks=(10, 100, 500),
    modulus: int = 1,
) -> DataFrame:
    """``split, k, metric, value``: precision, recall, MAP and NDCG at each k."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    recs = materialize(rec.top_k_by_dot(user_factors, book_factors, max(ks)), "lists")
    parts = [
        ranking_metrics_at_k(recs, p.frame(s), ks).select(F.lit(s).alias("split"), "k", "metric", "value")
        for s in ("validation", "test")
    ]
    return parts[0].unionByName(parts[1])


def recommend_top_k(user_factors: DataFrame, book_factors: DataFrame, k: int = 500) -> DataFrame:
    """Nested lists ``user_id, recommendations`` for every user with factors."""
    return rec.nest_recommendations(rec.top_k_by_dot(user_factors, book_factors, k))


def recommend_top_k_exclude_seen(
    spark: SparkSession,
    base_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    k: int = 500,
    modulus: int = 1,
) -> DataFrame:
    """Top-k among books each user has not shelved in train, as flat rows."""
    train = prepare(spark, base_dir, modulus, count_stages=False).frame("train")
    return rec.top_k_by_dot(user_factors, book_factors, k, exclude=train.select("user_id", "book_id"))


def recommend_user_subset(
    user_factors: DataFrame, book_factors: DataFrame, users: DataFrame, k: int = 500
) -> DataFrame:
    """Top-k lists for the given ``user_id``s only; no other user is scored."""
    return rec.top_k_by_dot(user_factors, book_factors, k, users=users)


def explode_recommendations(user_factors: DataFrame, book_factors: DataFrame, k: int = 500) -> DataFrame:
    """Top-k lists as one row per entry: ``user_id, rank, book_id, score``.

    The ranking kernel already yields this flat form, so the lists are never
    nested and exploded again (which would cost a grouping shuffle).
    """
    return rec.top_k_by_dot(user_factors, book_factors, k)


def rec_item_ids(user_factors: DataFrame, book_factors: DataFrame, k: int = 500) -> DataFrame:
    """Each user's top-k book ids, best first: ``user_id, book_ids``."""
    return rec.rec_item_ids(recommend_top_k(user_factors, book_factors, k))


def round_rec_scores(user_factors: DataFrame, book_factors: DataFrame, k: int = 500) -> DataFrame:
    """Nested top-k lists with every score rounded to a whole number, order kept."""
    return rec.round_rec_scores(recommend_top_k(user_factors, book_factors, k))


def recommendations_preview(user_factors: DataFrame, book_factors: DataFrame, k: int = 500, n: int = 50) -> DataFrame:
    """The first ``n`` list rows in (user_id, rank) order, for inspection."""
    return rec.recommendations_preview(explode_recommendations(user_factors, book_factors, k), n)


def recommendations_with_refs(
    spark: SparkSession, base_dir: str, user_factors: DataFrame, book_factors: DataFrame, k: int = 500
) -> DataFrame:
    """Ranked lists published under external user and book references."""
    flat = explode_recommendations(user_factors, book_factors, k)
    return rec.with_refs(flat, read_table(spark, base_dir, "user_map"), read_table(spark, base_dir, "book_map"))


def user_recommendations_lookup(
    user_factors: DataFrame, book_factors: DataFrame, user_id: int, k: int = 500
) -> DataFrame:
    """One user's ranked list, scoring only that user."""
    users = user_factors.sparkSession.createDataFrame([(int(user_id),)], "user_id bigint")
    return rec.top_k_by_dot(user_factors, book_factors, k, users=users)


def genre_centroids_job(spark: SparkSession, base_dir: str, book_factors: DataFrame) -> DataFrame:
    """Vote-weighted mean factor of each genre."""
    genres = catalog.explode_genres(read_table(spark, base_dir, "book_genres"), read_table(spark, base_dir, "book_map"))
    return genre_centroids(book_factors, genres)


def cold_item_factors_job(spark: SparkSession, base_dir: str, book_factors: DataFrame) -> DataFrame:
    """Genre-derived factors for catalogue books that have no learned factor."""
    book_map = read_table(spark, base_dir, "book_map")
    genres = catalog.explode_genres(read_table(spark, base_dir, "book_genres"), book_map)
    centroids = genre_centroids(book_factors, genres)
    return cold_item_factors(book_factors, genres, centroids, book_map.select("book_id"))


def refresh_user_factors(spark: SparkSession, base_dir: str, book_factors: DataFrame, reg_param: float = 0.09) -> DataFrame:
    """Every user's factors for the current ratings, with the book factors held fixed; saved as a table.

    Serves users who joined or rated after the last fit. Users need one rated
    book with factors, and repeated ratings count. Output: ``user_id, n_ratings,
    features``.
    """
    ratings = rated_rows(spark, base_dir).select("user_id", "book_id", "rating", F.lit(1.0).alias("weight"))
    solved = solve_side(ratings, book_factors, reg_param).select(
        F.col("id").alias("user_id"),
        "n_ratings",
        F.transform("features", lambda x: F.when(x < SMALLEST_ELEMENT, 0.0).otherwise(x)).alias("features"),
    )
    return spark.read.parquet(write_parquet(solved, new_run_dir(spark, "user-factors")))

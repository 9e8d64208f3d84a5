"""Factors for books the model never saw, from their genre votes.

A genre's centroid is the vote-weighted mean factor of the books voted into
it; a new book's factor is the vote-weighted mean of its genres' centroids.
Both are grouped weighted means computed with MLlib's ``Summarizer`` on
vectors, one aggregation each with map-side combining.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _weighted_mean(rows: DataFrame, key: str, vec: str, weight: str) -> DataFrame:
    return rows.groupBy(key).agg(
        Summarizer.mean(F.col(vec), F.col(weight)).alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(weight).cast("bigint")).alias("_w"),
    )


def genre_centroids(item_factors: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, n_books, total_votes, features`` over positively voted books with factors."""
    voted = genres.where(F.col("votes") > 0).join(
        item_factors.select(F.col("id").alias("book_id"), array_to_vector(F.col("features").cast("array<double>")).alias("_v")),
        on="book_id",
        how="inner",
    )
    m = _weighted_mean(voted.withColumn("_wt", F.col("votes").cast("double")), "genre", "_v", "_wt")
    return m.select(
        "genre",
        F.col("_n").alias("n_books"),
        F.col("_w").alias("total_votes"),
        vector_to_array("_mean").alias("features"),
    )


def cold_item_factors(
    item_factors: DataFrame,
    genres: DataFrame,
    centroids: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Factors for catalogue books that have none: weighted mean of genre centroids.

    ``catalogue`` lists candidate ``book_id``s; those already in
    ``item_factors`` are skipped. Books with no positive vote on a genre that
    has a centroid get no row.
    """
    cold = catalogue.select("book_id").distinct().join(
        item_factors.select(F.col("id").alias("book_id")), on="book_id", how="left_anti"
    )
    rows = (
        genres.where(F.col("votes") > 0)
        .join(cold, on="book_id", how="left_semi")
        .join(centroids.select("genre", array_to_vector("features").alias("_c")), on="genre", how="inner")
        .withColumn("_wt", F.col("votes").cast("double"))
    )
    m = _weighted_mean(rows, "book_id", "_c", "_wt")
    return m.select("book_id", vector_to_array("_mean").alias("features"))

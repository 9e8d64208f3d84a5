"""Factors of new books from what the catalogue says about them.

Trained books show how factors go with author, language, year, pages and genres:
one ridge regression predicts all elements of a book's factors at once. Its normal
equations are summed in Spark, so their size depends on the number of fields
alone. A missing field counts as unknown and never costs a book its factors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Languages share so many columns by their hash.
LANGUAGE_CELLS = 16
# An author's mean leans towards the mean of all books like this many ratings more.
AUTHOR_PRIOR = 20.0
REG_PARAM = 10.0


def described_books(
    catalogue: DataFrame, item_factors: DataFrame, ratings_per_book: DataFrame, genre_factors: DataFrame
) -> DataFrame:
    """Each book's catalogue fields with what trained books tell about its author and genres.

    ``catalogue``: ``book_id`` and the fields of a clean catalogue row;
    ``item_factors``: ``id, features`` of trained books; ``ratings_per_book``:
    ``book_id, n``; ``genre_factors``: ``book_id, features`` from genre votes.
    """
    trained = item_factors.select(F.col("id").alias("book_id"), F.col("features").cast("array<double>").alias("features")).join(
        ratings_per_book.select("book_id", F.col("n").cast("double").alias("n")), "book_id"
    )
    rows = catalogue.select("book_id", "author_id", "language_code", "publication_year", "num_pages").join(trained, "book_id", "left")
    known = rows.where("n IS NOT NULL AND author_id IS NOT NULL")
    mean = vector_to_array(Summarizer.mean(array_to_vector("features"), F.col("n"))).alias("author_mean")
    authors = known.groupBy("author_id").agg(mean, F.sum("n").alias("author_n"))
    return rows.join(authors, "author_id", "left").join(
        genre_factors.select("book_id", F.col("features").alias("genre_features")), "book_id", "left"
    )


def _filled(column: pd.Series, default: np.ndarray) -> np.ndarray:
    return np.stack([default if v is None else np.asarray(v, float) for v in column]) if len(column) else np.zeros((0, len(default)))


def regressors(rows: pd.DataFrame, mean: np.ndarray) -> np.ndarray:
    """One row of numbers for each book. A trained book's own factors don't count for its author's mean."""
    own = rows["n"].fillna(0).to_numpy(float)[:, None]
    n = rows["author_n"].fillna(0).to_numpy(float)[:, None]
    own = np.where(n > 0, own, 0)
    others = n * _filled(rows["author_mean"], mean) - own * _filled(rows["features"], 0 * mean)
    author = (others + AUTHOR_PRIOR * mean) / (n - own + AUTHOR_PRIOR)
    year, pages = rows["publication_year"].to_numpy(float), rows["num_pages"].to_numpy(float)
    numbers = np.column_stack([(year - 2000) / 20, np.log(np.maximum(pages, 1)) - 5.5])
    cells = [LANGUAGE_CELLS if c is None else zlib.crc32(c.encode()) % LANGUAGE_CELLS for c in rows["language_code"]]
    parts = [
        np.ones((len(rows), 1)),
        author - mean,
        _filled(rows["genre_features"], mean) - mean,
        np.nan_to_num(numbers),
        np.isnan(numbers),
        np.eye(LANGUAGE_CELLS + 1)[cells],
    ]
    return np.hstack(parts)


def fit_factor_map(described: DataFrame) -> Callable[[pd.DataFrame], np.ndarray]:
    """Learn the regression on books with factors, each weighted by its ratings."""
    trained = described.where("n IS NOT NULL")
    mean = trained.agg(Summarizer.mean(array_to_vector("features"), F.col("n"))).first()[0].toArray()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            x = regressors(rows, mean)
            weighted = x * rows["n"].to_numpy(float)[:, None]
            total = total + weighted.T @ np.hstack([x, _filled(rows["features"], mean)])
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = trained.mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").toPandas()
    table = cells.to_numpy()[:, 1]
    width = round((np.sqrt(len(mean) ** 2 + 4 * len(table)) - len(mean)) / 2)  # width * (width + rank) cells
    table = table.reshape(width, -1)
    weights = np.linalg.solve(table[:, :width] + REG_PARAM * np.eye(width), table[:, width:])
    return lambda rows: np.maximum(regressors(rows, mean) @ weights, 0)


def catalogue_factors(described: DataFrame) -> DataFrame:
    """``book_id, features`` of every described book that has no factors of its own."""
    predict = fit_factor_map(described)

    def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"book_id": rows["book_id"], "features": list(predict(rows))})

    return described.where("n IS NULL").mapInPandas(factors, "book_id long, features array<double>")

"""Mean stars of books, corrected for generous readers and for few ratings.

Every rating is taken as the overall mean plus the reader's generosity plus the
book's merit; both are drawn towards zero, so a book with few ratings stays near
the mean. The least-squares minimum solves one linear system over all books, which
conjugate gradients do with two joins and two sums in Spark for each step. The
rated pairs are kept once by book and once by reader, so that a step shuffles only
sums, never the pairs. Only a few numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.sources.tables import materialize, persist


def _kept_by(pairs: DataFrame, key: str) -> DataFrame:
    """The pairs placed by ``key`` as a join on it needs them, and persisted."""
    places = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return persist(pairs.repartition(places, key))


def _spread(by_book: DataFrame, by_user: DataFrame, books: DataFrame, value: str) -> DataFrame:
    """``book_id, spread``: what readers pass on of a value of all their books."""
    readers = (
        by_book.join(books.select("book_id", F.col(value).alias("v")), "book_id")
        .groupBy("user_id", "held")
        .agg(F.sum(F.col("n") * F.col("v")).alias("s"))
        .select("user_id", (F.col("s") / F.col("held")).alias("share"))
    )
    return by_user.join(readers, "user_id").groupBy("book_id").agg(F.sum(F.col("n") * F.col("share")).alias("spread"))


def adjusted_ratings(ratings: DataFrame, prior: float = 10.0, tolerance: float = 1e-7, max_steps: int = 200) -> DataFrame:
    """``book_id, n_ratings, mean_rating, adjusted_rating`` of every rated book.

    ``ratings``: ``user_id, book_id, rating`` without NULLs; repeated rows count.
    Minimises Σ(rating − μ − g_user − m_book)² + ``prior``·(Σg² + Σm²) and returns
    μ + m_book. Stops when the remaining error is ``tolerance`` of the first.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.sparkSession.createDataFrame([], "book_id long, n_ratings long, mean_rating double, adjusted_rating double")
    above = F.sum(F.col("rating") - F.lit(mean)).alias("above")
    pairs = ratings.groupBy("user_id", "book_id").agg(F.count("*").alias("n"), above)
    readers = pairs.groupBy("user_id").agg((F.sum("n") + prior).alias("held"), F.sum("above").alias("user_above"))
    pairs = materialize(pairs.join(readers, "user_id"), "rated_pairs")

    by_book = _kept_by(pairs, "book_id")
    by_user = _kept_by(pairs.select("user_id", "book_id", "n"), "user_id")
    try:
        books = _merits(by_book, by_user, prior, tolerance, max_steps)
    finally:
        by_book.unpersist()
        by_user.unpersist()
    return books.select(
        "book_id",
        F.col("n").alias("n_ratings"),
        (F.col("above") / F.col("n") + mean).alias("mean_rating"),
        (F.col("merit") + mean).alias("adjusted_rating"),
    )


def _merits(by_book: DataFrame, by_user: DataFrame, prior: float, tolerance: float, max_steps: int) -> DataFrame:
    """``book_id, n, above, merit``, read from a written table."""
    # Without the readers, whose best generosity follows from the merits, books are left with one equation each.
    taken = F.sum(F.col("n") * F.col("user_above") / F.col("held"))
    sums = by_book.groupBy("book_id").agg(F.sum("n").alias("n"), F.sum("above").alias("above"), taken.alias("taken"))
    start = F.col("above") - F.col("taken")
    books = sums.select(
        "book_id", "n", "above", F.lit(0.0).alias("merit"), start.alias("rest"), (start / (F.col("n") + prior)).alias("way")
    )
    books = materialize(books, "merits")
    size = lambda: F.sum(F.col("rest") * F.col("rest") / (F.col("n") + prior))
    left = first = books.agg(size()).first()[0]
    for _ in range(max_steps):
        if left <= tolerance**2 * first or left == 0:
            break
        moved = materialize(
            books.join(_spread(by_book, by_user, books, "way"), "book_id").withColumn("pull", (F.col("n") + prior) * F.col("way") - F.col("spread")),
            "merits",
        )
        step = left / moved.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        books = moved.select(
            "book_id", "n", "above", (F.col("merit") + step * F.col("way")).alias("merit"), (F.col("rest") - step * F.col("pull")).alias("rest"), "way"
        )
        before, left = left, books.agg(size()).first()[0]
        books = books.withColumn("way", F.col("rest") / (F.col("n") + prior) + left / before * F.col("way"))
    return books.select("book_id", "n", "above", "merit")

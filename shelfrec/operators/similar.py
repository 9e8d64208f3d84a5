"""Books that the same readers enjoyed, and recommendations explained by them.

Similarity is the share of common readers among all readers of two books. Every
reader counts, and a reader of m books adds m² pairs. Books need several common
readers, though, so the greatest readers, one fewer than needed, never make a pair
alone: their books are marked, and the marks are compared for pairs that other
readers make.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.functions import pair_counts
from shelfrec.sources.tables import materialize

cloudpickle.register_pickle_by_value(pair_counts)

# Pairs that a task counts, each once for every common reader.
PAIRS_PER_TASK = 10_000_000
# Readers that can be marked in one whole number.
MOST_MARKS = 62


def enjoyed_pairs(interactions: DataFrame) -> DataFrame:
    """Distinct ``user_id, book_id`` with a rating of 4 or 5; rows with a NULL id are left out."""
    return interactions.where(F.col("rating").isin(4, 5)).select("user_id", "book_id").dropna().distinct()


def common_readers(enjoyed: DataFrame, at_least: int, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``a``, ``b`` (a < b) and ``n_common`` of books with at least so many common readers.

    ``enjoyed`` holds distinct pairs. Books are dealt to groups, and a task counts the
    common readers for the books of two groups, so that no pair is shuffled before
    it is counted.
    """
    sizes = enjoyed.groupBy("user_id").agg(F.count("*").alias("n"))
    greatest = sizes.orderBy(F.desc("n"), "user_id").limit(min(at_least - 1, MOST_MARKS)).collect()
    marks = enjoyed.sparkSession.createDataFrame([(r["user_id"], 1 << i) for i, r in enumerate(greatest)], "user_id long, mark long")
    marked = enjoyed.join(F.broadcast(marks), "user_id").groupBy("book_id").agg(F.sum("mark").alias("marks"))
    others = enjoyed.join(F.broadcast(marks), "user_id", "left_anti").join(marked, "book_id", "left").fillna(0, ["marks"])
    n_pairs = sizes.join(F.broadcast(marks), "user_id", "left_anti").agg(F.sum(F.col("n").cast("double") ** 2) / 2).first()[0] or 0
    n_groups = math.ceil(math.sqrt(2 * n_pairs / pairs_per_task)) + 1
    group = F.pmod(F.xxhash64("book_id"), F.lit(n_groups)).cast("int")
    packed = (
        others.select(group.alias("group"), "user_id", "book_id", "marks")
        .repartition("group")
        .sortWithinPartitions("group", "user_id")
        .mapInPandas(pair_counts.pack_readers, "group int, packed binary")
    )
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    two_groups = met.groupBy(F.least("group", "other"), F.greatest("group", "other"))
    return two_groups.applyInPandas(pair_counts.count_common(at_least), "a long, b long, n_common long")


def first_rows(rows: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key with their ``rank``; tasks cut their share before the shuffle."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def similar_books(interactions: DataFrame, k: int = 10, at_least: int = 3) -> DataFrame:
    """Each book's ``k`` most similar books: ``book_id, rank, similar_book_id, n_common, similarity``.

    Only books with ``at_least`` common readers are compared; ties go to the
    smaller id, and books without such a partner have no row.
    """
    enjoyed = materialize(enjoyed_pairs(interactions), "enjoyed")
    pairs = materialize(common_readers(enjoyed, at_least), "common_readers")
    readers = enjoyed.groupBy("book_id").agg(F.count("*").alias("n"))
    compared = (
        pairs.join(readers.toDF("a", "n_a"), "a")
        .join(readers.toDF("b", "n_b"), "b")
        .withColumn("similarity", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common")))
    )
    ends = F.array(*[F.struct(F.col(x).alias("book_id"), F.col(y).alias("similar_book_id")) for x, y in ("ab", "ba")])
    both = compared.select(F.explode(ends).alias("ends"), "n_common", "similarity").select("ends.*", "n_common", "similarity")
    best = first_rows(both, "book_id", [F.desc("similarity"), F.asc("similar_book_id")], k)
    return best.select("book_id", "rank", "similar_book_id", "n_common", "similarity")


def explained_recommendations(interactions: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best books that are not on the shelf yet, each with the enjoyed book that speaks for it most.

    A candidate is listed in ``similar`` for a book that the user enjoyed. Its
    ``score`` adds up the similarities of all such books, and ``because_book_id``
    is the most similar one. Ties go to the smaller id. Needs no fitted model, so
    users with few ratings are served too.
    """
    best = F.min(F.struct((-F.col("similarity")).alias("s"), F.col("book_id").alias("id"))).alias("best")
    candidates = (
        enjoyed_pairs(interactions)
        .join(similar, "book_id")
        .groupBy("user_id", "similar_book_id")
        .agg(F.round(F.sum("similarity"), 9).alias("score"), best)
        .select("user_id", F.col("similar_book_id").alias("book_id"), F.col("best.id").alias("because_book_id"), "score")
        .join(interactions.select("user_id", "book_id"), ["user_id", "book_id"], "left_anti")
    )
    chosen = first_rows(candidates, "user_id", [F.desc("score"), F.asc("book_id")], k)
    return chosen.select("user_id", "rank", "book_id", "because_book_id", "score")

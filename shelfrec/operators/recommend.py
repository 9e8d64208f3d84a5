"""Top-k recommendation from factor tables, and list reshaping.

Exact top-k over every book is a user × book scoring problem. It runs as one
Spark job in bounded memory per task:

1. Users are hashed into blocks of about ``users_per_block``.
2. Books are packed, a few thousand of similar vector length to a row, and every
   such row is routed to every user block (through ``explode``); books that a
   user must not see are routed to that user's block too. Each block is one
   partition, sorted so that a task sees its users first, then the excluded pairs,
   then the books as a stream of Arrow batches, longest vectors first.
3. A vectorised pandas function scores each incoming batch of books against
   the block's users with one matrix product and folds it into a running
   top-k per user. Scores and ids are packed into one 64-bit key (score
   first, then the smaller id), so ties always go to the smaller book id and
   the cut at k is exact. Users whose k-th score no remaining book can reach are
   not scored any further, and packs that can't change a user's list are skipped.

A task therefore holds one block's users, their running top-k and one batch
of books; the book table is streamed, never collected. Shuffle volume is the
book table times the number of user blocks, plus the users once.

For a fitted MLlib model, ``recommend_from_model`` uses the model's own
blocked ``recommendForAllUsers`` / ``recommendForUserSubset``.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.functions import topk_kernel
from shelfrec.functions.columns import dot
from shelfrec.functions.topk_kernel import KIND_ITEM, KIND_SEEN, KIND_USER

FLAT_RECS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("score", T.FloatType()),
    ]
)

# Ranked rows with what the search knows about them: how many books were scored for
# the user, and whether this one is certain to be among the user's k best.
SEARCH_SCHEMA = T.StructType(
    FLAT_RECS_SCHEMA.fields + [T.StructField("n_scored", T.LongType()), T.StructField("certain", T.BooleanType())]
)

cloudpickle.register_pickle_by_value(topk_kernel)


# Smallest user block worth its own copy of the book stream, and the largest; a list of 500
# books takes 4 kB, so a task of the largest keeps about 130 MB.
MIN_USERS_PER_BLOCK, MAX_USERS_PER_BLOCK = 256, 32_768
# Books that one task packs.
BOOKS_PER_PACKER = 200_000
# Books of an exact search are packed by length, in so many steps for each doubling of its square, then by vector.
LENGTH_STEPS = 8


def block_count(n_users: int, n_items: int, k: int, users_per_block: int, parallelism: int) -> int:
    """User blocks for the blocked top-k.

    Enough blocks to bound a task's memory (``users_per_block`` users), and
    beyond that enough to give every core a task, but only while blocks keep
    ``MIN_USERS_PER_BLOCK`` users and while the copies of the book table sent
    to the blocks (books × blocks rows) stay below the output itself
    (users × k rows).
    """
    by_memory = math.ceil(n_users / users_per_block)
    by_cores = min(
        parallelism,
        math.ceil(n_users / MIN_USERS_PER_BLOCK),
        math.ceil(n_users * k / max(n_items, 1)),
    )
    return max(1, by_memory, by_cores)


def top_k_by_dot(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 500,
    exclude: DataFrame | None = None,
    users: DataFrame | None = None,
    users_per_block: int = MAX_USERS_PER_BLOCK,
    user_chunk: int = 512,
    certain_share: float = 1.0,
    schema: T.StructType = FLAT_RECS_SCHEMA,
) -> DataFrame:
    """Exact top-k books per user by dot product, as flat ranked rows.

    ``user_factors`` / ``item_factors``: ``id, features``. ``exclude``:
    optional ``user_id, book_id`` pairs a user must not be recommended; they
    are removed before the cut, so lists are filled from eligible books.
    ``users``: optional ``user_id`` subset; only those users are scored.
    Output: ``user_id, rank, book_id, score`` with ``rank`` 1…min(k, eligible
    books), scores never rising with rank, ties to the smaller ``book_id``.

    With ``certain_share`` below 1 a user's search ends as soon as that share of
    the list is certain; other entries may be close misses. ``SEARCH_SCHEMA`` adds
    what was scored and what is certain.
    """
    uf = user_factors.select(F.col("id").cast("bigint").alias("id"), F.col("features"))
    if users is not None:
        uf = uf.join(users.select(F.col("user_id").alias("id")).distinct(), on="id", how="left_semi")
    n_users, n_items = uf.count(), item_factors.count()
    n_blocks = block_count(n_users, n_items, k, users_per_block, uf.sparkSession.sparkContext.defaultParallelism)
    block_of = F.pmod(F.xxhash64(F.col("_uid")), F.lit(n_blocks)).cast("int")
    elements = [df.schema["features"].dataType.elementType for df in (uf, item_factors)]
    single = all(e == T.FloatType() for e in elements)  # half the shuffle, and nothing is lost
    farr = T.ArrayType(T.FloatType() if single else T.DoubleType())

    user_rows = uf.select(
        F.col("id").alias("_uid"),
        F.lit(None).cast("bigint").alias("_iid"),
        F.col("features").cast(farr).alias("_f"),
    ).withColumn("_block", block_of).withColumn("_kind", F.lit(KIND_USER))
    books = item_factors.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast(farr).alias("features"))
    books = books.repartition(max(1, math.ceil(n_items / BOOKS_PER_PACKER)), "id")
    exact = certain_share >= 1
    if exact:  # packs of similar books are ruled out together
        books = books.sortWithinPartitions(F.floor(LENGTH_STEPS * F.log2(dot("features", "features"))), "features", "id")
    item_rows = (
        books.mapInPandas(partial(topk_kernel.pack_items, in_order=exact), "_packed binary, _length double")
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("_kind", F.lit(KIND_ITEM))
    )
    parts = [user_rows, item_rows]
    if exclude is not None:
        seen = (
            exclude.select(F.col("user_id").cast("bigint").alias("_uid"), F.col("book_id").cast("bigint").alias("_iid"))
            .where(F.col("_uid").isNotNull() & F.col("_iid").isNotNull())
            .distinct()
            .join(uf.select(F.col("id").alias("_uid")), on="_uid", how="left_semi")
        )
        parts.append(
            seen.select("_uid", "_iid", F.lit(None).cast(farr).alias("_f"))
            .withColumn("_block", block_of)
            .withColumn("_kind", F.lit(KIND_SEEN))
        )
    return rank_routed_rows(parts, k, n_blocks, user_chunk, certain_share, schema)


ROUTED_COLUMNS = ["_block", "_kind", "_uid", "_iid", "_f", "_packed"]


def rank_routed_rows(
    parts: list[DataFrame],
    k: int,
    n_partitions: int,
    user_chunk: int = 512,
    certain_share: float = 1.0,
    schema: T.StructType = FLAT_RECS_SCHEMA,
) -> DataFrame:
    """Run the vectorised running top-k over rows already assigned to blocks.

    Each part has ``_block, _kind`` and what it needs of ``_uid, _iid, _f``: users
    (kind 0), excluded pairs (kind 1) and items (kind 2). Items may also come packed,
    as ``_packed`` with the squared length of their longest vector. Rows are dealt to
    partitions by block and sorted so each block arrives as users, exclusions, then items by falling
    length of their vectors. Output: each user's best ``k`` items of its block.
    """
    routed = parts[0].withColumns({"_packed": F.lit(None).cast("binary"), "_length": F.lit(None).cast("double")})
    for p in parts[1:]:
        routed = routed.unionByName(p, allowMissingColumns=True)
    length = F.coalesce("_length", F.when(F.col("_kind") == KIND_ITEM, dot("_f", "_f")))
    n_partitions = max(1, n_partitions)
    placed = routed.withColumn("_length", length).repartitionById(n_partitions, F.pmod("_block", F.lit(n_partitions)).cast("int"))
    ordered = placed.sortWithinPartitions("_block", "_kind", F.desc("_length")).select(*ROUTED_COLUMNS)
    return ordered.mapInPandas(topk_kernel.block_top_k(k, user_chunk, certain_share, tuple(schema.names)), schema)


def recommend_from_model(model, k: int = 500, users: DataFrame | None = None, user: str = "user_id", item: str = "book_id") -> DataFrame:
    """Flat ``user_id, rank, book_id, score`` rows from a fitted ALS model."""
    if users is None:
        nested = model.recommendForAllUsers(k)
    else:
        nested = model.recommendForUserSubset(users.select(F.col(user).cast("int").alias(user)), k)
    return explode_recommendations(
        nested.select(
            F.col(user).cast("bigint").alias("user_id"),
            F.transform(
                "recommendations",
                lambda r: F.struct(r[item].cast("bigint").alias("book_id"), r["rating"].alias("rating")),
            ).alias("recommendations"),
        )
    )


def nest_recommendations(flat: DataFrame) -> DataFrame:
    """Flat ranked rows → ``user_id, recommendations ARRAY<STRUCT<book_id, rating>>``."""
    return flat.groupBy("user_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "book_id", "score"))),
            lambda r: F.struct(r["book_id"].alias("book_id"), r["score"].alias("rating")),
        ).alias("recommendations")
    )


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """Nested lists → ``user_id, rank, book_id, score`` with 1-based rank."""
    return nested.select(
        "user_id", F.posexplode("recommendations").alias("_pos", "_rec")
    ).select(
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.book_id").alias("book_id"),
        F.col("_rec.rating").cast("float").alias("score"),
    )


def rec_item_ids(nested: DataFrame) -> DataFrame:
    """``user_id, book_ids``: each list's book ids in list order."""
    return nested.select("user_id", F.col("recommendations.book_id").alias("book_ids"))


def round_rec_scores(nested: DataFrame, scale: int = 0) -> DataFrame:
    """Round the score inside every list entry; ids and order unchanged."""
    return nested.select(
        "user_id",
        F.transform(
            "recommendations",
            lambda r: r.withField("rating", F.round(r["rating"].cast("double"), scale).cast("float")),
        ).alias("recommendations"),
    )


def recommendations_preview(flat: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` rows in (user_id, rank) order, for inspection."""
    return flat.orderBy("user_id", "rank").limit(n)


def user_recommendations(flat: DataFrame, user_id: int) -> DataFrame:
    """One user's ranked rows."""
    return flat.where(F.col("user_id") == F.lit(user_id)).orderBy("rank")


def with_refs(flat: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Replace numeric ids by external references."""
    return (
        flat.join(user_map.select("user_id", "user_ref"), on="user_id", how="left")
        .join(book_map.select("book_id", "book_ref"), on="book_id", how="left")
        .select("user_ref", "rank", "book_ref", "score")
    )


def rerank(flat_candidates: DataFrame, k: int) -> DataFrame:
    """Keep the best ``k`` rows per user and renumber ranks 1…k."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("book_id").asc())
    return (
        flat_candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "book_id", "score")
    )

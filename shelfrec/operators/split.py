"""Seeded train / validation / test splits and row numbering.

Split membership comes from a hash of the ids (``seeded_bucket``), so it does
not depend on partitioning, row order or reruns, and copies of a row always
share a split.

Row numbering in a total order is done without a single-partition window:
rows are range-partitioned and sorted on the order key, each (partition,
group) pair gets a count, and a running total over that small table gives
each partition its offset. A group that holds a large share of all rows is
therefore spread over many tasks instead of being sorted by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.functions.columns import (
    DEFAULT_SPLIT_WEIGHTS,
    SPLIT_NAMES,
    seeded_bucket,
    split_label,
)
from shelfrec.sources.tables import INTERACTION_COLUMNS, materialize

ROW_ORDER = ("user_id", "book_id", "is_read", "rating", "is_reviewed")
USER_ROW_ORDER = ("book_id", "is_read", "rating", "is_reviewed")


def assign_row_split(
    df: DataFrame,
    seed: int = 45,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    key: Sequence[str] = ("user_id", "book_id"),
    split_col: str = "split",
) -> DataFrame:
    """Label each row train/validation/test by a seeded hash of its ids."""
    return df.withColumn(split_col, split_label(seeded_bucket(seed, *key), weights))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    out: str = "row_num",
) -> DataFrame:
    """Number rows 1, 2, … in ``order`` (ascending, NULLs first), per ``group``.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)``
    but distributed: the sort is a range-partitioned sort over the whole key,
    so neither an empty ``group`` nor a hot group funnels rows into one task.
    The sorted rows are written once with their partition id and position,
    so the counts and the numbering read the same values.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    sorted_rows = materialize(
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    gnames = [f"_g{i}" for i in range(len(group))]
    counts = (
        sorted_rows.groupBy("_pid", *group)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
        .select(F.col("_pid").alias("_opid"), *[F.col(g).alias(n) for g, n in zip(group, gnames)], "_n", "_first")
    )
    w = Window.partitionBy(*gnames).orderBy("_opid") if group else Window.orderBy("_opid")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(group, gnames)]
    joined = sorted_rows.join(offsets, on=cond, how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(out),
    )


def holdout_half(
    held_out: DataFrame,
    scope: str = "global",
    group: Sequence[str] = (),
    role_col: str = "role",
) -> DataFrame:
    """Number held-out rows and mark odd ones 'train', even ones 'held_out'.

    ``scope='global'`` numbers across all users at once in
    (user_id, book_id, is_read, rating, is_reviewed) order; ``scope='user'``
    restarts the numbering for every user in (book_id, …) order. ``group``
    numbers independent sets (such as validation and test) separately.
    """
    if scope == "global":
        numbered = number_rows(held_out, ROW_ORDER, group=group)
    elif scope == "user":
        numbered = number_rows(held_out, USER_ROW_ORDER, group=(*group, "user_id"))
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return numbered.withColumn(
        role_col, F.when(F.col("row_num") % 2 == 1, F.lit("train")).otherwise(F.lit("held_out"))
    )


def return_half_to_train(split_rows: DataFrame, scope: str = "global") -> DataFrame:
    """Move odd-numbered validation and test rows to train.

    Validation and test are numbered separately. The result has the input
    columns with ``split`` rewritten; no row is added or lost.
    """
    train = split_rows.where(F.col("split") == "train")
    held = split_rows.where(F.col("split") != "train")
    halved = holdout_half(held, scope=scope, group=("split",)).select(
        *[c for c in split_rows.columns if c != "split"],
        F.when(F.col("role") == "train", F.lit("train")).otherwise(F.col("split")).alias("split"),
    )
    return train.unionByName(halved)


def assign_user_split(
    df: DataFrame,
    seed: int = 45,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
) -> DataFrame:
    """Split users (not rows) 60/20/20; held-out users return half to train.

    A user's bucket hashes ``'seed:user_id'``. A validation or test user's
    rows are numbered in (book_id, is_read, rating, is_reviewed) order and
    the odd ones move to train, so every held-out user keeps training rows.
    """
    tagged = df.withColumn("split", split_label(seeded_bucket(seed, "user_id"), weights))
    return return_half_to_train(tagged, scope="user")


def prepared_split_rows(
    sampled: DataFrame,
    seed: int = 45,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    by: str = "row",
) -> DataFrame:
    """Five interaction columns plus ``split`` for already-sampled rows."""
    cols = [c for c in INTERACTION_COLUMNS if c in sampled.columns]
    base = sampled.select(*cols)
    if by == "row":
        return return_half_to_train(assign_row_split(base, seed, weights), scope="global")
    if by == "user":
        return assign_user_split(base, seed, weights)
    raise ValueError(f"unknown split mode {by!r}")


# The split of rows without a shelving day.
UNDATED = "undated"


def with_shelving_day(rows: DataFrame, shelf_dates: DataFrame) -> DataFrame:
    """Add ``shelved_on``, the first day on which the user shelved the book, or NULL."""
    first = shelf_dates.groupBy("user_id", "book_id").agg(F.min("shelved_on").alias("shelved_on"))
    return rows.join(first, ["user_id", "book_id"], "left").select(*rows.columns, "shelved_on")


def assign_time_split(dated: DataFrame, weights: Sequence[int] = (3, 1, 1)) -> DataFrame:
    """Add ``split`` by ``shelved_on``: a day's split depends on the share of rows that are older.

    ``weights`` are whole parts for train, validation and test. Rows without a
    day are ``undated``. There is one count for each day, so numbering days in
    one task and sending them to all tasks stays small.
    """
    days = dated.where("shelved_on IS NOT NULL").groupBy("shelved_on").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.orderBy("shelved_on")
    earlier = F.coalesce(F.sum("_n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * sum(weights)
    total = F.sum("_n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    train, validation, test = SPLIT_NAMES
    label = (
        F.when(earlier < total * weights[0], F.lit(train))
        .when(earlier < total * (weights[0] + weights[1]), F.lit(validation))
        .otherwise(F.lit(test))
    )
    labelled = days.select("shelved_on", label.alias("split"))
    return dated.join(F.broadcast(labelled), "shelved_on", "left").select(
        *dated.columns, F.coalesce("split", F.lit(UNDATED)).alias("split")
    )


def holdout_items(
    rows: DataFrame,
    fraction: float = 0.1,
    seed: int = 45,
    item: str = "book_id",
    role_col: str = "role",
) -> DataFrame:
    """Withhold every row of a seeded share of the items from training.

    A book is withheld when the bucket of ``'seed:book_id'`` falls below
    ``fraction`` of the bucket range; rows with a NULL book are dropped.
    """
    threshold = int(round(fraction * 10000))
    return rows.where(F.col(item).isNotNull()).withColumn(
        role_col,
        F.when(seeded_bucket(seed, item) < threshold, F.lit("withheld")).otherwise(F.lit("train")),
    )

"""Non-negative matrix factorisation with MLlib ALS, and grid tuning.

The model minimises Σ(r − x·y)² + λ(Σ n_u‖x_u‖² + Σ n_b‖y_b‖²) with
x, y ≥ 0 and no bias terms (MLlib's weighted-λ ALS). Training is MLlib's
blocked ALS; this module prepares the input, fixes the seed, and exposes the
learned factors as plain tables (``id BIGINT, features ARRAY<FLOAT>``) so
that scoring, top-k and metrics work the same for fitted and given factors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.operators.prepare import validate_training_ids
from shelfrec.operators.scoring import predict, rmse_by_group

# The tuning grid: ranks 10, 20, …, 90 and λ 0.05, 0.06, …, 0.14 (90 points).
MAIN_RANKS = (10, 20, 30, 40, 50, 60, 70, 80, 90)
MAIN_REG_PARAMS = (0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14)
# The cold-start grid: ranks 10, 15, …, 45 with the same λ values (80 points).
COLD_RANKS = (10, 15, 20, 25, 30, 35, 40, 45)

# Ratings per ALS block: the number of user and item blocks grows with the
# training set so that a block's ratings and the factors it receives stay a few
# hundred MB at most, and every core gets a block once there are enough ratings to
# share. Each factor is sent to all blocks that need it, so more blocks shuffle more.
# The limit holds from the final rank on; shorter factors leave room for more ratings.
RATINGS_PER_BLOCK = 4_000_000
MIN_RATINGS_PER_BLOCK = 10_000
USUAL_BLOCKS = 8

FINAL_RANK, FINAL_REG = 50, 0.09
COLD_RANK, COLD_REG = 10, 0.14


@dataclass
class Factors:
    """Learned (or given) factor tables of one model."""

    users: DataFrame
    items: DataFrame
    model: ALSModel | None = None

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """User and book factors."""
        return self.users, self.items

    def as_table(self) -> DataFrame:
        """``side, id, features`` with side 'user' or 'book'."""
        return self.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.items.select(F.lit("book").alias("side"), "id", "features")
        )


def als_estimator(
    rank: int = FINAL_RANK,
    reg_param: float = FINAL_REG,
    max_iter: int = 10,
    seed: int = 42,
    implicit: bool = False,
    alpha: float = 1.0,
    rating: str = "rating",
    blocks: int = 10,
) -> ALS:
    """A seeded, non-negative MLlib ALS estimator on user_id / book_id."""
    return ALS(
        rank=rank,
        regParam=reg_param,
        maxIter=max_iter,
        seed=seed,
        nonnegative=True,
        implicitPrefs=implicit,
        alpha=alpha,
        userCol="user_id",
        itemCol="book_id",
        ratingCol=rating,
        coldStartStrategy="nan",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )


def training_input(rows: DataFrame, rating: str = "rating") -> DataFrame:
    """Cast validated rows to the integer ids and float ratings ALS expects."""
    return rows.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("book_id").cast("int").alias("book_id"),
        F.col(rating).cast("float").alias(rating),
    )


def factors_of(model: ALSModel) -> Factors:
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    return Factors(users, items, model)


def release(factors: Factors) -> None:
    """Free what a fitted model keeps in the executors' storage.

    MLlib persists the rows behind a model's factor tables and of some steps on
    the way, not the tables, so ``unpersist`` on those has no effect. The factors
    can't be read afterwards without fitting again.
    """
    waiting = [t._jdf.queryExecution().toRdd() for t in (factors.model.userFactors, factors.model.itemFactors)]
    seen = set()
    while waiting:
        rows = waiting.pop()
        if rows.id() in seen:
            continue
        seen.add(rows.id())
        name = rows.name() or ""
        if name == "ratingBlocks":  # the training rows lie behind these
            continue
        if name.startswith(("userFactors", "itemFactors")) and rows.getStorageLevel().isValid():
            rows.unpersist(False)
        parents = rows.dependencies()
        waiting += [parents.apply(i).rdd() for i in range(parents.size())]


def block_count(train: DataFrame, rank: int = FINAL_RANK) -> int:
    """ALS blocks for a training set and the length of its factors.

    Up to ``USUAL_BLOCKS`` while blocks keep ``MIN_RATINGS_PER_BLOCK`` ratings,
    more when blocks would exceed ``RATINGS_PER_BLOCK``, or as many times that as
    ``rank`` is below the final one: their factors take the same room. Starting
    factors depend on the blocks, so their number follows from the data alone:
    the same rows and seed give the same model on any cluster.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows: the model needs at least one rating with valid ids")
    most = RATINGS_PER_BLOCK * max(1.0, FINAL_RANK / rank)
    return max(min(USUAL_BLOCKS, math.ceil(n / MIN_RATINGS_PER_BLOCK)), math.ceil(n / most))


def als_fit(
    train: DataFrame,
    rank: int = FINAL_RANK,
    reg_param: float = FINAL_REG,
    max_iter: int = 10,
    seed: int = 42,
    implicit: bool = False,
    alpha: float = 1.0,
    rating: str = "rating",
    blocks: int | None = None,
) -> Factors:
    """Fit non-negative ALS on rows whose ids were already validated.

    ``blocks`` defaults to a count derived from the number of ratings, so a
    small sample is not spread over a hundred tiny tasks per iteration.
    """
    if blocks is None:
        blocks = block_count(train, rank)
    est = als_estimator(rank, reg_param, max_iter, seed, implicit, alpha, rating, blocks)
    return factors_of(est.fit(training_input(train, rating)))


def checked_fit(train_rows: DataFrame, **kwargs) -> tuple[Factors, DataFrame]:
    """Validate ids, then fit on accepted rows; returns (factors, rejected)."""
    accepted, rejected = validate_training_ids(train_rows)
    return als_fit(accepted, **kwargs), rejected


def grid_points(ranks: Sequence[int], reg_params: Sequence[float]) -> list[tuple[int, float]]:
    return [(int(r), round(float(l), 2)) for r in ranks for l in reg_params]


def _grid_row(
    train: DataFrame,
    held_out: DataFrame,
    point: tuple[int, float],
    max_iter: int,
    seed: int,
    blocks: int,
) -> dict:
    rank, reg = point
    f = als_fit(train, rank=rank, reg_param=reg, max_iter=max_iter, seed=seed, blocks=blocks)
    scored = predict(held_out, f.users, f.items)
    stats = {r["split"]: r["rmse"] for r in rmse_by_group(scored, "split").collect()}
    release(f)
    return {"rank": rank, "reg_param": reg, "val_rmse": stats.get("validation"), "test_rmse": stats.get("test")}


def grid_search(
    train: DataFrame,
    held_out: DataFrame,
    points: Iterable[tuple[int, float]],
    max_iter: int = 10,
    seed: int = 42,
    parallelism: int = 1,
) -> list[dict]:
    """Fit every grid point on ``train``; RMSE of raw predictions per split.

    ``held_out`` carries a ``split`` column ('validation' / 'test'). Each fit
    is a distributed job; ``parallelism`` > 1 submits several fits at once,
    which keeps a large cluster busy when the sample is small. Returns one
    small dict per point (the metrics table is the only thing collected).
    """
    points = list(points)
    blocks = block_count(train)
    if parallelism <= 1:
        return [_grid_row(train, held_out, p, max_iter, seed, blocks) for p in points]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda p: _grid_row(train, held_out, p, max_iter, seed, blocks), points))


def select_best(results: DataFrame, metric: str = "val_rmse", higher_is_better: bool = False) -> DataFrame:
    """The grid row with the best metric; ties go to smaller rank, then λ."""
    order = F.col(metric).desc_nulls_last() if higher_is_better else F.col(metric).asc_nulls_last()
    return results.orderBy(order, F.col("rank").asc(), F.col("reg_param").asc()).limit(1)

"""Training, tuning, recommendation and evaluation jobs.

Splits come from ``preparation.prepare`` (written and read back, so a fit
starts from a short lineage). Training rows are validated before every fit
and the rejected ones saved to a quarantine table. The split tables are
persisted while a grid runs and released afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.operators import model as mdl
from shelfrec.operators.catalog import (
    implicit_strength,
    latest_review_versions,
    ratings_from_reviews,
    review_interaction_signal,
)
from shelfrec.operators.metrics import mean_average_precision
from shelfrec.operators.prepare import validate_training_ids
from shelfrec.operators.profile import describe_splits
from shelfrec.operators.recommend import top_k_by_dot
from shelfrec.operators.scoring import constant_rmse, mean_rating, predict, rmse_by_group, round_predictions
from shelfrec.plans.preparation import PreparedSplits, prepare, raw_interactions
from shelfrec.sources.tables import persist, read_table, write_parquet

GRID_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("val_rmse", T.DoubleType()),
        T.StructField("test_rmse", T.DoubleType()),
    ]
)

# Concurrent fits during a grid search; each fit is itself distributed.
GRID_PARALLELISM = 4


def fit_train(p: PreparedSplits, rank: int, reg_param: float, quarantine: str = "quarantine", **kwargs) -> mdl.Factors:
    """Validate ids of the train split, quarantine rejects, fit on the rest.

    Rejected rows are written to ``<splits folder>/<quarantine>``, a new
    folder; nothing already there is replaced.
    """
    factors, rejected = mdl.checked_fit(p.frame("train"), rank=rank, reg_param=reg_param, **kwargs)
    write_parquet(rejected, f"{p.path}/{quarantine}")
    return factors


def save_factors(factors: mdl.Factors, out_dir: str) -> mdl.Factors:
    """Write the user and book factor tables and return them read back."""
    spark = factors.users.sparkSession
    write_parquet(factors.users, f"{out_dir}/user_factors")
    write_parquet(factors.items, f"{out_dir}/book_factors")
    return mdl.Factors(
        spark.read.parquet(f"{out_dir}/user_factors"), spark.read.parquet(f"{out_dir}/book_factors"), factors.model
    )


def als_fit(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """Fit the final model (rank 50, λ 0.09) on train; save and return the factors."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    f = save_factors(fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG), p.path)
    return f.as_table()


def evaluate(p: PreparedSplits, factors: mdl.Factors, k: int = 500) -> DataFrame:
    """Rounded RMSE on validation and test, and test MAP of top-k lists.

    Rows: ``split, metric, value, n_scored`` (for MAP, users averaged).
    """
    spark = p.rows.sparkSession
    scored = round_predictions(predict(p.held_out(), factors.users, factors.items))
    rm = rmse_by_group(scored, "split").select(
        "split", F.lit("rmse_rounded").alias("metric"), F.col("rmse").alias("value"), "n_scored"
    )
    scaffold = spark.createDataFrame([("validation",), ("test",)], "split string")
    rm = scaffold.join(rm, on="split", how="left").select(
        "split",
        F.lit("rmse_rounded").alias("metric"),
        "value",
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
    )
    recs = top_k_by_dot(factors.users, factors.items, k)
    mp = mean_average_precision(recs, p.frame("test")).select(
        F.lit("test").alias("split"), F.lit("map").alias("metric"), F.col("map").alias("value"), F.col("n_users").alias("n_scored")
    )
    return rm.unionByName(mp)


def train_evaluate(spark: SparkSession, base_dir: str, modulus: int = 1, k: int = 500) -> DataFrame:
    """Fit at rank 50, λ 0.09 on train; rounded RMSE on validation and test; test MAP."""
    p = prepare(spark, base_dir, modulus)
    write_parquet(describe_splits(p.rows), f"{p.path}/profile")
    factors = fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG)
    save_factors(factors, p.path)
    result = evaluate(p, factors, k)
    write_parquet(result.coalesce(1), f"{p.path}/metrics")
    return spark.read.parquet(f"{p.path}/metrics")


@contextmanager
def validated_inputs(train_rows: DataFrame, held: DataFrame, quarantine_path: str):
    """Validated, persisted training rows and held-out rows for a run of fits.

    Rejected training rows are written to ``quarantine_path``; both inputs
    are released when the block ends, whatever happens inside it.
    """
    accepted, rejected = validate_training_ids(train_rows)
    write_parquet(rejected, quarantine_path)
    train, held = persist(accepted), persist(held)
    try:
        yield train, held
    finally:
        train.unpersist()
        held.unpersist()


def grid_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["rank"], float(r["reg_param"]), r["val_rmse"], r["test_rmse"]) for r in rows], GRID_SCHEMA
    )


def _grid(
    spark: SparkSession,
    p: PreparedSplits,
    points: list[tuple[int, float]],
    held: DataFrame,
    parallelism: int,
) -> DataFrame:
    with validated_inputs(p.frame("train"), held, f"{p.path}/quarantine") as (train, held_p):
        rows = mdl.grid_search(train, held_p, points, parallelism=parallelism)
    return grid_table(spark, rows)


def tune_als_grid(
    spark: SparkSession,
    base_dir: str,
    modulus: int = 1,
    ranks=mdl.MAIN_RANKS,
    reg_params=mdl.MAIN_REG_PARAMS,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """Validation and test RMSE of raw predictions at every grid point (90 fits)."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    return _grid(spark, p, mdl.grid_points(ranks, reg_params), p.held_out(), parallelism)


def tune_train_evaluate(
    spark: SparkSession,
    base_dir: str,
    modulus: int = 1,
    ranks=mdl.MAIN_RANKS,
    reg_params=mdl.MAIN_REG_PARAMS,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """The grid, the best point by validation RMSE, a refit and final metrics."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    grid = _grid(spark, p, mdl.grid_points(ranks, reg_params), p.held_out(), parallelism)
    best = mdl.select_best(grid).first()
    factors = fit_train(p, int(best["rank"]), float(best["reg_param"]), quarantine="quarantine_refit")
    ev = {(r["split"], r["metric"]): r["value"] for r in evaluate(p, factors).collect()}
    rows = [
        ("chosen_rank", float(best["rank"])),
        ("chosen_reg_param", float(best["reg_param"])),
        ("val_rmse_rounded", ev.get(("validation", "rmse_rounded"))),
        ("test_rmse_rounded", ev.get(("test", "rmse_rounded"))),
        ("test_map", ev.get(("test", "map"))),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def tune_als_grid_map(
    spark: SparkSession,
    base_dir: str,
    modulus: int = 100,
    ranks=mdl.MAIN_RANKS,
    reg_params=mdl.MAIN_REG_PARAMS,
    k: int = 500,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """Validation MAP of top-k lists at every grid point, best point flagged."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    with validated_inputs(p.frame("train"), p.frame("validation"), f"{p.path}/quarantine") as (train, val):
        blocks = mdl.block_count(train)

        def one(point):
            rank, reg = point
            f = mdl.als_fit(train, rank=rank, reg_param=reg, blocks=blocks)
            m = mean_average_precision(top_k_by_dot(f.users, f.items, k), val).first()
            mdl.release(f)
            return (rank, float(reg), m["map"])

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, mdl.grid_points(ranks, reg_params)))
    grid = spark.createDataFrame(rows, "rank int, reg_param double, val_map double")
    best = mdl.select_best(grid, "val_map", higher_is_better=True).select("rank", "reg_param").withColumn("best", F.lit(True))
    return grid.join(best, on=["rank", "reg_param"], how="left").select(
        "rank", "reg_param", "val_map", F.coalesce(F.col("best"), F.lit(False)).alias("best")
    )


def recommend_all_users(spark: SparkSession, base_dir: str, modulus: int = 100, k: int = 500) -> DataFrame:
    """Top-k books for every trained user from the final model, saved as a table."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    factors = save_factors(fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG), p.path)
    write_parquet(top_k_by_dot(factors.users, factors.items, k), f"{p.path}/recommendations")
    return spark.read.parquet(f"{p.path}/recommendations")


def global_mean_baseline(spark: SparkSession, base_dir: str, modulus: int = 1) -> DataFrame:
    """RMSE of predicting train's mean rating for every held-out row."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    mean = mean_rating(p.frame("train"))
    scaffold = spark.createDataFrame([("validation",), ("test",)], "split string")
    got = constant_rmse(p.held_out(), mean)
    return scaffold.join(got, on="split", how="left").select(
        "split",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(mean).cast("double").alias("train_mean"),
        "rmse",
    )


def sample_ladder_evaluate(
    spark: SparkSession, base_dir: str, moduli=(100, 20, 4, 1), k: int = 500
) -> DataFrame:
    """Preparation and final evaluation on growing user samples."""
    rows = []
    for m in moduli:
        p = prepare(spark, base_dir, m)
        counts = {r["stage"]: r["n_rows"] for r in p.counts.collect()}
        n_users = p.rows.select("user_id").distinct().count()
        factors = fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG)
        ev = {(r["split"], r["metric"]): r["value"] for r in evaluate(p, factors, k).collect()}
        rows.append(
            (
                int(m),
                int(n_users),
                int(counts["train"]),
                int(counts["validation"]),
                int(counts["test"]),
                ev.get(("validation", "rmse_rounded")),
                ev.get(("test", "rmse_rounded")),
                ev.get(("test", "map")),
            )
        )
    return spark.createDataFrame(
        rows,
        "modulus int, n_users bigint, n_train bigint, n_validation bigint, n_test bigint, "
        "val_rmse_rounded double, test_rmse_rounded double, test_map double",
    )


def implicit_als(spark: SparkSession, base_dir: str, modulus: int = 100, k: int = 500, alpha: float = 1.0) -> DataFrame:
    """Implicit-feedback factors from shelf strength vs the explicit model, by test MAP."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    users = p.rows.select("user_id").distinct()
    held_pairs = p.held_out().select("user_id", "book_id").where(F.col("book_id").isNotNull()).distinct()
    strength = (
        implicit_strength(raw_interactions(spark, base_dir))
        .join(users, on="user_id", how="left_semi")
        .join(held_pairs, on=["user_id", "book_id"], how="left_anti")
    )
    accepted, _ = validate_training_ids(strength, "user_id", "book_id")
    implicit = mdl.als_fit(
        accepted, rank=mdl.FINAL_RANK, reg_param=mdl.FINAL_REG, implicit=True, alpha=alpha, rating="strength"
    )
    explicit = fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG)
    test = p.frame("test")
    out = []
    for name, f in (("implicit", implicit), ("explicit", explicit)):
        m = mean_average_precision(top_k_by_dot(f.users, f.items, k), test).first()
        out += [(name, "map", m["map"]), (name, "n_users", float(m["n_users"]))]
    return spark.createDataFrame(out, "model string, metric string, value double")


def next_books(spark: SparkSession, base_dir: str, k: int = 10, rank: int = 10, max_iter: int = 5) -> DataFrame:
    """Which ``k`` books should each user read next?

    Rated rows of active users, the seeded 60/20/20 row split, a small
    non-negative model fitted on train, and each trained user's ``k`` best
    books as ranked rows. Books already on the user's shelf, read or not, are
    left out. No user sampling, so every active user is served.
    """
    p = prepare(spark, base_dir, modulus=1, count_stages=False)
    factors = fit_train(p, rank, mdl.COLD_REG, max_iter=max_iter)
    shelved = raw_interactions(spark, base_dir).select("user_id", "book_id")
    return top_k_by_dot(factors.users, factors.items, k, exclude=shelved)


def review_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each user's newest reviews say about a book, under numeric ids."""
    latest = latest_review_versions(read_table(spark, base_dir, "reviews"))
    return review_interaction_signal(latest, read_table(spark, base_dir, "user_map"), read_table(spark, base_dir, "book_map"))


def review_augmented_als(spark: SparkSession, base_dir: str, modulus: int = 1, k: int = 500) -> DataFrame:
    """Does the review feed improve the explicit model?

    Unrated shelvings that the user reviewed with 1–5 stars become extra
    training ratings (held-out pairs excluded). The plain and the augmented
    model (rank 50, λ 0.09) are scored on the same test rows (those both can
    score): rounded RMSE, MAP of top-k lists, and the number of training rows.
    Output rows ``model, metric, value``.
    """
    p = prepare(spark, base_dir, modulus, count_stages=False)
    signal = review_signal(spark, base_dir)
    held_pairs = p.held_out().select("user_id", "book_id")
    extra = ratings_from_reviews(raw_interactions(spark, base_dir), signal, p.frame("train"), held_pairs)
    train = p.frame("train").select("user_id", "book_id", "rating")
    augmented = train.unionByName(extra)
    test = p.frame("test")
    out = []
    fits = {}
    for name, rows in (("plain", train), ("review_augmented", augmented)):
        accepted, _ = validate_training_ids(rows)
        accepted = persist(accepted)
        fits[name] = (mdl.als_fit(accepted, rank=mdl.FINAL_RANK, reg_param=mdl.FINAL_REG), accepted.count())
        accepted.unpersist()
    common = test
    for f, _ in fits.values():
        common = common.join(f.users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(
            f.items.select(F.col("id").alias("book_id")), "book_id", "left_semi"
        )
    common = persist(common)
    for name, (f, n_train) in fits.items():
        r = rmse_by_group(round_predictions(predict(common, f.users, f.items)), None).first()
        m = mean_average_precision(top_k_by_dot(f.users, f.items, k), test).first()
        out += [
            (name, "test_rmse_rounded", r["rmse"]),
            (name, "n_scored", float(r["n_scored"])),
            (name, "test_map", m["map"]),
            (name, "n_train", float(n_train)),
        ]
    common.unpersist()
    return spark.createDataFrame(out, "model string, metric string, value double")

"""Grids by ranking, growing samples, released factors and the implicit model."""

from pyspark.sql import functions as F

from shelfrec.operators import model as mdl
from shelfrec.operators.catalog import implicit_strength
from shelfrec.operators.recommend import top_k_by_dot
from shelfrec.plans import modeling
from shelfrec.plans.preparation import prepare
from shelfrec.sources.tables import INTERACTIONS_SCHEMA


def test_the_best_grid_point_has_the_highest_precision(spark, small_dir):
    rows = modeling.tune_als_grid_map(spark, small_dir, modulus=1, ranks=(4, 8), reg_params=(0.05, 0.5), k=50).collect()
    assert len(rows) == 4 and all(0 <= r["val_map"] <= 1 for r in rows)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["val_map"] == max(r["val_map"] for r in rows)


def test_larger_samples_hold_more_users_and_rows(spark, small_dir):
    small, whole = sorted(modeling.sample_ladder_evaluate(spark, small_dir, moduli=(4, 1), k=20).collect(), key=lambda r: r["n_users"])
    assert (small["modulus"], whole["modulus"]) == (4, 1)
    counts = {r["split"]: r["count"] for r in prepare(spark, small_dir, 1).rows.groupBy("split").count().collect()}
    assert (whole["n_train"], whole["n_validation"], whole["n_test"]) == (counts["train"], counts["validation"], counts["test"])
    assert small["n_train"] < whole["n_train"] and 0 < whole["test_rmse_rounded"] < 2


def test_a_grid_leaves_nothing_in_storage(spark):
    rows = spark.range(3000).select((F.col("id") % 50).alias("user_id"), (F.col("id") % 71).alias("book_id"), (F.col("id") % 5 + 1).alias("rating"))
    held_out = rows.limit(100).withColumn("split", F.lit("test"))
    stored = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = stored()
    found = mdl.grid_search(rows, held_out, [(2, 0.1), (3, 0.1), (4, 0.1)], parallelism=2)
    assert all(r["test_rmse"] > 0 for r in found)
    assert stored() <= before


def test_implicit_model_learns_from_unrated_shelvings(spark):
    # Two groups of readers who shelve without rating; each misses one book of the own group.
    rows = [
        (u, b, 1, 0, 0) for u in range(40) for b in range(30) if b % 2 == u % 2 and b // 2 != u % 15
    ]
    strength = implicit_strength(spark.createDataFrame(rows, INTERACTIONS_SCHEMA))
    f = mdl.als_fit(strength, rank=4, reg_param=0.05, implicit=True, alpha=10.0, rating="strength")
    shelved = spark.createDataFrame([r[:2] for r in rows], "user_id long, book_id long")
    first = top_k_by_dot(f.users, f.items, 1, exclude=shelved).collect()
    assert len(first) == 40
    assert all(r["book_id"] % 2 == r["user_id"] % 2 and r["book_id"] // 2 == r["user_id"] % 15 for r in first)


def test_large_training_sets_keep_few_blocks(spark):
    assert mdl.block_count(spark.range(16_000_000)) == mdl.USUAL_BLOCKS  # each factor is sent to every block that needs it
    assert mdl.block_count(spark.range(36_000_001)) == 10
    assert mdl.block_count(spark.range(36_000_001), rank=mdl.COLD_RANK) == mdl.USUAL_BLOCKS  # short factors need less room

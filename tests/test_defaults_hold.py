"""Default settings on data that is awkward for them."""

import numpy as np
import pytest

from shelfrec.operators.model import block_count
from shelfrec.operators.recommend import top_k_by_dot
from shelfrec.plans import modeling, preparation
from shelfrec.sources.tables import INTERACTIONS_SCHEMA


def _factors(spark, rng, n, rank=16):
    return spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(n, rank)))], "id long, features array<float>")


def test_a_sample_without_active_users_gives_empty_splits(spark, tmp_path):
    one = spark.createDataFrame([(1, 2, 1, 5, 0)], INTERACTIONS_SCHEMA)
    one.write.parquet(str(tmp_path / "interactions.parquet"))
    assert preparation.prepare_splits(spark, str(tmp_path), 1).count() == 0
    assert preparation.stage_counts_job(spark, str(tmp_path), 1).count() == 7


def test_next_books_are_not_on_the_shelf_yet(spark, small_dir):
    lists = modeling.next_books(spark, small_dir).cache()
    shelf = spark.read.parquet(f"{small_dir}/interactions.parquet").select("user_id", "book_id")
    assert lists.join(shelf, ["user_id", "book_id"], "left_semi").count() == 0
    assert lists.groupBy("user_id").count().where("count <> 10").count() == 0


def test_model_blocks_follow_from_the_data_alone(spark):
    rows = spark.range(100_000)
    assert block_count(rows) == block_count(rows.repartition(17)) >= 1


def test_evaluation_covers_all_users(spark, small_dir):
    scored = {(r["split"], r["metric"]): r["n_scored"] for r in modeling.train_evaluate(spark, small_dir, k=10).collect()}
    tested = preparation.prepare(spark, small_dir, modulus=1).frame("test").select("user_id").distinct().count()
    assert scored["test", "map"] > 0.9 * tested
    assert scored["validation", "rmse_rounded"] > 0 and scored["test", "rmse_rounded"] > 0


@pytest.mark.parametrize("search", [modeling.tune_als_grid])
def test_grids_score_held_out_rows(spark, small_dir, search):
    rows = search(spark, small_dir, ranks=(5,), reg_params=(0.1,)).collect()
    assert all(r["val_rmse"] > 0 and r["test_rmse"] > 0 for r in rows)


def test_tuning_reports_errors_of_the_chosen_model(spark, small_dir):
    got = {r["metric"]: r["value"] for r in modeling.tune_train_evaluate(spark, small_dir, ranks=(5,), reg_params=(0.1,)).collect()}
    assert got["val_rmse_rounded"] > 0 and got["test_rmse_rounded"] > 0

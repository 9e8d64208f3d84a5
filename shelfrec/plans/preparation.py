"""Preparation jobs: clean, sample and split the shelf export.

Each job reads the tables under ``base_dir`` and returns a DataFrame. Jobs
that save tables write them to ``out_dir`` (by default a fresh folder under
the cluster's shared checkpoint folder) and return a DataFrame that reads
the written table back, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.functions.columns import is_rated
from shelfrec.operators import prepare as prep
from shelfrec.operators import split as sp
from shelfrec.operators.metrics import relevant_items
from shelfrec.operators.profile import describe_splits, stage_counts
from shelfrec.sources.tables import (
    INTERACTIONS_SCHEMA,
    materialize,
    new_run_dir,
    read_table,
    table_path,
    write_parquet,
)


def raw_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interactions table read with the declared five-column schema."""
    return spark.read.schema(INTERACTIONS_SCHEMA).parquet(table_path(base_dir, "interactions"))


def rated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.rating_filter(raw_interactions(spark, base_dir))


def active_rows(spark: SparkSession, base_dir: str, more_than: int = 10) -> DataFrame:
    return prep.active_user_rows(rated_rows(spark, base_dir), more_than)


def sampled_rows(spark: SparkSession, base_dir: str, modulus: int = 100, more_than: int = 10) -> DataFrame:
    """Rated rows of active users with ``user_id % modulus == 0``.

    Sampling whole users commutes with the per-user activity count, so the
    sample filter runs first and the activity count only scans sampled users.
    """
    rated = rated_rows(spark, base_dir)
    return prep.active_user_rows(prep.sample_users(rated, modulus), more_than)


# -- single-operator jobs -------------------------------------------------


def rating_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions that carry a star rating (rating not 0 and not NULL)."""
    return rated_rows(spark, base_dir)


def user_activity(spark: SparkSession, base_dir: str, more_than: int = 10) -> DataFrame:
    """Users with more than ``more_than`` rated rows and their counts."""
    return prep.user_activity(rated_rows(spark, base_dir), more_than)


def active_user_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated rows of users with more than 10 rated rows."""
    return active_rows(spark, base_dir)


def sample_users(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """All rated rows of active users whose id is divisible by ``modulus``."""
    return sampled_rows(spark, base_dir, modulus)


def users_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users ordered by the number of rated rows with a read flag."""
    return prep.users_by_activity(rated_rows(spark, base_dir))


def validate_training_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rated rows that cannot train the model, with the reason, saved to quarantine.

    Also writes ``counts`` (accepted and rejected rows, from one pass) beside
    the quarantine table.
    """
    out = out_dir or new_run_dir(spark, "quarantine")
    rated = rated_rows(spark, base_dir)
    _, rejected = prep.validate_training_ids(rated)
    write_parquet(rejected, f"{out}/rejected")
    reason = prep.rejection_reason()
    counts = rated.agg(
        F.count_if(reason.isNull()).alias("accepted"), F.count_if(reason.isNotNull()).alias("rejected")
    )
    write_parquet(counts.coalesce(1), f"{out}/counts")
    return spark.read.parquet(f"{out}/rejected")


def row_split_hash(spark: SparkSession, base_dir: str, seed: int = 45) -> DataFrame:
    """Active users' rated rows labelled train/validation/test by a seeded hash."""
    return sp.assign_row_split(active_rows(spark, base_dir), seed)


def number_rows_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users' rated rows numbered 1…n in one total order."""
    return sp.number_rows(active_rows(spark, base_dir), sp.ROW_ORDER)


def holdout_half_global(spark: SparkSession, base_dir: str, split: str = "validation") -> DataFrame:
    """Validation rows numbered globally; odd rows marked for train."""
    held = row_split_hash(spark, base_dir).where(F.col("split") == split).drop("split")
    return sp.holdout_half(held, scope="global")


def holdout_half_per_user(spark: SparkSession, base_dir: str, split: str = "validation") -> DataFrame:
    """Validation rows numbered within each user; odd rows marked for train."""
    held = row_split_hash(spark, base_dir).where(F.col("split") == split).drop("split")
    return sp.holdout_half(held, scope="user")


def split_by_user(spark: SparkSession, base_dir: str, seed: int = 45) -> DataFrame:
    """Users split 60/20/20; held-out users return half of their rows to train."""
    return sp.assign_user_split(active_rows(spark, base_dir), seed)


def holdout_items(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 45) -> DataFrame:
    """Active users' rated rows, with a seeded tenth of the books withheld."""
    return sp.holdout_items(active_rows(spark, base_dir), fraction, seed)


# -- the whole preparation ------------------------------------------------


def raw_rated_active_counts(raw: DataFrame, more_than: int = 10) -> dict[str, int]:
    """Raw, rated and active row counts from one scan.

    Rows are first reduced to per-user counts (combined map-side, so a hot
    user costs one partial row per task), then summed.
    """
    per_user = raw.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(is_rated("rating")).alias("n_rated")
    )
    active = F.col("user_id").isNotNull() & (F.col("n_rated") > more_than)
    row = per_user.agg(
        F.sum("n_raw").alias("raw"),
        F.sum("n_rated").alias("rated"),
        F.sum(F.when(active, F.col("n_rated")).otherwise(0)).alias("active"),
    ).first()
    return {k: int(row[k] or 0) for k in ("raw", "rated", "active")}


@dataclass
class PreparedSplits:
    rows: DataFrame
    counts: DataFrame
    path: str

    def frame(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split).drop("split")

    def held_out(self) -> DataFrame:
        return self.rows.where(F.col("split") != "train")


def prepare(
    spark: SparkSession,
    base_dir: str,
    modulus: int = 100,
    seed: int = 45,
    by: str = "row",
    out_dir: str | None = None,
    count_stages: bool = True,
) -> PreparedSplits:
    """Clean, sample and split interactions; save the sample and the splits.

    Writes ``sampled`` (the user sample), ``splits`` (partitioned by split,
    so each split is a directory) and ``stage_counts``. Returns the split
    rows read back from the written table.
    """
    out = out_dir or new_run_dir(spark, f"splits-m{modulus}")
    raw = raw_interactions(spark, base_dir)
    rated = prep.rating_filter(raw)
    sampled = prep.active_user_rows(prep.sample_users(rated, modulus))
    write_parquet(sampled, f"{out}/sampled")
    sampled_t = spark.read.parquet(f"{out}/sampled")
    rows = sp.prepared_split_rows(sampled_t, seed, by=by)
    write_parquet(rows, f"{out}/splits", partition_by=["split"])
    # The schema is declared because an empty sample leaves no file to read it from.
    split_t = spark.read.schema(rows.schema).parquet(f"{out}/splits").select(*INTERACTIONS_SCHEMA.names, "split")
    if count_stages:
        counts = raw_rated_active_counts(raw)
        counts["sampled"] = sampled_t.count()
        by_split = {r["split"]: r["n"] for r in split_t.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        for name in ("train", "validation", "test"):
            counts[name] = int(by_split.get(name, 0))
        counts_df = spark.createDataFrame(list(counts.items()), "stage string, n_rows bigint")
        write_parquet(counts_df.coalesce(1), f"{out}/stage_counts")
        counts_df = spark.read.parquet(f"{out}/stage_counts")
    else:
        counts_df = stage_counts({}, spark)
    return PreparedSplits(split_t, counts_df, out)


def prepare_by_time(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> PreparedSplits:
    """Split active users' ratings by shelving day: the first 60% of rows train, 20% validate, 20% test.

    Whole days go to one split, and no held-out row returns to train. Writes
    ``splits`` (a folder for each split, and one for rows without a day) and
    ``split_counts``.
    """
    out = out_dir or new_run_dir(spark, "splits-by-time")
    dated = sp.with_shelving_day(active_rows(spark, base_dir), read_table(spark, base_dir, "shelf_dates"))
    rows = sp.assign_time_split(materialize(dated, "dated"))
    write_parquet(rows, f"{out}/splits", partition_by=["split"])
    split_t = spark.read.schema(rows.schema).parquet(f"{out}/splits")
    write_parquet(split_t.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")).coalesce(1), f"{out}/split_counts")
    kept = split_t.where(F.col("split") != sp.UNDATED).select(*INTERACTIONS_SCHEMA.names, "shelved_on", "split")
    return PreparedSplits(kept, spark.read.parquet(f"{out}/split_counts"), out)


def prepare_splits_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated rating of active users, with its shelving day and split."""
    return prepare_by_time(spark, base_dir).rows


def prepare_splits(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """Row-based preparation (1% user sample by default) with a split column."""
    return prepare(spark, base_dir, modulus).rows


def prepare_splits_by_user(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """User-based preparation: whole users split 60/20/20, half of held-out users' rows to train."""
    return prepare(spark, base_dir, modulus, by="user").rows


def stage_counts_job(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """Row counts after each preparation stage."""
    return prepare(spark, base_dir, modulus).counts


def describe_splits_job(spark: SparkSession, base_dir: str, modulus: int = 1) -> DataFrame:
    """Count, mean, stddev, min and max of the id and rating columns per split."""
    return describe_splits(prepare(spark, base_dir, modulus, count_stages=False).rows)


def drop_unseen_items(spark: SparkSession, base_dir: str, modulus: int = 1) -> DataFrame:
    """Held-out rows whose book occurs in train (a left-semi join on book_id)."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    return prep.drop_unseen_items(p.held_out(), p.frame("train"))


def relevant_items_job(spark: SparkSession, base_dir: str, modulus: int = 1, split: str = "test") -> DataFrame:
    """Each user's distinct held-out books, the truth for ranking metrics."""
    return relevant_items(prepare(spark, base_dir, modulus, count_stages=False).frame(split))

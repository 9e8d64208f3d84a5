"""Jobs over the id maps, genre votes, catalogue and review feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrec.operators import catalog, similar
from shelfrec.operators.fair_ratings import adjusted_ratings
from shelfrec.plans.preparation import rated_rows, raw_interactions
from shelfrec.sources.tables import (
    CORRUPT_COLUMN,
    REVIEW_COLUMNS,
    new_run_dir,
    read_genre_records_json,
    read_interactions_csv,
    read_reviews_json,
    read_table,
    write_parquet,
)


def map_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions with the external user and book references added."""
    return catalog.map_ids(
        raw_interactions(spark, base_dir), read_table(spark, base_dir, "user_map"), read_table(spark, base_dir, "book_map")
    )


def map_refs_to_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with numeric user and book ids looked up from the maps."""
    return catalog.map_refs_to_ids(
        read_table(spark, base_dir, "reviews"),
        read_table(spark, base_dir, "user_map"),
        read_table(spark, base_dir, "book_map"),
    )


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per book and normalised genre label, keyed by numeric book id."""
    return catalog.explode_genres(read_table(spark, base_dir, "book_genres"), read_table(spark, base_dir, "book_map"))


def book_top_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book's most-voted genre."""
    return catalog.book_top_genre(explode_genres(spark, base_dir))


def genre_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions joined to their book's genre records through the id map."""
    return catalog.genre_join(
        raw_interactions(spark, base_dir),
        read_table(spark, base_dir, "book_map"),
        read_table(spark, base_dir, "book_genres"),
    )


def implicit_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implicit preference strength per user and book from all shelvings."""
    return catalog.implicit_strength(raw_interactions(spark, base_dir))


def reviews_latest_version(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest version of every review, saved as a table."""
    out = out_dir or new_run_dir(spark, "reviews-latest")
    write_parquet(catalog.latest_review_versions(read_table(spark, base_dir, "reviews")), out)
    return spark.read.parquet(out).select(*REVIEW_COLUMNS)


def review_interaction_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and book: review count, latest rating and length, total votes."""
    latest = catalog.latest_review_versions(read_table(spark, base_dir, "reviews"))
    return catalog.review_interaction_signal(
        latest, read_table(spark, base_dir, "user_map"), read_table(spark, base_dir, "book_map")
    )


def catalogue_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One tidy catalogue row per book reference, saved as a table."""
    cleaned = catalog.clean_catalogue(read_table(spark, base_dir, "books"))
    return spark.read.parquet(write_parquet(cleaned, new_run_dir(spark, "catalogue")))


def similar_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every book the ten others that most of its readers enjoyed too."""
    return similar.similar_books(raw_interactions(spark, base_dir))


def explained_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten new books for every user, each with the enjoyed book that is the reason."""
    interactions = raw_interactions(spark, base_dir)
    return similar.explained_recommendations(interactions, similar.similar_books(interactions))


def adjusted_book_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every book's mean stars, and what they would be with average readers and enough of them."""
    rated = rated_rows(spark, base_dir).select("user_id", "book_id", "rating").dropna()
    return adjusted_ratings(rated)


# -- format conversion: raw exports to Parquet ---------------------------


def _written_with_counts(rows: DataFrame, columns: list[str], out_path: str, **counts: Column) -> dict[str, int]:
    """Write ``columns`` as Parquet and, from the same pass, ``counts`` to a table beside it."""
    seen = Observation()
    write_parquet(rows.observe(seen, *[c.alias(name) for name, c in counts.items()]).select(*columns), out_path)
    found = {name: int(seen.get[name]) for name in counts}
    table = rows.sparkSession.createDataFrame([tuple(found.values())], ", ".join(f"{name} long" for name in counts))
    write_parquet(table.coalesce(1), f"{out_path}_counts")
    return found


def convert_interactions_csv(spark: SparkSession, csv_path: str, out_path: str) -> tuple[DataFrame, int]:
    """Read interaction CSV with the declared schema and save it as Parquet.

    Returns the written table and the number of rows read, which is also saved as
    ``<out_path>_counts``.
    """
    rows = read_interactions_csv(spark, csv_path, header=True)
    counts = _written_with_counts(rows, rows.columns, out_path, n_rows=F.count(F.lit(1)))
    return spark.read.parquet(out_path), counts["n_rows"]


def convert_genres_json(spark: SparkSession, json_path: str, out_path: str) -> DataFrame:
    """Read genre vote records (JSON lines, declared map schema) and save as Parquet."""
    write_parquet(read_genre_records_json(spark, json_path), out_path)
    return spark.read.parquet(out_path)


def ingest_reviews_json(spark: SparkSession, json_path: str, out_path: str) -> tuple[DataFrame, int]:
    """Read the review feed (JSON lines, declared schema) and save as Parquet.

    Returns the written table (twelve columns) and the number of malformed
    lines, which are kept as rows of NULLs. ``<out_path>_counts`` has both counts.
    """
    rows = read_reviews_json(spark, json_path)
    malformed = F.count_if(F.col(CORRUPT_COLUMN).isNotNull())
    counts = _written_with_counts(rows, REVIEW_COLUMNS, out_path, n_rows=F.count(F.lit(1)), n_malformed=malformed)
    return spark.read.parquet(out_path), counts["n_malformed"]

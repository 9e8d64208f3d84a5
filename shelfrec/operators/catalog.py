"""Id translation, genre votes and the review feed.

Numeric ids are used by the model; the catalogue, genre votes and reviews
use external references. Translations are left joins against the one-to-one
id maps, so no row is ever lost to an unknown id. Hot keys (bestselling books,
an import account) are handled by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.functions.columns import normalise_label
from shelfrec.sources.tables import REVIEW_COLUMNS


def map_ids(interactions: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Add ``user_ref`` and ``book_ref``; NULL when the id is NULL or unmapped."""
    return (
        interactions.join(user_map.select("user_id", "user_ref"), on="user_id", how="left")
        .join(book_map.select("book_id", "book_ref"), on="book_id", how="left")
        .select("user_id", "user_ref", "book_id", "book_ref", "is_read", "rating", "is_reviewed")
    )


def map_refs_to_ids(reviews: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Add numeric ``user_id`` and ``book_id`` to rows keyed by references."""
    return (
        reviews.join(user_map.select("user_ref", "user_id"), on="user_ref", how="left")
        .join(book_map.select("book_ref", "book_id"), on="book_ref", how="left")
        .select("review_id", "user_ref", "user_id", "book_ref", "book_id")
    )


def explode_genres(book_genres: DataFrame, book_map: DataFrame) -> DataFrame:
    """One row per (book_id, normalised genre) with the largest vote count.

    Labels are trimmed and lower-cased; commas and inner spaces stay. Records
    of unmapped books are ignored, and repeated records add nothing (votes
    are reduced per reference and label before the one-to-one id join). Works
    on genre lists (``ARRAY<STRUCT<genre, votes>>``) and on genre maps.
    """
    gtype = book_genres.schema["genres"].dataType.typeName()
    if gtype == "map":
        entries = F.explode(F.map_entries("genres")).alias("_g")
        label, votes = F.col("_g.key"), F.col("_g.value")
    else:
        entries = F.explode("genres").alias("_g")
        label, votes = F.col("_g.genre"), F.col("_g.votes")
    flat = book_genres.select("book_ref", entries).select(
        "book_ref", normalise_label(label).alias("genre"), votes.cast("int").alias("votes")
    )
    per_label = flat.groupBy("book_ref", "genre").agg(F.max("votes").alias("votes"))
    mapped = per_label.join(book_map.select("book_ref", "book_id"), on="book_ref", how="inner")
    return mapped.select("book_id", "book_ref", "genre", "votes")


def book_top_genre(genres: DataFrame) -> DataFrame:
    """Each book's most-voted genre among positive votes; ties to the first label."""
    best = genres.where(F.col("votes") > 0).groupBy("book_id").agg(
        F.min(F.struct((-F.col("votes")).alias("nv"), F.col("genre").alias("genre"))).alias("_b")
    )
    return best.select("book_id", F.col("_b.genre").alias("genre"), (-F.col("_b.nv")).cast("int").alias("votes"))


def genre_join(interactions: DataFrame, book_map: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Attach genre records to interactions through the book id map.

    Rows with a NULL or unmapped book, and books without a record, drop
    out; repeated rows and repeated records multiply, as an inner join does.
    """
    return (
        interactions.join(book_map.select("book_id", "book_ref"), on="book_id", how="inner")
        .join(book_genres.select("book_ref", "genres"), on="book_ref", how="inner")
        .select("user_id", "book_id", "is_read", "rating", "is_reviewed", "book_ref", "genres")
    )


def latest_review_versions(reviews: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per review_id: greatest date_updated, then greatest ingested_at.

    A single map-side-combined aggregation of a struct that orders by those
    two fields first; arrival order plays no part, so a late older version
    never wins, and text is carried through unchanged. Columns ``within`` that follow
    from the review_id are kept; rows already partitioned by them aren't shuffled again.
    """
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id", "date_updated", "ingested_at")]
    best = reviews.groupBy(*within, "review_id").agg(
        F.max(F.struct("date_updated", "ingested_at", *others)).alias("_v")
    )
    versions = [F.col(f"_v.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]
    return best.select(*within, "review_id", *versions).select(*REVIEW_COLUMNS, *within)


def review_interaction_signal(latest: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Per (user_id, book_id): review count, latest rating and length, total votes.

    ``latest`` holds one row per review_id (``latest_review_versions``), so
    counting rows counts distinct reviews without a distinct aggregation.
    """
    keyed = latest.join(user_map.select("user_ref", "user_id"), on="user_ref", how="inner").join(
        book_map.select("book_ref", "book_id"), on="book_ref", how="inner"
    )
    chars = F.length(F.coalesce(F.col("review_text"), F.lit(""))).cast("int")
    return keyed.groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.max(F.struct("date_updated", "review_id", F.col("rating").alias("r"), chars.alias("c"))).alias("_l"),
        F.sum(F.col("n_votes").cast("bigint")).alias("total_votes"),
    ).select(
        "user_id",
        "book_id",
        "n_reviews",
        F.col("_l.r").alias("review_rating"),
        F.col("_l.c").alias("review_chars"),
        "total_votes",
    )


def implicit_strength(
    interactions: DataFrame,
    weights: tuple[float, float, float] = (1.0, 1.0, 2.0),
) -> DataFrame:
    """One preference strength per (user_id, book_id), unrated rows included.

    Per row: w_r·rating' + w_read·is_read' + w_rev·is_reviewed', where rating'
    is the rating when within 1–5 else 0 and a flag counts only when it is 1.
    The pair's strength is the largest over its rows.
    """
    w_r, w_read, w_rev = weights
    rating = F.when(F.col("rating").between(1, 5), F.col("rating")).otherwise(F.lit(0))
    read = F.when(F.col("is_read") == 1, 1).otherwise(0)
    rev = F.when(F.col("is_reviewed") == 1, 1).otherwise(0)
    per_row = (F.lit(w_r) * rating + F.lit(w_read) * read + F.lit(w_rev) * rev).cast("double")
    return (
        interactions.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("user_id", "book_id")
        .agg(F.max(per_row).alias("strength"))
    )


def ratings_from_reviews(
    interactions: DataFrame,
    signal: DataFrame,
    users: DataFrame,
    exclude_pairs: DataFrame,
) -> DataFrame:
    """Extra training ratings taken from reviews for unrated shelvings.

    A shelving of one of ``users`` with no star rating (0 or NULL) gets the
    rating of the user's latest review of that book when it is 1–5. Pairs in
    ``exclude_pairs`` (held-out pairs) are never added, so nothing leaks into
    training. One row per (user_id, book_id): ``user_id, book_id, rating``.
    """
    unrated = (
        interactions.where((F.col("rating").isNull() | (F.col("rating") == 0)) & F.col("book_id").isNotNull())
        .join(users.select("user_id").distinct(), on="user_id", how="left_semi")
        .select("user_id", "book_id")
        .distinct()
    )
    reviewed = signal.where(F.col("review_rating").between(1, 5)).select(
        "user_id", "book_id", F.col("review_rating").alias("rating")
    )
    return (
        unrated.join(reviewed, on=["user_id", "book_id"], how="inner")
        .join(exclude_pairs.select("user_id", "book_id").distinct(), on=["user_id", "book_id"], how="left_anti")
    )


EARLIEST_YEAR, LATEST_YEAR, MOST_PAGES = 1450, 2018, 10_000


def trimmed(c: str) -> F.Column:
    """Text without Unicode white space around it."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def clean_catalogue(books: DataFrame) -> DataFrame:
    """One tidy row per ``book_ref``.

    Of several rows the one with the longest description counts, then the one
    that sorts first. Titles and language codes lose outer white space, codes are
    lower-cased and NULL if nothing is left; years outside 1450–2018 and page
    counts outside 1–10000 become NULL.
    """
    others = [c for c in books.columns if c not in ("book_ref", "description")]
    length = F.length(F.coalesce("description", F.lit("")))
    first = F.min(F.struct((-length).alias("_length"), *others, "description")).alias("row")
    chosen = books.groupBy("book_ref").agg(first).select("book_ref", "row.*").select(*books.columns)
    within = lambda c, low, high: F.when(F.col(c).between(low, high), F.col(c))
    code = F.lower(trimmed("language_code"))
    return chosen.withColumns(
        {
            "title": trimmed("title"),
            "language_code": F.when(code != "", code),
            "publication_year": within("publication_year", EARLIEST_YEAR, LATEST_YEAR),
            "num_pages": within("num_pages", 1, MOST_PAGES),
        }
    )

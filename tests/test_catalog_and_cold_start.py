"""Genre votes, review versions, implicit strength and genre-derived factors."""

import datetime as dt

import pytest

from shelfrec.operators import catalog
from shelfrec.operators.coldstart import cold_item_factors, genre_centroids

GENRES = "book_ref string, genres array<struct<genre:string,votes:int>>"


def test_explode_genres_normalises_and_dedupes(spark):
    bg = spark.createDataFrame(
        [
            ("b1", [(" Mystery, Crime ", 5), ("mystery, crime", 7), ("Essays", None)]),
            ("b1", [("essays", None)]),
            ("b2", []),
            ("zz", [("essays", 3)]),
        ],
        GENRES,
    )
    bm = spark.createDataFrame([(1, "b1"), (2, "b2")], "book_id bigint, book_ref string")
    got = sorted(tuple(r) for r in catalog.explode_genres(bg, bm).collect())
    assert got == [(1, "b1", "essays", None), (1, "b1", "mystery, crime", 7)]


def test_book_top_genre_tie_goes_to_first_label(spark):
    g = spark.createDataFrame(
        [(1, "b", "romance", 4), (1, "b", "essays", 4), (1, "b", "horror", 2), (2, "c", "x", 0)],
        "book_id bigint, book_ref string, genre string, votes int",
    )
    assert [tuple(r) for r in catalog.book_top_genre(g).collect()] == [(1, "essays", 4)]


def _review(rid, updated, ingested, text="t", rating=3):
    t0 = dt.datetime(2012, 1, 1)
    return (rid, "u", "b", rating, text, t0, t0 + dt.timedelta(days=updated), None, None, 1, 0,
            t0 + dt.timedelta(days=ingested))


REVIEWS = (
    "review_id string, user_ref string, book_ref string, rating int, review_text string, "
    "date_added timestamp_ntz, date_updated timestamp_ntz, read_at timestamp_ntz, started_at timestamp_ntz, "
    "n_votes int, n_comments int, ingested_at timestamp_ntz"
)


def test_latest_version_ignores_arrival_order(spark):
    # Made-up review versions: an older version of r1 arrives last, r2 twice.
    rows = [
        _review("r1", 5, 6, "new\ntext ✓", 4),
        _review("r1", 2, 300, "old, arrived late", 1),
        _review("r2", 1, 2),
        _review("r2", 1, 2),
    ]
    out = {r.review_id: r for r in catalog.latest_review_versions(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert len(out) == 2
    assert out["r1"].review_text == "new\ntext ✓" and out["r1"].rating == 4


def test_implicit_strength_weights(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 5, 1), (1, 1, 0, 0, 0), (1, 2, 2, 7, None), (None, 3, 1, 1, 1), (2, 4, 1, 0, 0)],
        "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int",
    )
    got = {(r.user_id, r.book_id): r.strength for r in catalog.implicit_strength(df).collect()}
    assert got == {(1, 1): 8.0, (1, 2): 0.0, (2, 4): 1.0}


def test_centroids_and_cold_factors_are_weighted_means(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id bigint, features array<float>")
    genres = spark.createDataFrame(
        [(1, "a", 3), (2, "a", 1), (2, "b", 2), (3, "a", 1), (3, "b", 3), (4, "zzz", 5), (5, "a", 0)],
        "book_id bigint, genre string, votes int",
    )
    cents = {r.genre: r for r in genre_centroids(items, genres).collect()}
    assert cents["a"].features == pytest.approx([0.75, 0.25])
    assert cents["a"].n_books == 2 and cents["a"].total_votes == 4
    assert cents["b"].features == pytest.approx([0.0, 1.0])
    catalogue = spark.createDataFrame([(1,), (3,), (4,), (5,)], "book_id bigint")
    cold = {r.book_id: r.features for r in cold_item_factors(items, genres, genre_centroids(items, genres), catalogue).collect()}
    assert set(cold) == {3}
    assert cold[3] == pytest.approx([0.75 * 0.25, 0.25 * 0.25 + 0.75])


def test_ratings_from_reviews_fill_only_unrated_training_pairs(spark):
    inter = spark.createDataFrame(
        [(1, 10, 1, 0, 1), (1, 11, 1, 4, 1), (1, 12, 0, None, 1), (1, 13, 0, 0, 1), (2, 10, 1, 0, 1), (1, 14, 1, 0, 0)],
        "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int",
    )
    signal = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 2), (1, 12, 0), (1, 13, 3), (2, 10, 4), (1, 14, 4)],
        "user_id bigint, book_id bigint, review_rating int",
    )
    users = spark.createDataFrame([(1,)], "user_id bigint")
    held = spark.createDataFrame([(1, 14)], "user_id bigint, book_id bigint")
    got = sorted(tuple(r) for r in catalog.ratings_from_reviews(inter, signal, users, held).collect())
    # 10: unrated and reviewed 5; 11 is rated; 12 reviewed without stars;
    # 13: unrated and reviewed 3; user 2 is not a training user; 14 is held out.
    assert got == [(1, 10, 5), (1, 13, 3)]

"""Reference SQL (DuckDB dialect) stating exactly what each table job returns.

The tables are registered as views under their names (``interactions``,
``user_map``, ``book_map``, ``book_genres``, ``reviews``). The tests run
these statements and compare them with the Spark jobs as multisets.
"""

from __future__ import annotations

_ORDER_ROW = "user_id NULLS FIRST, book_id NULLS FIRST, is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST"
_ORDER_IN_USER = "book_id NULLS FIRST, is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST"
_COLS = "user_id, book_id, is_read, rating, is_reviewed"


def bucket_sql(seed: int, *cols: str) -> str:
    """The seeded 0..9999 bucket of 'seed:col…' (NULL ids left out)."""
    return f"CAST(concat('0x', substr(md5(concat_ws(':', '{seed}', {', '.join(cols)})), 1, 8)) AS BIGINT) % 10000"


def split_case_sql(bucket: str) -> str:
    return f"CASE WHEN {bucket} < 6000 THEN 'train' WHEN {bucket} < 8000 THEN 'validation' ELSE 'test' END"


# Rows carrying a star rating.
RATED_ROWS_SQL = "SELECT * FROM interactions WHERE rating IS NOT NULL AND rating <> 0"

# Users with more than ten rated rows and their counts.
USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_rated FROM ({RATED_ROWS_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 10"""

# Every rated row of an active user.
ACTIVE_ROWS_SQL = f"""
SELECT {_COLS} FROM ({RATED_ROWS_SQL})
WHERE user_id IN (SELECT user_id FROM ({USER_ACTIVITY_SQL}))"""


def sampled_rows_sql(modulus: int) -> str:
    return f"SELECT * FROM ({ACTIVE_ROWS_SQL}) WHERE user_id % {modulus} = 0"


# The 1% user sample.
SAMPLE_USERS_SQL = sampled_rows_sql(100)

# Users in order of rated rows with a read flag.
USERS_BY_ACTIVITY_SQL = f"""
SELECT user_id, count(is_read) AS n FROM ({RATED_ROWS_SQL}) GROUP BY user_id ORDER BY n, user_id NULLS FIRST"""

# Rated rows that cannot train the model, with the first failing check.
REJECTED_IDS_SQL = f"""
SELECT * FROM (
  SELECT {_COLS},
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN book_id IS NULL THEN 'null_book'
         WHEN user_id < 0 OR user_id > 2147483647 THEN 'user_out_of_range'
         WHEN book_id < 0 OR book_id > 2147483647 THEN 'book_out_of_range' END AS reason
  FROM ({RATED_ROWS_SQL})) WHERE reason IS NOT NULL"""

# Active rows labelled by the seeded row hash.
ROW_SPLIT_HASH_SQL = f"""
SELECT {_COLS}, {split_case_sql(bucket_sql(45, 'user_id', 'book_id'))} AS split FROM ({ACTIVE_ROWS_SQL})"""

# Active rows numbered in one total order.
NUMBER_ROWS_GLOBAL_SQL = f"""
SELECT {_COLS}, row_number() OVER (ORDER BY {_ORDER_ROW}) AS row_num FROM ({ACTIVE_ROWS_SQL})"""

# Validation rows numbered globally, odd ones back to train.
HOLDOUT_HALF_GLOBAL_SQL = f"""
SELECT {_COLS}, row_num, CASE WHEN row_num % 2 = 1 THEN 'train' ELSE 'held_out' END AS role FROM (
  SELECT {_COLS}, row_number() OVER (ORDER BY {_ORDER_ROW}) AS row_num
  FROM ({ROW_SPLIT_HASH_SQL}) WHERE split = 'validation')"""

# Validation rows numbered within each user, odd ones back to train.
HOLDOUT_HALF_PER_USER_SQL = f"""
SELECT {_COLS}, row_num, CASE WHEN row_num % 2 = 1 THEN 'train' ELSE 'held_out' END AS role FROM (
  SELECT {_COLS}, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER_IN_USER}) AS row_num
  FROM ({ROW_SPLIT_HASH_SQL}) WHERE split = 'validation')"""


def _half_back(tagged: str, partition: str, order: str) -> str:
    return f"""
SELECT {_COLS}, split FROM ({tagged}) WHERE split = 'train'
UNION ALL
SELECT {_COLS}, CASE WHEN rn % 2 = 1 THEN 'train' ELSE split END AS split FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS rn
  FROM ({tagged}) WHERE split <> 'train')"""


def user_split_sql(rows: str) -> str:
    tagged = f"SELECT {_COLS}, {split_case_sql(bucket_sql(45, 'user_id'))} AS split FROM ({rows})"
    return _half_back(tagged, "split, user_id", _ORDER_IN_USER)


def prepared_splits_sql(modulus: int) -> str:
    """The row-based preparation with user sample ``modulus``."""
    tagged = f"SELECT {_COLS}, {split_case_sql(bucket_sql(45, 'user_id', 'book_id'))} AS split FROM ({sampled_rows_sql(modulus)})"
    return _half_back(tagged, "split", _ORDER_ROW)


# Users split 60/20/20, half of held-out users' rows back to train.
SPLIT_BY_USER_SQL = user_split_sql(ACTIVE_ROWS_SQL)
PREPARE_SPLITS_SQL = prepared_splits_sql(100)
PREPARE_SPLITS_BY_USER_SQL = f"SELECT * FROM ({SPLIT_BY_USER_SQL}) WHERE user_id % 100 = 0"
ALL_USER_SPLITS_SQL = prepared_splits_sql(1)

# Row counts after each preparation stage (1% sample).
STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows FROM interactions
UNION ALL SELECT 'rated', count(*) FROM ({RATED_ROWS_SQL})
UNION ALL SELECT 'active', count(*) FROM ({ACTIVE_ROWS_SQL})
UNION ALL SELECT 'sampled', count(*) FROM ({SAMPLE_USERS_SQL})
UNION ALL SELECT s.split, count(p.split) FROM (VALUES ('train'), ('validation'), ('test')) s(split)
  LEFT JOIN ({PREPARE_SPLITS_SQL}) p ON p.split = s.split GROUP BY s.split"""

# Column profile of every split with all users.
DESCRIBE_SPLITS_SQL = f"""
SELECT s.split, c.column_name,
  count(CASE c.column_name WHEN 'user_id' THEN p.user_id WHEN 'book_id' THEN p.book_id ELSE p.rating END) AS n,
  avg(CAST(CASE c.column_name WHEN 'user_id' THEN p.user_id WHEN 'book_id' THEN p.book_id ELSE p.rating END AS DOUBLE)) AS mean,
  stddev_samp(CAST(CASE c.column_name WHEN 'user_id' THEN p.user_id WHEN 'book_id' THEN p.book_id ELSE p.rating END AS DOUBLE)) AS stddev,
  min(CAST(CASE c.column_name WHEN 'user_id' THEN p.user_id WHEN 'book_id' THEN p.book_id ELSE p.rating END AS DOUBLE)) AS min,
  max(CAST(CASE c.column_name WHEN 'user_id' THEN p.user_id WHEN 'book_id' THEN p.book_id ELSE p.rating END AS DOUBLE)) AS max
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
CROSS JOIN (VALUES ('user_id'), ('book_id'), ('rating')) c(column_name)
LEFT JOIN ({ALL_USER_SPLITS_SQL}) p ON p.split = s.split
GROUP BY s.split, c.column_name"""

# Held-out rows whose book occurs in train.
DROP_UNSEEN_ITEMS_SQL = f"""
WITH p AS ({ALL_USER_SPLITS_SQL})
SELECT * FROM p WHERE split <> 'train'
  AND book_id IN (SELECT book_id FROM p WHERE split = 'train' AND book_id IS NOT NULL)"""

# Each user's distinct test books, ascending.
RELEVANT_ITEMS_SQL = f"""
SELECT user_id, COALESCE(list_sort(list(DISTINCT book_id) FILTER (WHERE book_id IS NOT NULL)), []) AS books
FROM ({ALL_USER_SPLITS_SQL}) WHERE split = 'test' AND user_id IS NOT NULL GROUP BY user_id"""

# Active rows with a seeded tenth of the books withheld.
HOLDOUT_ITEMS_SQL = f"""
SELECT {_COLS}, CASE WHEN {bucket_sql(45, 'book_id')} < 1000 THEN 'withheld' ELSE 'train' END AS role
FROM ({ACTIVE_ROWS_SQL}) WHERE book_id IS NOT NULL"""

# RMSE of the train mean on validation and test (all users).
GLOBAL_MEAN_BASELINE_SQL = f"""
WITH p AS ({ALL_USER_SPLITS_SQL}), m AS (SELECT avg(CAST(rating AS DOUBLE)) AS mu FROM p WHERE split = 'train')
SELECT s.split, count(p.split) AS n_rows, (SELECT mu FROM m) AS train_mean,
  sqrt(avg(power((SELECT mu FROM m) - p.rating, 2))) AS rmse
FROM (VALUES ('validation'), ('test')) s(split) LEFT JOIN p ON p.split = s.split GROUP BY s.split"""

# Interactions with external references.
MAP_IDS_SQL = """
SELECT i.user_id, u.user_ref, i.book_id, b.book_ref, i.is_read, i.rating, i.is_reviewed
FROM interactions i LEFT JOIN user_map u ON u.user_id = i.user_id LEFT JOIN book_map b ON b.book_id = i.book_id"""

# Reviews with numeric ids.
MAP_REFS_TO_IDS_SQL = """
SELECT r.review_id, r.user_ref, u.user_id, r.book_ref, b.book_id
FROM reviews r LEFT JOIN user_map u ON u.user_ref = r.user_ref LEFT JOIN book_map b ON b.book_ref = r.book_ref"""

# One row per book and normalised genre.
EXPLODE_GENRES_SQL = """
SELECT m.book_id, g.book_ref, g.genre, max(g.votes) AS votes FROM (
  SELECT book_ref, lower(regexp_replace(e.genre, '^\\s+|\\s+$', '', 'g')) AS genre, e.votes AS votes
  FROM (SELECT book_ref, unnest(genres) AS e FROM book_genres)) g
JOIN book_map m ON m.book_ref = g.book_ref GROUP BY m.book_id, g.book_ref, g.genre"""

# Each book's most-voted genre.
BOOK_TOP_GENRE_SQL = f"""
SELECT book_id, genre, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY votes DESC, genre) AS r
  FROM ({EXPLODE_GENRES_SQL}) WHERE votes > 0) WHERE r = 1"""

# Interactions joined to genre records through the id map.
GENRE_JOIN_SQL = """
SELECT i.user_id, i.book_id, i.is_read, i.rating, i.is_reviewed, m.book_ref, g.genres
FROM interactions i JOIN book_map m ON m.book_id = i.book_id JOIN book_genres g ON g.book_ref = m.book_ref"""

# Implicit strength per user and book.
IMPLICIT_STRENGTH_SQL = """
SELECT user_id, book_id, CAST(max(
  CASE WHEN rating BETWEEN 1 AND 5 THEN rating ELSE 0 END
  + CASE WHEN is_read = 1 THEN 1 ELSE 0 END + 2 * CASE WHEN is_reviewed = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS strength
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY user_id, book_id"""

# The newest version of every review.
REVIEWS_LATEST_SQL = """
SELECT review_id, user_ref, book_ref, rating, review_text, date_added, date_updated, read_at, started_at,
       n_votes, n_comments, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date_updated DESC, ingested_at DESC) AS r
  FROM reviews) WHERE r = 1"""

# Review summary per user and book under numeric ids.
REVIEW_SIGNAL_SQL = f"""
WITH l AS ({REVIEWS_LATEST_SQL}),
k AS (SELECT u.user_id, b.book_id, l.* FROM l JOIN user_map u ON u.user_ref = l.user_ref JOIN book_map b ON b.book_ref = l.book_ref)
SELECT user_id, book_id, count(DISTINCT review_id) AS n_reviews,
  arg_max(rating, (date_updated, review_id)) AS review_rating,
  CAST(arg_max(length(COALESCE(review_text, '')), (date_updated, review_id)) AS INTEGER) AS review_chars,
  sum(n_votes) AS total_votes
FROM k GROUP BY user_id, book_id"""

# Distinct reviews per day written.
REVIEW_COUNTS_DAILY_SQL = """
SELECT CAST(date_added AS DATE) AS day, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY 1"""

# Running per-user counts of rated rows, with the activity flag.
STREAM_USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_rated, count(*) > 10 AS active FROM ({RATED_ROWS_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id"""

# The raw interactions, as any lossless conversion must return them.
INTERACTIONS_SQL = f"SELECT {_COLS} FROM interactions"

# The raw review feed.
REVIEWS_SQL = """
SELECT review_id, user_ref, book_ref, rating, review_text, date_added, date_updated, read_at, started_at,
       n_votes, n_comments, ingested_at FROM reviews"""

# Genre records with each vote list read as a label → votes map.
GENRE_RECORDS_AS_MAP_SQL = """
SELECT book_ref, map_from_entries(list_transform(genres, lambda g: {'k': g.genre, 'v': g.votes})) AS genres
FROM book_genres"""

# Dated ratings of active users, split by how many rows are older than their day.
SPLITS_BY_TIME_SQL = f"""
WITH d AS (SELECT user_id, book_id, min(shelved_on) AS shelved_on FROM shelf_dates GROUP BY ALL),
r AS (SELECT a.*, d.shelved_on FROM ({ACTIVE_ROWS_SQL}) a JOIN d USING (user_id, book_id) WHERE d.shelved_on IS NOT NULL),
e AS (SELECT *, rank() OVER (ORDER BY shelved_on) - 1 AS earlier, count(*) OVER () AS n FROM r)
SELECT {_COLS}, shelved_on,
  CASE WHEN 5 * earlier < 3 * n THEN 'train' WHEN 5 * earlier < 4 * n THEN 'validation' ELSE 'test' END AS split
FROM e"""

_WHITE = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _trimmed_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITE}|{_WHITE}$', '', 'g')"


# One tidy catalogue row per book reference.
CATALOGUE_CLEAN_SQL = f"""
SELECT book_ref, {_trimmed_sql('title')} AS title, author_id, coauthor_ids,
  nullif(lower({_trimmed_sql('language_code')}), '') AS language_code,
  CASE WHEN publication_year BETWEEN 1450 AND 2018 THEN publication_year END AS publication_year,
  CASE WHEN num_pages BETWEEN 1 AND 10000 THEN num_pages END AS num_pages, publisher, description
FROM (
  SELECT *, row_number() OVER (PARTITION BY book_ref ORDER BY length(coalesce(description, '')) DESC, title NULLS FIRST,
    author_id NULLS FIRST, coauthor_ids NULLS FIRST, language_code NULLS FIRST, publication_year NULLS FIRST,
    num_pages NULLS FIRST, publisher NULLS FIRST, description NULLS FIRST) AS r FROM books)
WHERE r = 1"""

# The ten books that share most readers with each book.
SIMILAR_BOOKS_SQL = """
WITH e AS (SELECT DISTINCT user_id, book_id FROM interactions
           WHERE rating IN (4, 5) AND user_id IS NOT NULL AND book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS n FROM e GROUP BY 1),
c AS (SELECT a.book_id, b.book_id AS similar_book_id, count(*) AS n_common
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT c.*, n_common / (x.n + y.n - n_common) AS similarity
      FROM c JOIN n x ON x.book_id = c.book_id JOIN n y ON y.book_id = similar_book_id)
SELECT book_id, r AS rank, similar_book_id, n_common, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, similar_book_id) AS r FROM s)
WHERE r <= 10"""

# Ten new books for every user, each with the enjoyed book that speaks for it most.
EXPLAINED_RECOMMENDATIONS_SQL = f"""
WITH s AS ({SIMILAR_BOOKS_SQL}),
e AS (SELECT DISTINCT user_id, book_id FROM interactions
      WHERE rating IN (4, 5) AND user_id IS NOT NULL AND book_id IS NOT NULL),
c AS (SELECT e.user_id, s.similar_book_id AS book_id, round(sum(s.similarity), 9) AS score,
        first(s.book_id ORDER BY s.similarity DESC, s.book_id) AS because_book_id
      FROM e JOIN s ON s.book_id = e.book_id GROUP BY ALL)
SELECT user_id, r AS rank, book_id, because_book_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS r FROM c
  WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = c.user_id AND i.book_id = c.book_id))
WHERE r <= 10"""

# The 500 books with most users in train, recommended to everyone.
POPULAR_BOOKS_BASELINE_SQL = f"""
WITH p AS ({ALL_USER_SPLITS_SQL}),
l AS (SELECT book_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, book_id) AS rank
      FROM p WHERE split = 'train' AND book_id IS NOT NULL GROUP BY book_id QUALIFY rank <= 500),
t AS (SELECT split, user_id, count(DISTINCT book_id) AS t FROM p
      WHERE split <> 'train' AND user_id IN (SELECT user_id FROM p WHERE split = 'train') GROUP BY ALL),
h AS (SELECT x.*, row_number() OVER (PARTITION BY split, user_id ORDER BY rank) AS hits
      FROM (SELECT DISTINCT split, user_id, book_id FROM p WHERE split <> 'train') x JOIN l USING (book_id)),
u AS (SELECT t.split, t.user_id, t.t, coalesce(sum(h.hits / l.rank), 0) AS s, count(h.book_id) AS found
      FROM t LEFT JOIN h USING (split, user_id) LEFT JOIN l ON l.book_id = h.book_id GROUP BY ALL)
SELECT s.split, count(u.user_id) AS n_users, avg(CASE WHEN t > 0 THEN u.s / t ELSE 0 END) AS map,
  avg(CASE WHEN t > 0 THEN found / t ELSE 0 END) AS recall
FROM (VALUES ('validation'), ('test')) s(split) LEFT JOIN u ON u.split = s.split GROUP BY s.split"""

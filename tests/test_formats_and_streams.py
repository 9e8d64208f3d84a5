"""Raw-format conversions round-trip exactly; streams equal batch results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrec.plans import catalog_jobs as cj
from shelfrec.plans import reference_sql as rs
from shelfrec.sources.tables import INTERACTION_COLUMNS, read_table
from shelfrec.streaming import jobs
from tests.oracle import assert_same_rows, multiset, spark_rows


def _tmp():
    return tempfile.mkdtemp(prefix="shelfrec-test-")


def test_csv_conversion_handles_bad_cells(spark):
    d = _tmp()
    src = os.path.join(d, "raw.csv")
    with open(src, "w") as f:
        # Made-up rows: a bad cell, a short line and an empty cell.
        f.write("user_id,book_id,is_read,rating,is_reviewed\n0,948,1,5,0\n1,x,1,4,0\n2,7\n3,8,,2,1\n")
    table, n = cj.convert_interactions_csv(spark, src, os.path.join(d, "out"))
    assert n == 4
    got = sorted(spark_rows(table), key=lambda r: r[0])
    assert got == [(0, 948, 1, 5, 0), (1, None, 1, 4, 0), (2, 7, None, None, None), (3, 8, None, 2, 1)]


def test_csv_round_trip_of_interactions(spark, odd_dir):
    d = _tmp()
    df = read_table(spark, odd_dir, "interactions").select(*INTERACTION_COLUMNS)
    df.write.option("header", True).option("nullValue", "").csv(os.path.join(d, "csv"))
    table, _ = cj.convert_interactions_csv(spark, os.path.join(d, "csv"), os.path.join(d, "out"))
    assert multiset(spark_rows(table)) == multiset(spark_rows(df))


def test_reviews_json_round_trip(spark, odd_dir):
    d = _tmp()
    df = read_table(spark, odd_dir, "reviews")
    df.write.option("ignoreNullFields", False).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        os.path.join(d, "json")
    )
    with open(os.path.join(d, "json", "zz-broken.json"), "w") as f:
        # A deliberately malformed line, made up for the test.
        f.write("{not json\n")
    table, n_bad = cj.ingest_reviews_json(spark, os.path.join(d, "json"), os.path.join(d, "out"))
    assert n_bad == 1
    assert multiset(spark_rows(table.where("review_id IS NOT NULL"))) == multiset(spark_rows(df))


def test_genre_json_keeps_labels_as_keys(spark):
    d = _tmp()
    src = os.path.join(d, "g.json")
    with open(src, "w") as f:
        # Made-up genre records: a label with a comma and capitals, one with spaces, an empty map.
        f.write('{"book_ref":"b1","genres":{"Mystery, Crime":3," essays ":null}}\n{"book_ref":"b2","genres":{}}\n')
    out = {r.book_ref: r.genres for r in cj.convert_genres_json(spark, src, os.path.join(d, "out")).collect()}
    assert out == {"b1": {"Mystery, Crime": 3, " essays ": None}, "b2": {}}


def _arrive(df, src, part):
    df.where(F.col("_c") == part).drop("_c").coalesce(1).write.mode("append").parquet(src)


def test_user_activity_stream_survives_restart(spark, odd_dir):
    d = _tmp()
    src, log, ckpt = os.path.join(d, "in"), os.path.join(d, "log"), os.path.join(d, "ckpt")
    df = read_table(spark, odd_dir, "interactions").withColumn("_c", F.pmod(F.xxhash64("user_id", "book_id"), F.lit(4)))
    for part in range(4):
        _arrive(df, src, part)
        jobs.user_activity_stream(spark, src, log, ckpt, max_files_per_trigger=1)
    jobs.user_activity_stream(spark, src, log, ckpt)
    assert_same_rows(jobs.current_user_activity(spark, log), odd_dir, rs.STREAM_USER_ACTIVITY_SQL)


def test_reviews_upsert_stream_equals_latest_versions(spark, odd_dir):
    d = _tmp()
    src, table, ckpt = os.path.join(d, "in"), os.path.join(d, "t"), os.path.join(d, "ckpt")
    df = read_table(spark, odd_dir, "reviews")
    # Two deliveries split by vote count, so versions arrive in no time order.
    cut = df.approxQuantile("n_votes", [0.5], 0.0)[0]
    df = df.withColumn("_c", F.when(F.col("n_votes") <= cut, 1).otherwise(0))
    for part in (0, 1):
        _arrive(df, src, part)
        jobs.reviews_latest_stream(spark, src, table, ckpt)
    assert_same_rows(jobs.current_reviews(spark, table), odd_dir, rs.REVIEWS_LATEST_SQL)


def _review_row(rid, added_day, updated_day, ingested_day):
    import datetime as dt

    t0 = dt.datetime(2015, 3, 1, 12, 0, 0)
    return (rid, "u1", "b1", 4, "text", t0 + dt.timedelta(days=added_day), t0 + dt.timedelta(days=updated_day),
            None, None, 0, 0, t0 + dt.timedelta(days=ingested_day))


def test_daily_review_counts_stream_counts_late_rows_once(spark):
    from shelfrec.sources.tables import REVIEWS_SCHEMA

    d = _tmp()
    src, log, ckpt = os.path.join(d, "in"), os.path.join(d, "log"), os.path.join(d, "ckpt")
    # Made-up feed: r1 gets a later version, and another 910 days on; r2 is
    # delivered twice; r3 and r4 arrive long after they were written.
    deliveries = [
        [_review_row("r1", 0, 0, 0), _review_row("r2", 0, 1, 1)],
        [_review_row("r2", 0, 1, 1), _review_row("r1", 0, 5, 6)],
        [_review_row("r3", -2, -2, 300)],
        [_review_row("r1", 0, 910, 910)],
        [_review_row("r4", -2, -2, 20)],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.review_counts_daily_stream(spark, src, log, ckpt)
    got = {str(r.day): r.n_reviews for r in jobs.current_review_counts(spark, log).collect()}
    assert got == {"2015-03-01": 2, "2015-02-27": 2}


def test_streaming_scores_equal_batch_scores(spark, odd_dir):
    from shelfrec.operators.prepare import rating_filter
    from shelfrec.operators.scoring import predict

    d = _tmp()
    src = os.path.join(d, "in")
    inter = read_table(spark, odd_dir, "interactions").select(*INTERACTION_COLUMNS)
    uf = read_table(spark, odd_dir, "user_map").select(
        F.col("user_id").alias("id"), F.array(F.lit(1.0), (F.col("user_id") % 3).cast("double")).cast("array<float>").alias("features")
    )
    bf = read_table(spark, odd_dir, "book_map").select(
        F.col("book_id").alias("id"), F.array((F.col("book_id") % 4 / 4).cast("double"), F.lit(0.5)).cast("array<float>").alias("features")
    )
    chunked = inter.withColumn("_c", F.pmod(F.xxhash64("user_id", "book_id", "rating"), F.lit(3)))
    out, log = os.path.join(d, "scored"), os.path.join(d, "rmse")
    for part in range(3):
        _arrive(chunked, src, part)
        jobs.score_interactions_stream(spark, src, uf, bf, out, os.path.join(d, "c1"))
        jobs.prediction_rmse_stream(spark, src, uf, bf, log, os.path.join(d, "c2"))
    batch = predict(rating_filter(inter), uf, bf)
    assert multiset(spark_rows(spark.read.parquet(out))) == multiset(spark_rows(batch))
    want = batch.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("r")).first()
    got = jobs.current_prediction_rmse(spark, log).first()
    assert got.n_scored == want.n and abs(got.rmse - want.r) < 1e-9


def test_conversion_never_replaces_an_existing_table(spark):
    import pytest
    from pyspark.errors import AnalysisException

    d = _tmp()
    src = os.path.join(d, "g.json")
    with open(src, "w") as f:
        # Made-up genre record.
        f.write('{"book_ref":"b1","genres":{"essays":3}}\n')
    out = os.path.join(d, "out")
    cj.convert_genres_json(spark, src, out)
    with pytest.raises(AnalysisException):
        cj.convert_genres_json(spark, src, out)
    assert spark.read.parquet(out).count() == 1


def test_review_table_holds_each_review_once_after_every_batch(spark, odd_dir):
    table = os.path.join(_tmp(), "t")
    reviews = read_table(spark, odd_dir, "reviews").withColumn("_c", F.pmod(F.xxhash64("review_id", "ingested_at"), F.lit(4)))
    batches = [reviews.where(F.col("_c") == part).drop("_c") for part in range(4)]
    assert jobs.current_reviews(spark, table).count() == 0
    for number, batch in enumerate([*batches, batches[3], batches[0].limit(0)]):
        # The fifth batch repeats the number and the rows of the fourth, as after a failure.
        jobs.merge_reviews(batch, min(number, 3), table, buckets=7)
        stored = jobs.current_reviews(spark, table)
        assert stored.count() == stored.select("review_id").distinct().count()
    assert_same_rows(jobs.current_reviews(spark, table), odd_dir, rs.REVIEWS_LATEST_SQL)


def test_conversions_save_their_counts(spark):
    d = _tmp()
    with open(os.path.join(d, "a.json"), "w") as out:
        out.write('{"review_id": "r1", "rating": 4}\n{"review_id": "r2"\n')  # the second line is deliberately cut off
    with open(os.path.join(d, "a.csv"), "w") as out:
        out.write("user_id,book_id,is_read,rating,is_reviewed\n1,2,1,5,0\nx,2,1,5,0\n")
    table, malformed = cj.ingest_reviews_json(spark, os.path.join(d, "a.json"), os.path.join(d, "reviews"))
    assert (table.count(), malformed) == (2, 1)
    assert spark.read.parquet(os.path.join(d, "reviews_counts")).first().asDict() == {"n_rows": 2, "n_malformed": 1}
    table, n = cj.convert_interactions_csv(spark, os.path.join(d, "a.csv"), os.path.join(d, "interactions"))
    assert table.count() == n == spark.read.parquet(os.path.join(d, "interactions_counts")).first()[0] == 2


def test_streams_keep_no_user_state_and_broadcast_no_factors(spark, odd_dir, capsys):
    d = _tmp()
    src = os.path.join(d, "in")
    read_table(spark, odd_dir, "interactions").select(*INTERACTION_COLUMNS).write.parquet(src)
    query = jobs.user_activity_stream(spark, src, os.path.join(d, "log"), os.path.join(d, "c1"))
    assert not query.lastProgress["stateOperators"]
    factors = spark.range(20).select("id", F.array(F.lit(1.0)).alias("features"))
    for number, job in enumerate((jobs.score_interactions_stream, jobs.prediction_rmse_stream)):
        job(spark, src, factors, factors, os.path.join(d, f"out{number}"), os.path.join(d, f"check{number}")).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_review_batches_seldom_rewrite_the_table(spark, odd_dir):
    table = os.path.join(_tmp(), "t")
    reviews = read_table(spark, odd_dir, "reviews").dropDuplicates(["review_id"]).limit(80).persist()
    batches = reviews.withColumn("_c", F.row_number().over(Window.orderBy("review_id")) % 8)
    for number in range(8):
        jobs.merge_reviews(batches.where(F.col("_c") == number).drop("_c"), number, table, buckets=1)
    written = spark.read.option("recursiveFileLookup", True).parquet(os.path.join(table, "data")).count()
    assert written <= 2 * reviews.count()  # once, and once more when four parts become one
    assert jobs.current_reviews(spark, table).exceptAll(reviews.select(*jobs.REVIEW_COLUMNS)).count() == 0
    assert jobs.current_reviews(spark, table).count() == reviews.count()

"""Structured Streaming jobs over arriving interaction and review files.

Every job reads a folder of files as a stream with a declared schema, keeps
its progress in a checkpoint folder and can be stopped and restarted at any
time: a restarted query resumes after the last committed batch, so no file
is read twice or skipped.

Jobs that keep running counts append to a log, tagged with the batch id. A batch
that is replayed after a failure appends identical rows, so replays never double
count. Reviews are merged into buckets of a table that is read with each of them once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.functions.columns import dot, is_rated, squared_error
from shelfrec.operators.catalog import latest_review_versions
from shelfrec.operators.scoring import predict
from shelfrec.sources.tables import INTERACTIONS_SCHEMA, REVIEW_COLUMNS, REVIEWS_SCHEMA


def _run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what has arrived and stop."""
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def utc_day(ts: str):
    """Calendar date of a UTC wall-clock timestamp (no time-zone shift)."""
    return F.to_date(F.col(ts).cast("timestamp_ntz"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


# -- interactions ----------------------------------------------------------


def ingest_interactions_csv(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append every new interaction CSV file in ``source_dir`` to a Parquet table.

    Files are read with the declared five-column schema (header skipped, bad
    cells NULL). The file sink commits each batch atomically with the
    checkpoint, which gives exactly-once output across restarts.
    """
    reader = spark.readStream.schema(INTERACTIONS_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(source_dir)
    writer = stream.writeStream.format("parquet").option("path", table_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


def _interaction_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(INTERACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def user_activity_stream(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Log each batch's count of rated rows per user; ``current_user_activity`` adds them up.

    The log is all that is known about a user, so the query keeps no state and a
    batch costs what its own rows cost.
    """
    rated = _interaction_stream(spark, source_dir, max_files_per_trigger).where(
        is_rated("rating") & F.col("user_id").isNotNull()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_dir)

    writer = rated.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _run(writer, available_now)


def current_user_activity(spark: SparkSession, log_dir: str, more_than: int = 10) -> DataFrame:
    """``user_id, n_rated, active`` from the activity log; a repeated batch counts once."""
    batches = spark.read.parquet(log_dir).distinct()
    totals = batches.groupBy("user_id").agg(F.sum("n_rated").alias("n_rated"))
    return totals.select("user_id", "n_rated", (F.col("n_rated") > more_than).alias("active"))


def score_interactions_stream(
    spark: SparkSession,
    source_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Score arriving rated rows with static factor tables; append to a table.

    A stream–static inner join drops rows whose user or book has no factor. The
    factors are shuffled, as a broadcast would pass them through Spark's driver in
    every batch.
    """
    rated = _interaction_stream(spark, source_dir, max_files_per_trigger).where(is_rated("rating"))
    scored = predict(rated, user_factors.hint("merge"), book_factors.hint("merge"))
    writer = scored.writeStream.format("parquet").option("path", table_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


def prediction_rmse_stream(
    spark: SparkSession,
    source_dir: str,
    user_factors: DataFrame,
    book_factors: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Running count and squared-error sum of scored rows, logged per batch."""
    rated = _interaction_stream(spark, source_dir, max_files_per_trigger).where(is_rated("rating"))
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    bf = book_factors.select(F.col("id").alias("book_id"), F.col("features").alias("_bf"))
    scored = rated.join(uf.hint("merge"), "user_id").join(bf.hint("merge"), "book_id").select(
        squared_error(dot("_uf", "_bf").cast("float"), "rating").alias("_se")
    )
    totals = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sum("_se").alias("sse"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_dir)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_batch
    )
    return _run(writer, available_now)


def current_prediction_rmse(spark: SparkSession, log_dir: str) -> DataFrame:
    """``n_scored, rmse`` from the latest logged totals (NULL RMSE when none)."""
    schema = "n_scored bigint, rmse double"
    if not _table_exists(spark, log_dir):
        return spark.createDataFrame([(0, None)], schema)
    w = Window.orderBy(F.col("batch_id").desc())
    latest = spark.read.parquet(log_dir).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return latest.select(
        F.col("n_scored").cast("bigint").alias("n_scored"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse"),
    )


# -- reviews ---------------------------------------------------------------


def _review_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# Buckets that a review table is dealt into, and how many equally old parts of a bucket become one.
REVIEW_BUCKETS = 64
PARTS_MERGED = 4
BUCKET_LOG = "batch_id long, buckets int, bucket int, folder string, batches int, older array<struct<folder string, batches int>>"

# A bucket's folders, oldest first, each with the number of batches merged in it.
Parts = list[tuple[str, int]]


def _bucket_parts(spark: SparkSession, table_dir: str) -> tuple[int | None, dict[int, Parts]]:
    """The table's number of buckets and each bucket's current parts: one row for each bucket at most."""
    if not _table_exists(spark, f"{table_dir}/log"):
        return None, {}
    log = spark.read.schema(BUCKET_LOG).parquet(f"{table_dir}/log")
    state = F.struct("batch_id", "folder", "batches", "older")
    latest = log.groupBy("buckets", "bucket").agg(F.max(state).alias("l")).collect()
    parts = {r["bucket"]: [tuple(o) for o in r["l"]["older"] or []] + [(r["l"]["folder"], r["l"]["batches"] or 1)] for r in latest}
    return latest[0]["buckets"], parts


def _with_new_batch(parts: Parts) -> tuple[Parts, Parts, int]:
    """Parts that stay, parts that a new batch is merged with, and the batches in the result.

    Parts are merged like digits are carried: a review is written once more only when
    its part grows to ``PARTS_MERGED`` times as many batches.
    """
    staying, batches = len(parts), 1
    while staying >= PARTS_MERGED - 1:
        last = [n for _, n in parts[staying - PARTS_MERGED + 1 : staying]]
        if max(last) > batches:
            break
        staying, batches = staying - len(last), batches + sum(last)
    return parts[:staying], parts[staying:], batches


def merge_reviews(batch: DataFrame, batch_id: int, table_dir: str, buckets: int = REVIEW_BUCKETS) -> None:
    """Merge review versions into the table by ``review_id``; an older version never replaces a newer one.

    A bucket is kept in a few parts, which ``current_reviews`` merges. The batch adds a
    part to each bucket that it touches, or is written together with the newest parts
    once there are enough of them, so the whole table is seldom rewritten. One small
    file then adds the new folders to the table's log, which switches readers over at
    once. A batch that is repeated after a failure changes nothing. Folders that are
    no longer in use stay, since a reader may still be in them.
    """
    spark = batch.sparkSession
    known, parts = _bucket_parts(spark, table_dir)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")
    arrived = batch.select(*REVIEW_COLUMNS).persist()
    try:
        touched = sorted(r[0] for r in arrived.select(bucket).distinct().collect())
        if not touched:
            return
        plans = {b: _with_new_batch(parts.get(b, [])) for b in touched}
        stored = [folder for _, taken, _ in plans.values() for folder, _ in taken]
        rows = arrived.unionByName(spark.read.schema(REVIEWS_SCHEMA).parquet(*stored)) if stored else arrived
        merged = latest_review_versions(rows.withColumn("bucket", bucket).repartition("bucket"), ("bucket",))
        data = f"{table_dir}/data/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.write.partitionBy("bucket").parquet(data)
    finally:
        arrived.unpersist()
    switched = [(batch_id, buckets, b, f"{data}/bucket={b}", n, staying) for b, (staying, _, n) in plans.items()]
    spark.createDataFrame(switched, BUCKET_LOG).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


def reviews_latest_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge arriving review versions into a table that is read with each review once.

    The newest version by (date_updated, ingested_at) stays, however late others
    come. No streaming state is kept: what is known about a review is in the table.
    """
    writer = (
        _review_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_reviews(batch, batch_id, table_dir))
    )
    return _run(writer, available_now)


def current_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged review table, one row for each review."""
    _, parts = _bucket_parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], REVIEWS_SCHEMA)
    stored = spark.read.schema(REVIEWS_SCHEMA).parquet(*[folder for of_bucket in parts.values() for folder, _ in of_bucket])
    return latest_review_versions(stored) if any(len(of_bucket) > 1 for of_bucket in parts.values()) else stored


def review_counts_daily_stream(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Log which reviews were written on which UTC day, as they arrive.

    Each batch appends its distinct ``day, review_id`` pairs. Later versions
    and repeated deliveries only repeat pairs, however late they come, so the
    query needs neither state nor a watermark; ``current_review_counts``
    counts each review once.
    """
    arrived = _review_stream(spark, source_dir, max_files_per_trigger).select(utc_day("date_added").alias("day"), "review_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("append").parquet(log_dir)

    writer = arrived.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _run(writer, available_now)


def current_review_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """``day, n_reviews``: distinct reviews by the day they were written."""
    return spark.read.parquet(log_dir).groupBy("day").agg(F.count_distinct("review_id").alias("n_reviews"))

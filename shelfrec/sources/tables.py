"""Readers, writers and the declared schemas of the book-shelf tables.

Raw exports arrive as CSV (interactions) or JSON lines (genre votes and the
review feed); every stage after that hands over Parquet. Schemas are always
declared, never inferred, so a bad cell becomes NULL instead of changing a
column's type.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
    ]
)
INTERACTION_COLUMNS = [f.name for f in INTERACTIONS_SCHEMA.fields]

GENRE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("book_ref", T.StringType()),
        T.StructField("genres", T.MapType(T.StringType(), T.IntegerType())),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("book_ref", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date_added", T.TimestampNTZType()),
        T.StructField("date_updated", T.TimestampNTZType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("n_votes", T.IntegerType()),
        T.StructField("n_comments", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]

# Timestamps in JSON lines are UTC wall-clock text with optional microseconds.
JSON_TIMESTAMP_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
JSON_TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Column used to count lines that could not be parsed as JSON.
CORRUPT_COLUMN = "_corrupt_record"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_interactions_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read raw interaction CSV with the declared five-column integer schema.

    PERMISSIVE mode turns a cell that is not a whole number, and every cell
    missing from a short line, into NULL while keeping the row. The header
    line is skipped rather than read as a row of NULLs.
    """
    return (
        spark.read.schema(INTERACTIONS_SCHEMA)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(path)
    )


def read_genre_records_json(spark: SparkSession, path: str) -> DataFrame:
    """Read genre vote records from JSON lines as ``book_ref, genres MAP``.

    A declared map keeps every label exactly as written as a key; schema
    inference would instead make one struct field per label.
    """
    return spark.read.schema(GENRE_RECORDS_SCHEMA).json(path)


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the review feed from JSON lines with the declared schema.

    A malformed line becomes a row of NULLs; its raw text is kept in
    ``_corrupt_record`` so the caller can count it.
    """
    schema = T.StructType(REVIEWS_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("timestampNTZFormat", JSON_TIMESTAMP_READ_FORMAT)
        .json(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write a Parquet table. By default an existing path is an error, so a
    job never replaces data it did not write."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    This is the session's ``spark.checkpoint.dir``. A local session without one
    gets a folder below the warehouse; on a cluster that is an error, because
    executors may not see the same folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shelfrec-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where later steps must all see exactly the same rows (for example
    global row numbering, whose partition ids and positions are stored as
    columns), and where a lost executor must not force a long recomputation.
    One write pass, unlike an RDD checkpoint of an unpersisted plan, which
    computes the plan twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)




def sql_view(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name, e.g. ``sql_view(spark,
    "SELECT * FROM {r} WHERE rating > 3", r=df)``; names never collide with
    other sessions' views."""
    return spark.sql(sql, **tables)

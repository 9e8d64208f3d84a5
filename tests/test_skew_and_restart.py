"""A user holding a third of all rows, and a CSV stream stopped and restarted."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfrec.operators import split as sp
from shelfrec.streaming import jobs
from tests.oracle import multiset, spark_rows

SCHEMA = "user_id bigint, book_id bigint, is_read int, rating int, is_reviewed int"


def test_hot_user_numbering_spans_partitions(spark):
    hot = [(17, b % 700, 1, 1 + b % 5, 0) for b in range(3000)]
    rest = [(u, b, 0, 3, 0) for u in range(100, 400) for b in range(20)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(6)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    # Keep the sort's partitions as they are, as with data of realistic size.
    spark.conf.set(key, "false")
    try:
        sorted_rows = df.orderBy(*[F.col(c) for c in ("user_id", *sp.USER_ROW_ORDER)]).withColumn(
            "_pid", F.spark_partition_id()
        )
        assert sorted_rows.where("user_id = 17").select("_pid").distinct().count() > 1
        out = sp.number_rows(df, sp.USER_ROW_ORDER, group=("user_id",))
        got = sorted(r.row_num for r in out.where("user_id = 17").collect())
        per_user = out.groupBy("user_id").agg(F.max("row_num").alias("m"), F.count(F.lit(1)).alias("n"))
        mismatched = per_user.where("m != n").count()
    finally:
        spark.conf.set(key, before)
    assert got == list(range(1, 3001))
    assert mismatched == 0


def test_csv_stream_restart_reads_each_file_once(spark):
    d = tempfile.mkdtemp(prefix="shelfrec-test-")
    src, out, ckpt = os.path.join(d, "in"), os.path.join(d, "out"), os.path.join(d, "ckpt")
    os.makedirs(src)
    # Made-up files, one with a bad cell and one with a short line.
    files = [
        "user_id,book_id,is_read,rating,is_reviewed\n1,10,1,5,0\n1,10,1,5,0\n",
        "user_id,book_id,is_read,rating,is_reviewed\n2,x,1,4,0\n",
        "user_id,book_id,is_read,rating,is_reviewed\n3,30\n4,40,0,0,1\n",
    ]
    expected = []
    for i, text in enumerate(files):
        with open(os.path.join(src, f"part-{i}.csv"), "w") as f:
            f.write(text)
        jobs.ingest_interactions_csv(spark, src, out, ckpt, max_files_per_trigger=1)
    jobs.ingest_interactions_csv(spark, src, out, ckpt)
    expected = [(1, 10, 1, 5, 0), (1, 10, 1, 5, 0), (2, None, 1, 4, 0), (3, 30, None, None, None), (4, 40, 0, 0, 1)]
    assert multiset(spark_rows(spark.read.parquet(out))) == multiset(expected)

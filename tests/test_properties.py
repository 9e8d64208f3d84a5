"""Property tests: the split hash and the row numbering on generated rows."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrec.functions.columns import seeded_bucket, split_label
from shelfrec.operators.split import number_rows

ids = st.one_of(st.none(), st.integers(min_value=0, max_value=2**31 - 1))


def python_bucket(seed, *values):
    text = ":".join([str(seed)] + [str(v) for v in values if v is not None])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 10000


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=40), st.integers(min_value=0, max_value=999))
def test_seeded_bucket_matches_md5_text(spark, pairs, seed):
    df = spark.createDataFrame(pairs, "user_id bigint, book_id bigint")
    got = [r.b for r in df.select(seeded_bucket(seed, "user_id", "book_id").alias("b")).collect()]
    assert got == [python_bucket(seed, u, b) for u, b in pairs]


def test_split_label_thresholds(spark):
    df = spark.createDataFrame([(0,), (5999,), (6000,), (7999,), (8000,), (9999,)], "b long")
    got = [r.s for r in df.select(split_label(F.col("b")).alias("s")).collect()]
    assert got == ["train", "train", "validation", "validation", "test", "test"]


rows = st.lists(
    st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 2)), min_size=1, max_size=60
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_number_rows_is_a_row_number(spark, data):
    df = spark.createDataFrame(data, "g int, a int, b int").repartition(3)
    got = number_rows(df, ("a", "b"), group=("g",))
    w = Window.partitionBy("g").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    want = df.withColumn("row_num", F.row_number().over(w))
    def key(r):
        return tuple(-1 if v is None else v for v in r)

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))

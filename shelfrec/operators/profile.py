"""Row counts and column profiles of the preparation stages and splits.

Each profile is one aggregation over the data (partial aggregation per task,
then a tiny final merge); only the small result tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.functions.columns import SPLIT_NAMES

PROFILE_COLUMNS = ("user_id", "book_id", "rating")


def describe_splits(
    split_rows: DataFrame,
    columns: Sequence[str] = PROFILE_COLUMNS,
    splits: Sequence[str] = SPLIT_NAMES,
) -> DataFrame:
    """Per split and column: non-NULL count, mean, sample stddev, min, max.

    Typed DOUBLE statistics (``describe()`` would return strings). An empty
    split still has its rows, with ``n = 0`` and NULL statistics.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    per_split = split_rows.groupBy("split").agg(*aggs)
    spark: SparkSession = split_rows.sparkSession
    scaffold = spark.createDataFrame([(s,) for s in splits], "split string")
    full = scaffold.join(per_split, on="split", how="left")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"{c}__n"), F.lit(0)).cast("bigint").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    ).alias("_p")
    return full.select("split", stacked).select("split", "_p.*")


def stage_counts(stages: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """``stage, n_rows`` for named tables, one counting job per table."""
    schema = T.StructType([T.StructField("stage", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame([(name, df.count()) for name, df in stages.items()], schema)

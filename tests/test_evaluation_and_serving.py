"""Protocol comparison, saved lists, catalogue factors and review weights."""

import numpy as np
from pyspark.sql import functions as F

from shelfrec.operators.model import select_best


def test_best_grid_point_with_ties_and_missing_errors(spark):
    grid = spark.createDataFrame(
        [(30, 0.05, None), (20, 0.09, 0.9), (10, 0.07, 0.9), (10, 0.06, 0.9), (5, 0.05, 1.0)], "rank int, reg_param double, val_rmse double"
    )
    assert tuple(select_best(grid).first())[:2] == (10, 0.06)
    assert tuple(select_best(grid, higher_is_better=True).first())[:2] == (5, 0.05)
    unscored = grid.withColumn("val_rmse", F.lit(None).cast("double"))
    assert tuple(select_best(unscored).first())[:2] == (5, 0.05)

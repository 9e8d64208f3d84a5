"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id the factor model accepts: ids must fit a signed 32-bit integer.
MAX_MODEL_ID = 2147483647

# Number of hash buckets used by the seeded splits (bucket values 0..9999).
SPLIT_BUCKETS = 10000

# Default 60/20/20 row or user split, as bucket thresholds on 0..9999.
DEFAULT_SPLIT_WEIGHTS = (0.6, 0.2, 0.2)
SPLIT_NAMES = ("train", "validation", "test")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rated(rating: str | Column = "rating") -> Column:
    """True for rows that carry a star rating: not NULL and not 0."""
    r = col_of(rating)
    return r.isNotNull() & (r != 0)


def seeded_bucket(seed: int, *cols: str | Column) -> Column:
    """Deterministic bucket 0..9999 of ``'seed:col1:col2…'``.

    The text joins the seed and the decimal ids with colons; a NULL id and
    its colon are left out. The first eight hex digits of its MD5 are read as
    an unsigned integer and reduced mod 10000. The value depends only on the
    ids, never on partitioning or row order, so every copy of a row lands in
    the same bucket and reruns give identical splits.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(c).cast("string") for c in cols])
    return (
        F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(SPLIT_BUCKETS)
    )


def split_thresholds(weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS) -> list[int]:
    """Cumulative bucket thresholds for split weights, e.g. (6000, 8000)."""
    total = float(sum(weights))
    out, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        out.append(int(round(acc / total * SPLIT_BUCKETS)))
    return out


def split_label(
    bucket: Column,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    names: Sequence[str] = SPLIT_NAMES,
) -> Column:
    """Map a 0..9999 bucket to a split name by cumulative weights."""
    thresholds = split_thresholds(weights)
    expr = None
    for t, name in zip(thresholds, names):
        expr = F.when(bucket < t, F.lit(name)) if expr is None else expr.when(bucket < t, F.lit(name))
    return expr.otherwise(F.lit(names[len(thresholds)]))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays, computed in DOUBLE."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def round_half_up(c: str | Column) -> Column:
    """Nearest whole number, halves rounding up, returned as FLOAT; no clamping."""
    return F.round(col_of(c).cast("double"), 0).cast("float")


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def normalise_label(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case; inner text is kept."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def in_model_range(c: str | Column) -> Column:
    x = col_of(c)
    return (x >= 0) & (x <= MAX_MODEL_ID)


def squared_error(prediction: str | Column, rating: str | Column) -> Column:
    return F.pow(col_of(prediction).cast("double") - col_of(rating).cast("double"), 2)

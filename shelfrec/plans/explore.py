"""Two-dimensional maps of the learned factors, labelled by genre.

Book vectors are centred on their mean; the first two principal axes come
from MLlib's distributed PCA (a rank × rank covariance, so only a small
matrix reaches the driver). Users and books are projected onto those axes
with JVM-side array expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.operators import catalog
from shelfrec.plans.modeling import fit_train
from shelfrec.plans.preparation import prepare
from shelfrec.operators import model as mdl
from shelfrec.sources.tables import read_table


def principal_axes(book_factors: DataFrame, dims: int = 2) -> tuple[list[float], list[list[float]]]:
    """Mean book vector and the first ``dims`` principal axes.

    Each axis is signed so that its largest-magnitude element is positive.
    """
    vecs = book_factors.select(array_to_vector(F.col("features").cast("array<double>")).alias("v"))
    mean = vecs.select(vector_to_array(Summarizer.mean(F.col("v"))).alias("m")).first()["m"]
    model = PCA(k=dims, inputCol="v", outputCol="p").fit(vecs)
    pc = model.pc.toArray()
    axes = []
    for j in range(dims):
        col = [float(x) for x in pc[:, j]]
        pivot = max(range(len(col)), key=lambda i: abs(col[i]))
        axes.append(col if col[pivot] >= 0 else [-x for x in col])
    return [float(x) for x in mean], axes


def _project(features: str, mean: list[float], axis: list[float]) -> F.Column:
    centred = F.zip_with(
        F.col(features), F.array(*[F.lit(m) for m in mean]), lambda x, m: x.cast("double") - m
    )
    return F.aggregate(
        F.zip_with(centred, F.array(*[F.lit(a) for a in axis]), lambda c, a: c * a),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def project_factors(
    user_factors: DataFrame, book_factors: DataFrame, labels: DataFrame, dims: int = 2
) -> DataFrame:
    """``side, id, x, y, genre`` for every user and book factor row."""
    mean, axes = principal_axes(book_factors, dims)
    x_axis, y_axis = axes[0], axes[1]
    users = user_factors.select(
        F.lit("user").alias("side"), "id",
        _project("features", mean, x_axis).alias("x"), _project("features", mean, y_axis).alias("y"),
        F.lit(None).cast("string").alias("genre"),
    )
    books = (
        book_factors.join(labels.select(F.col("book_id").alias("id"), "genre"), on="id", how="left")
        .select(
            F.lit("book").alias("side"), "id",
            _project("features", mean, x_axis).alias("x"), _project("features", mean, y_axis).alias("y"),
            "genre",
        )
    )
    return users.unionByName(books)


def project_factors_job(spark: SparkSession, base_dir: str, modulus: int = 100) -> DataFrame:
    """Map the final model's users and books to two dimensions with genre labels."""
    p = prepare(spark, base_dir, modulus, count_stages=False)
    factors = fit_train(p, mdl.FINAL_RANK, mdl.FINAL_REG)
    labels = catalog.book_top_genre(
        catalog.explode_genres(read_table(spark, base_dir, "book_genres"), read_table(spark, base_dir, "book_map"))
    )
    return project_factors(factors.users, factors.items, labels)

"""Score the quality of texts by the labels of their nearest neighbours.

A text is described by its words and by the patterns that its letters, digits
and signs form. Singular vectors of a sample of labelled texts turn that into a
short latent-semantic vector. The labelled vectors are few enough to be sent to
every task, which computes all cosines between them and its own documents block
by block; the nearest labelled texts vote, each with a weight that grows with its
similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfrec.llm.words import hand_over_fewer_texts
from shelfrec.sources.tables import materialize, read_table

#: Labelled documents that vote, and those whose singular vectors span the latent space.
#: Both are chosen by a hash of their ids and bound what the driver and each task hold.
VOTERS, AXIS_DOCUMENTS = 10_000, 1_000
DIMENSIONS = 32
NEIGHBOURS = 15
#: Votes weigh by this power of the cosine.
SHARPNESS = 8
WORD_CELLS = 1024
#: Documents compared with all voters at once.
TOGETHER = 256


def _kinds() -> np.ndarray:
    """One of 16 kinds for each byte of UTF-8 text: blanks, line ends, letters, capitals, digits and groups of signs."""
    kinds = np.full(256, 2)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[signs] = 5 + np.arange(len(signs)) % 11
    kinds[:33] = 1
    kinds[32] = 0
    kinds[65:91] = 3
    kinds[48:58] = 4
    return kinds


KINDS = _kinds()


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of each pattern of three characters, of each word cell and of words said twice in a row."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    patterns = np.zeros(16**3)
    for a in range(0, len(raw) - 2, 1 << 20):
        k = KINDS[raw[a : a + (1 << 20) + 2]]
        patterns += np.bincount(k[:-2] * 256 + k[1:-1] * 16 + k[2:], minlength=16**3)
    words = (text or "").lower().encode().split()
    cells = np.bincount(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_CELLS, minlength=WORD_CELLS)
    twice = sum(map(bytes.__eq__, words, words[1:]))
    shares = [patterns / max(1, patterns.sum()), cells / max(1, len(words)), [twice / max(1, len(words))]]
    return np.sqrt(np.concatenate(shares)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Axes of the latent space, the voters' unit vectors and labels, and the share of good labels."""

    axes: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    share: float

    def vectors(self, texts: Iterable[str | None]) -> np.ndarray:
        """Unit vectors of the texts; a text without any content has a vector of zeros."""
        found = np.array([describe(t) @ self.axes for t in texts], np.float32).reshape(-1, self.axes.shape[1])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How good each text is, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), self.share)
        out = []
        k = min(NEIGHBOURS, len(self.labels))
        for a in range(0, len(texts), TOGETHER):
            cosines = self.vectors(texts[a : a + TOGETHER]) @ self.voters.T
            nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weights = np.clip(np.take_along_axis(cosines, nearest, 1), 0, 1).astype(float) ** SHARPNESS
            out.append(((weights * self.labels[nearest]).sum(axis=1) + 1e-6 * self.share) / (weights.sum(axis=1) + 1e-6))
        return np.concatenate(out) if out else np.empty(0)


def fit_quality(documents: DataFrame, labels: DataFrame, voters: int = VOTERS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``documents``.

    Labels with a NULL are ignored; a document labelled twice has the mean of its
    labels. Beyond ``voters`` labels a sample of about so many votes. Without
    labels every text scores 0.5.
    """
    hand_over_fewer_texts(documents.sparkSession)
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    n = known.count()
    if n > voters:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < voters)
    marked = materialize(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled_texts")
    n, share = marked.agg(F.count("*"), F.avg("quality")).first()
    if not n:
        return QualityModel(np.zeros((len(describe("")), 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"features": [describe(t).tobytes() for t in rows["text"]]})

    chosen = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n)) < AXIS_DOCUMENTS)
    listed = (marked if n <= AXIS_DOCUMENTS else chosen).select("text").mapInPandas(features, "features binary").collect()
    table = np.array([np.frombuffer(r["features"], np.float32) for r in listed]).reshape(len(listed), -1)
    axes = np.linalg.svd(table, full_matrices=False)[2][:DIMENSIONS].T if len(listed) else np.eye(len(describe("")), 1)
    space = QualityModel(axes.astype(np.float32), np.zeros((0, 1)), np.zeros(0), share)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"vector": [v.tobytes() for v in space.vectors(rows["text"])], "quality": rows["quality"]})

    voting = marked.select("text", "quality").mapInPandas(project, "vector binary, quality double").collect()
    vectors = np.array([np.frombuffer(r["vector"], np.float32) for r in voting])
    return QualityModel(space.axes, vectors, np.array([r["quality"] for r in voting]), share)


def score_quality(documents: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """Add the score of each whole text, from 0 to 1, as column ``name``; a column of that name is replaced.

    NULL and empty texts resemble no other and score the share of good labels.
    Repeated rows score alike, and an empty table stays empty.
    """

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.to_pylist()), pa.float64())

    return documents.withColumn(name, score("text"))


def is_held_out(doc_id: str) -> Column:
    """A third of all documents, chosen by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out for evaluation."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out("doc_id"))
    return score_quality(documents, fit_quality(documents, labels), "score").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

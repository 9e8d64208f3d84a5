"""Mine hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors store their angles to a few reference directions. By the triangle
inequality, two vectors' angle lies between the difference and the sum of their
angles to any reference; its cosine times both norms bounds their inner product.
Each shard sorts its vectors by nearest reference and angle and cuts them into
windows that keep their smallest and largest angles and norms. A query computes
inner products only in windows whose score bounds, widened for rounding, overlap
the scores it still looks for.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.llm.exact_search import whole_numbers
from shelfrec.sources.tables import materialize, read_table

#: Expected rows of a shard and queries of a block; a task holds one of each.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 2_048
WINDOW_ROWS = 256
#: Reference directions, and the vectors that they are chosen from.
REFERENCES, REFERENCE_SAMPLE = 8, 512
#: Relative error allowed for angles and cosines.
ROUNDING = 1e-7
HITS = "anchor_id long, positive_id long, vec_id long, score long"


def choose_references(sample: np.ndarray, many: int = REFERENCES) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other; one axis if there is no direction to choose."""
    norms = np.sqrt((sample**2).sum(axis=1))
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < many and nearest.min() < 1 - ROUNDING:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_and_norms(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of each vector to all references, and its norm. A vector of zeros stands at right angles."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    cosines = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def pack_shard(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> dict:
    """Rows in order of nearest reference and angle, with the angle and norm ranges of their windows."""
    angles, norms = angles_and_norms(vectors, references)
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    starts = np.arange(0, len(ids), WINDOW_ROWS)
    ranges = {
        name: (np.minimum.reduceat(values[order], starts), np.maximum.reduceat(values[order], starts))
        for name, values in (("angles", angles), ("norms", norms))
    }
    return {"ids": ids[order], "labels": labels[order], "vectors": vectors[order], **ranges}


def score_bounds(shard: dict, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with each window."""
    (low, high), (short, long) = shard["angles"], shard["norms"]
    mine = angles[:, None, :]
    nearest = np.maximum(np.maximum(low - mine, mine - high), 0).max(axis=2)
    farthest = np.minimum(np.minimum(mine + high, 2 * np.pi - mine - low), np.pi).min(axis=2)
    top, bottom = np.cos(nearest), np.cos(farthest)
    slack = ROUNDING * norms[:, None] * long + ROUNDING
    upper = norms[:, None] * np.where(top > 0, long, short) * top + slack
    lower = norms[:, None] * np.where(bottom > 0, short, long) * bottom - slack
    return lower, upper


def search_shard(shard: dict, asked: dict, references: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Best ids and scores of each query among the scores from ``least`` to ``most``.

    Only rows of the query's label count, or only others. Ties go to the smaller
    id; unused places have score minus infinity.
    """
    owner, anchors = asked["owner"], asked["vectors"]
    angles, norms = angles_and_norms(anchors, references)
    lower, upper = (bound[owner] for bound in score_bounds(shard, angles, norms))
    least, most = asked["least"].copy(), asked["most"]
    best_ids = np.full((len(owner), k), np.iinfo(np.int64).max)
    best = np.full((len(owner), k), -np.inf)
    for w in np.argsort(-upper.max(axis=0)):
        open_ = np.nonzero((upper[:, w] >= least) & (lower[:, w] <= most))[0]
        if not len(open_):
            continue
        rows = slice(w * WINDOW_ROWS, (w + 1) * WINDOW_ROWS)
        ids = shard["ids"][rows]
        needed, place = np.unique(owner[open_], return_inverse=True)
        scores = (anchors[needed] @ shard["vectors"][rows].T)[place]
        fits = (asked["labels"][open_, None] == shard["labels"][rows]) == same_label
        fits &= (scores >= least[open_, None]) & (scores <= most[open_, None]) & (asked["ids"][open_, None] != ids)
        some = fits.any(axis=1)
        open_, scores = open_[some], np.where(fits, scores, -np.inf)[some]
        all_scores = np.concatenate([best[open_], scores], axis=1)
        all_ids = np.concatenate([best_ids[open_], np.broadcast_to(ids, scores.shape)], axis=1)
        top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[open_], best_ids[open_] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
        least[open_] = np.maximum(least[open_], best[open_, -1])
    return best_ids, best


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Each anchor's best positives, and for each the best negatives that come close to it.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers whose inner products stay below 2^53; ``anchors`` names some of them
    by ``vec_id``. Positives are the ``positives`` other vectors of the anchor's
    label with the highest inner product. A negative has another label and scores
    from ``least_percent`` percent of the positive's score up to that score, so a
    positive below zero has none. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL take no part,
    of rows that share an id the smallest counts, and a shorter vector is compared
    as if zeros followed. Other columns are ignored; empty tables give no rows.
    """
    row = F.min(F.expr("struct(cast(label AS long) AS label, cast(vector AS array<double>) AS vector)")).alias("row")
    rows = vectors.dropna(subset=["vec_id", "label", "vector"]).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row)
    rows = materialize(rows.select("vec_id", "row.*"), "labelled")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // REFERENCE_SAMPLE))) == 0).select("vector")

    def matrix(listed: pd.Series | list) -> np.ndarray:
        out = np.zeros((len(listed), width))
        for row, v in zip(out, listed):
            row[: len(v)] = v
        return out

    references = choose_references(matrix([r["vector"] for r in sample.limit(4 * REFERENCE_SAMPLE).collect()]))
    shards = max(1, -(-n // SHARD_ROWS))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        shard = pack_shard(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]), references)
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], "packed": [pickle.dumps(shard)]})

    packed = materialize(
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInPandas(pack, "shard int, packed binary"),
        "shards",
    )

    def pack_queries(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["vec_id"].to_numpy()
        _, first, owner = np.unique(ids, return_index=True, return_inverse=True)
        asked = {c: part[c].to_numpy() for c in ("positive_id", "least", "most")}
        asked |= {"ids": ids, "labels": part["label"].to_numpy(), "owner": owner, "vectors": matrix(part["vector"].iloc[first])}
        return pd.DataFrame({"asked": [pickle.dumps(asked)]})

    def search(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The best ``k`` of each query, by blocks of queries that visit every shard."""
        queries = materialize(queries, "queries")
        blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
        asked = queries.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).applyInPandas(
            pack_queries, "asked binary"
        )

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for queries_here, shard in zip(batch["asked"], batch["packed"]):
                    q = pickle.loads(queries_here)
                    found, scores = search_shard(pickle.loads(shard), q, references, k, same_label)
                    hit = scores > -np.inf
                    columns = {"anchor_id": q["ids"], "positive_id": q["positive_id"]}
                    columns = {name: np.repeat(ids, hit.sum(axis=1)) for name, ids in columns.items()}
                    yield pd.DataFrame({**columns, "vec_id": found[hit], "score": scores[hit].astype(np.int64)})

        visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(packed, "shard")
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (
            visits.select("asked", "packed")
            .mapInPandas(visit, HITS)
            .withColumn("rank", F.row_number().over(best))  # k rows of each shard at most
            .where(F.col("rank") <= k)
        )

    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    anything = [F.lit(-1).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")]
    friends = search(chosen.select("*", *anything), positives, True)
    close = friends.where(F.col("score") >= 0).select(
        F.col("anchor_id").alias("vec_id"),
        F.col("vec_id").alias("positive_id"),
        F.expr(f"({least_percent} * score + 99) div 100").cast("double").alias("least"),
        F.col("score").cast("double").alias("most"),
    )
    close = materialize(close, "positives")
    found = search(chosen.join(close, "vec_id"), negatives, False)
    return found.join(close.select(F.col("vec_id").alias("anchor_id"), "positive_id", "most"), ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("most").cast("long").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def hard_negatives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; the label of every seventh is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", moved.alias("label"), whole_numbers(F.col("embedding")).alias("vector")
    )
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))

"""Exact top-k search by inner product.

Vectors are dealt into shards, each with a ball tree. A ball's centre and
radius bound the inner product of a query with everything inside it. Nodes are
taken in descending order of that bound, and a node is skipped for every query
whose k-th best score so far exceeds it. Queries first search their own shard;
the k-th scores found there are handed to the search of all other shards.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.sources.tables import materialize, read_table

#: Expected queries of a block and rows of a shard; a task holds one of each. Shards grow
#: from the smaller to the larger size once there are ``USUAL_SHARDS``, as every query visits each.
BLOCK_QUERIES, SHARD_ROWS, MOST_SHARD_ROWS, USUAL_SHARDS = 4_096, 16_384, 65_536, 64
LEAF_ROWS = 64
HITS = "query_id long, vec_id long, score long"


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A ball tree: rows reordered so that every node is a range of them."""
    order = np.arange(len(ids))
    nodes = []  # (first row, end, centre, radius, children)

    def grow(start: int, end: int) -> int:
        here = vectors[order[start:end]]
        centre = here.mean(axis=0)
        away = np.sqrt(((here - centre) ** 2).sum(axis=1))
        number = len(nodes)
        nodes.append([start, end, centre, away.max(), ()])
        if end - start > LEAF_ROWS and away.max() > 0:
            one = here[away.argmax()]
            other = here[((here - one) ** 2).sum(axis=1).argmax()]
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(here @ (other - one), half)]
            nodes[number][4] = (grow(start, start + half), grow(start + half, end))
        return number

    grow(0, len(ids))
    return {"ids": ids[order], "vectors": vectors[order], "nodes": nodes}


def search_tree(tree: dict, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ids and scores of each query, given a score its k-th best has at ``least``.

    Ties go to the smaller id; unused places have score minus infinity.
    """
    norms = np.sqrt((queries**2).sum(axis=1))
    best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
    best = np.full((len(ids), k), -np.inf)
    least = least.copy()

    def bound(number: int) -> np.ndarray:
        _, _, centre, radius, _ = tree["nodes"][number]
        exact = queries @ centre + norms * radius
        return exact + 1e-9 * (np.abs(exact) + norms * np.sqrt((centre**2).sum()) + 1)  # for rounding

    first = bound(0)
    heap = [(-first.max(), 0, first)]
    while heap:
        _, number, bounds = heapq.heappop(heap)
        open_ = np.nonzero(bounds >= least)[0]
        if not len(open_):
            continue
        start, end, _, _, children = tree["nodes"][number]
        if children:
            for child in children:
                bounds = bound(child)
                heapq.heappush(heap, (-bounds.max(), child, bounds))
            continue
        leaf = tree["ids"][start:end]
        scores = queries[open_] @ tree["vectors"][start:end].T
        scores[ids[open_, None] == leaf] = -np.inf
        better = (scores >= least[open_, None]).any(axis=1)
        open_, scores = open_[better], scores[better]
        all_scores = np.concatenate([best[open_], scores], axis=1)
        all_ids = np.concatenate([best_ids[open_], np.broadcast_to(leaf, scores.shape)], axis=1)
        top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[open_], best_ids[open_] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
        least[open_] = np.maximum(least[open_], best[open_, -1])
    return best_ids, best


def compact(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    most = np.abs(vectors).max(initial=0)
    return vectors.astype(next((t for t in (np.int8, np.int16, np.int32) if most <= np.iinfo(t).max), vectors.dtype))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL for vectors that are NULL or have a component that isn't finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, number), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_top_k(items: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest inner product for each query.

    Both tables have ``vec_id`` (BIGINT) and ``vector``, an array of whole
    numbers whose inner products stay below 2^53. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. An
    item never answers a query of its own id, and only vectors of equal length
    are compared. Rows with a NULL take no part, exact repeats count once, and
    a query gets fewer rows if there are fewer items.
    """
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.size("vector").alias("width")]
    items = materialize(items.select(*columns).dropna().distinct(), "vectors")
    n = items.count()
    shards = max(1, min(-(-n // SHARD_ROWS), USUAL_SHARDS), -(-n // MOST_SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.stack(rows["vector"].to_numpy()).astype(float)

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows["vec_id"].to_numpy(np.int64), matrix(rows))
        tree["vectors"] = compact(tree["vectors"])
        return pd.DataFrame({"width": [rows["width"].iloc[0]], "shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    trees = materialize(
        items.withColumn("shard", shard).groupBy("width", "shard").applyInPandas(plant, "width int, shard int, tree binary"),
        "trees",
    )
    asked = materialize(queries.select(*columns).dropna().distinct().withColumn("home", shard), "queries")
    n_asked = asked.count()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = (rows["vec_id"].to_numpy(np.int64), compact(matrix(rows)), rows["least"].to_numpy(float), rows["home"].to_numpy())
        return pd.DataFrame({"width": [rows["width"].iloc[0]], "home": [rows["home"].iloc[0]], "block": [pickle.dumps(block)]})

    def packed(rows: DataFrame, groups: int, *keys: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(1, -(-n_asked // (BLOCK_QUERIES * groups)))))
        return rows.withColumn("part", part).groupBy("width", *keys, "part").applyInPandas(pack, "width int, home int, block binary")

    def searched(blocks: DataFrame, at_home: bool) -> DataFrame:
        """Search each block in the tree of its ``shard``; queries are either all at home there or skip their home."""

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            place = tree = None
            for rows in batches:
                for width, number, planted, block in zip(rows["width"], rows["shard"], rows["tree"], rows["block"]):
                    if planted is not None:
                        place, tree = (width, number), pickle.loads(planted)
                    elif place == (width, number):
                        ids, vectors, least, homes = pickle.loads(block)
                        here = (homes == number) == at_home
                        if not here.any():
                            continue
                        ids = ids[here]
                        found, scores = search_tree(tree, ids, vectors[here].astype(float), least[here], k)
                        hit = scores > -np.inf
                        yield pd.DataFrame({"query_id": np.repeat(ids, hit.sum(axis=1)), "vec_id": found[hit], "score": scores[hit].astype(np.int64)})

        rows = trees.withColumn("block", F.lit(None).cast("binary")).unionByName(
            blocks.select("width", "shard", F.lit(None).cast("binary").alias("tree"), "block")
        )
        # A tree comes before the blocks that are searched in it, so it is handed over once.
        placed = rows.repartition("width", "shard").sortWithinPartitions("width", "shard", F.col("tree").isNull())
        return placed.mapInPandas(search, HITS)

    unknown = asked.withColumn("least", F.lit(float("-inf")))
    home = materialize(searched(packed(unknown, shards, "home").withColumn("shard", F.col("home")), True), "home")
    least = home.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least")
    )
    known = asked.join(least.hint("merge"), "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    others = searched(packed(known, 1).withColumn("shard", every), False)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.union(others)
        .withColumn("rank", F.row_number().over(best))  # k rows of each shard at most
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners, among all vectors, of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))

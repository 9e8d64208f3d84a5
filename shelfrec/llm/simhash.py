"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A fingerprint is embedded as its bit counts in sixteen 4-bit segments. The
Manhattan distance between two embeddings never exceeds the number of
differing bits, so a grid join in that space finds every possible partner:
fingerprints two bits apart have a fingerprint halfway between them, whose
grid cell lies within one step of both. Only fingerprints that share such a
cell with another, and of these only the ones that share a third of their bits
with another, are verified. Verification is exact and never lists pairs:
two fingerprints differ in at most two bits just when flipping at most one
bit of each can give the same value, and at most 65 fingerprints can reach
one value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfrec.llm.components import connected_components
from shelfrec.llm.words import hand_over_fewer_texts
from shelfrec.sources.tables import materialize, read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 4
LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once, which bounds memory for long texts.
BLOCK = 1 << 15


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text as a signed integer; zero without words.

    A bit is set when it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    stops = ends[width - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), BLOCK):
        hashes = np.array(
            [digest(joined[i:j], HASH_SEED) for i, j in zip(starts[k : k + BLOCK], stops[k : k + BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    """SimHash of whole texts given as UTF-8 bytes."""
    return text.map(simhash).astype("int64")


def _cell(mark: Column) -> Column:
    """All segment bit counts of a fingerprint, packed four bits each."""
    cell = F.lit(0).cast("long")
    for s in range(SEGMENTS):
        segment = F.shiftrightunsigned(mark, SEGMENT_BITS * s).bitwiseAND(F.lit(15))
        cell = cell.bitwiseOR(F.shiftleft(F.bit_count(segment).cast("long"), SEGMENT_BITS * s))
    return cell


def _cells_in_reach(cell: Column) -> Column:
    """The cell and all cells one step away from it."""
    around = [cell]
    for s in range(SEGMENTS):
        step = F.lit(1 << (SEGMENT_BITS * s)).cast("long")
        count = F.shiftrightunsigned(cell, SEGMENT_BITS * s).bitwiseAND(F.lit(15))
        around += [F.when(count > 0, cell - step), F.when(count < SEGMENT_BITS, cell + step)]
    return F.array_compact(F.array(*around))


def _thirds(mark: Column) -> Column:
    """Three bit ranges of a fingerprint, each with its number; two differing bits leave one range alike."""
    ranges = [(0, 21), (21, 21), (42, 22)]
    return F.array(
        *[
            F.shiftleft(F.shiftrightunsigned(mark, start).bitwiseAND(F.lit((1 << bits) - 1)), 2).bitwiseOR(F.lit(k))
            for k, (start, bits) in enumerate(ranges)
        ]
    )


def _sharing(marks: DataFrame, keys: Column) -> DataFrame:
    """The fingerprints that have one of their keys in common with another."""
    keyed = marks.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    return keyed.join(shared, "key", "left_semi").select("fingerprint").distinct()


def fingerprint_links(marks: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints at most two bits apart.

    ``marks`` has distinct values of ``fingerprint``. Every returned pair is
    that close, and every other such pair is connected through returned ones.
    """
    near = _sharing(marks.withColumn("cell", _cell(F.col("fingerprint"))), _cells_in_reach(F.col("cell")))
    near = _sharing(materialize(near, "near"), _thirds(F.col("fingerprint")))
    flips = [F.col("fingerprint")] + [
        F.col("fingerprint").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), k)) for k in range(64)
    ]
    return (
        near.select("fingerprint", F.explode(F.array(*flips)).alias("halfway"))
        .groupBy("halfway")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("close"))  # 65 at most
        .where(F.size("close") > 1)
        .select(F.col("close")[0].alias("a"), F.explode(F.slice("close", 2, 64)).alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``root`` (the
    group's own fingerprint) and ``component_id`` (its smallest ``doc_id``,
    NULL only if the group has none). Texts without words have fingerprint
    zero and are linked like any other. An empty table gives an empty result.
    """
    hand_over_fewer_texts(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))
    marked = materialize(marked, "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    members = connected_components(fingerprint_links(distinct.select("fingerprint")))
    rooted = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    rooted = materialize(rooted, "rooted")
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(first, "root")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every group, with all its columns.

    Of rows that repeat that id within a group one stays.
    """
    groups = materialize(near_duplicate_groups(documents), "groups")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"), F.max(first).alias("_first"))
    chosen = documents.join(ids.where("_first"), F.col("doc_id").eqNullSafe(F.col("_id")))
    # An id names one row, unless it is repeated; then the fingerprint tells which rows belong to which group.
    roots = groups.where(first).select(
        F.col("doc_id").alias("_rid"), F.col("fingerprint").alias("_mark"), F.col("root").alias("_root")
    )
    repeated = (
        chosen.where("_rows > 1")
        .withColumn("_own", fingerprint(F.col("text").cast("binary")))
        .join(roots.distinct(), F.col("_id").eqNullSafe(F.col("_rid")) & (F.col("_own") == F.col("_mark")))
        .dropDuplicates(["_root"])
    )
    return chosen.where("_rows = 1").select(*documents.columns).union(repeated.select(*documents.columns))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

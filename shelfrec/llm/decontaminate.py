"""Find benchmark items inside documents.

Containment search over word shingles. An item counts as found when at least
``containment`` of its distinct shingles occur in the document, however long
the document is. Items are partitioned by size; each keeps the smallest of
its shingle hashes as its signature, so many of them that a document holding
enough of the item must hold one of the signature: at most
``size - ceil(containment * size)`` shingles can be missing. Documents that
hit a signature are candidates, and these are checked shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Signatures are broadcast up to this many hashes (about 30 MB) and joined by a shuffle beyond.
BROADCAST_HASHES = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(words: Column, width: Column) -> Column:
    """Start positions (from 1) of all runs of ``width`` words."""
    last = F.size(words) - width + 1
    return F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def _shingle_hashes(words: Column, width: Column) -> Column:
    return F.transform(_windows(words, width), lambda i: F.xxhash64(F.slice(words, i, width)))


def _shingles(words: Column, width: Column) -> Column:
    return F.array_distinct(F.transform(_windows(words, width), lambda i: F.concat_ws(" ", F.slice(words, i, width))))


def item_signatures(items: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """Items with their shingle width, shingles and signature.

    An item of fewer words than a shingle is one shingle of its own width.
    Within a size class (sizes between two powers of two) the signature length
    follows from the largest size, so it suffices for every item of the class.
    """
    words = items.select(F.col("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = (
        words.withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("shingles", _shingles(F.col("words"), F.col("width")))
        .withColumn("hashes", F.array_sort(F.array_distinct(_shingle_hashes(F.col("words"), F.col("width")))))
        .withColumn("size_class", F.floor(F.log2(F.size("shingles"))).cast("int"))
    )
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    missing = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9))
    return sized.select(
        "item_id", "width", "shingles", F.slice("hashes", F.lit(1), (missing + 1).cast("int")).alias("signature")
    )


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Every (document, item) pair in which the document contains the item.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found``
    in the document and ``containment``, their ratio. Case, punctuation and
    line breaks don't matter. Texts that are NULL or have no words match
    nothing, and so do rows whose id is NULL, which a result couldn't name.
    Of repeated ids the best match counts. Empty tables give an empty result.
    """
    listed = materialize(
        item_signatures(items.where("item_id IS NOT NULL"), shingle_words, containment), "items"
    )
    signatures = listed.select("item_id", "width", F.explode("signature").alias("hash")).distinct()
    n_hashes, widths = signatures.agg(F.count("*"), F.collect_set("width")).first()
    if n_hashes <= BROADCAST_HASHES:
        signatures = F.broadcast(signatures)
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    worded = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    by_width = F.array(
        *[
            F.struct(F.lit(w).alias("width"), _shingle_hashes(F.col("words"), F.lit(w)).alias("hashes"))
            for w in sorted(widths) or [shingle_words]
        ]
    )
    hashed = worded.select("doc_id", F.explode(by_width).alias("s")).select(
        "doc_id", F.col("s.width").alias("width"), F.explode("s.hashes").alias("hash")
    )
    candidates = materialize(
        hashed.join(signatures, ["width", "hash"]).select("doc_id", "item_id").distinct(), "candidates"
    )
    there = _shingles(F.col("words"), F.col("width"))
    return (
        docs.join(candidates, "doc_id")
        .join(listed.select("item_id", "width", "shingles"), "item_id")
        .withColumn("words", words_of(F.col("text")))
        .select(
            "doc_id",
            "item_id",
            F.size("shingles").alias("n_shingles"),
            F.size(F.array_intersect("shingles", there)).alias("n_found"),
        )
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.max("n_found").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = contained_items(documents, items, **options).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found inside a document of the corpus."""
    return contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

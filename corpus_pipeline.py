"""Prepare a document corpus for training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold a benchmark item go, personal data is redacted, and the rest is
encoded. Every stage reads what the one before it wrote.

Stages keep repeated rows unless they remove them as duplicates, treat a NULL text
as an empty one, keep columns of any name, and turn an empty table into an empty
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm import bpe, decontaminate, personal_data, simhash, toxicity, words
from shelfrec.sources.tables import new_run_dir, read_table, write_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, learned from the labels, rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars``, if there, follows the new text."""
    redacted = personal_data.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, their number and whether they decode to the text.

    The new columns replace those of the same names.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    decoded = bpe.round_trip(rows, words.tokenizer_file(bpe.BYTE_BPE))
    added = {
        "ids": F.col("ids"),
        "n_tokens": (F.octet_length("ids") / 4).cast("long"),
        "round_trip": F.coalesce("text", F.lit("")) == F.col("decoded"),
    }
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in added]
    return decoded.select(*kept, *[column.alias(name) for name, column in added.items()])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_parquet(stage(spark, docs, sf_dir), new_run_dir(spark, name)))
    return docs

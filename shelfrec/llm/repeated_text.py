"""Remove long byte strings that occurred before, anywhere in the corpus.

Suffix sorting by blocks with a cover sample. Sample positions are chosen so
that any two equal strings of the given length hold a sample at the same
offset: the place of the smallest hash among the short cores inside the
string. (A periodic difference cover gives that guarantee too, but needs
several times as many samples, and the common offset depends on the pair.)
Spark sorts the suffixes that share a sample's rank as one bucket. Within a
bucket most ties are long: whole stretches of text are equal. They are
resolved by the rank of the sample's entire surroundings, without looking at
single suffixes; only buckets with differing surroundings are sorted suffix
by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.sources.tables import materialize, read_table

LENGTH = 100
#: Bytes of a core: shorter ones need fewer samples but match by chance, and then suffixes are sorted one by one.
CORE = 44
#: Random 64-bit numbers for the 256 byte values, the same in every process.
BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 64, 256, dtype=np.uint64)
KEY = ["id", "copy"]
NO_ID = -(1 << 63)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left ^ (right * np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def core_hashes(text: bytes, core: int) -> np.ndarray:
    """Hash of the ``core`` bytes from every position on, by doubling."""
    hashes, size = BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
    while size < core:
        step = min(size, core - size)
        hashes = _mix(hashes[:-step], hashes[step:])
        size += step
    return hashes


def cover_sample(text: bytes, length: int = LENGTH, core: int = CORE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of a text: rank (core hash), and the first and end start position of the strings they serve.

    Every string of ``length`` bytes is served by the first smallest hash of
    the cores inside it, so equal strings are served at equal offsets.
    """
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = core_hashes(text, core)
    least, at, size, width = hashes, np.arange(len(hashes), dtype=np.int32), 1, length - core + 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        size += step
    starts = np.concatenate(([0], np.nonzero(np.diff(at))[0] + 1)).astype(np.int32)
    return hashes[at[starts]].view(np.int64), starts, np.append(starts[1:], len(at)).astype(np.int32)


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)


def _rows(batch: pa.RecordBatch, lists: str | None = None) -> Iterator[tuple]:
    """Id, copy and text of each row, and the list column's range of items."""
    offsets = batch.column(lists).offsets.to_numpy() if lists else np.zeros(batch.num_rows + 1, int)
    columns = (batch.column(c).to_pylist() for c in KEY)
    for n, (i, copy) in enumerate(zip(*columns)):
        yield i, copy, batch.column("text")[n].as_py() or b"", slice(offsets[n], offsets[n + 1])


def _batch(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)


def _samples(texts: DataFrame, length: int) -> DataFrame:
    """All cover samples with their rank, the digest of their surroundings and the strings they serve."""
    names = ["rank", "around", *KEY, "start", "stop"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for i, copy, text, _ in _rows(batch):
                rank, start, stop = cover_sample(text, length)
                if len(rank):
                    same = np.full(len(rank), i), np.full(len(rank), copy, np.int32)
                    parts.append((rank, _digests(text, start, stop + length - 1), *same, start, stop))
                    size += len(rank)
                if size > 200_000:
                    yield _batch(parts, names)
                    parts, size = [], 0
            if parts:
                yield _batch(parts, names)

    return texts.mapInArrow(scan, "rank long, around long, id long, copy int, start int, stop int")


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Every string that the samples in column ``samples`` serve, as digest and position."""
    names = ["rank", "digest", *KEY, "start"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, start, stop = (c.to_numpy() for c in batch.column("samples").values.flatten())
            parts, size = [], 0
            for i, copy, text, mine in _rows(batch, "samples"):
                count = stop[mine] - start[mine]
                at = np.concatenate([np.arange(a, b, dtype=np.int32) for a, b in zip(start[mine], stop[mine])])
                same = np.full(len(at), i), np.full(len(at), copy, np.int32)
                parts.append((np.repeat(rank[mine], count), _digests(text, at, at + length), *same, at))
                size += len(at)
                if size > 200_000:
                    yield _batch(parts, names)
                    parts, size = [], 0
            if parts:
                yield _batch(parts, names)

    return texts.mapInArrow(scan, "rank long, digest long, id long, copy int, start int")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Take the strings that start in ``repeats`` out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, stop = (c.to_numpy() for c in batch.column("repeats").values.flatten())
            ids, sizes, kept, removed = [], [], [], []
            for i, _, text, mine in _rows(batch, "repeats"):
                order = np.argsort(start[mine], kind="stable")
                first, last = start[mine][order], np.maximum.accumulate(stop[mine][order] + length - 1)
                opens = np.append(True, first[1:] > last[:-1])[: len(first)]
                begins, ends = first[opens].tolist(), last[np.append(opens[1:], True)[: len(first)]].tolist()
                ids.append(None if i == NO_ID else i)
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])))
                removed.append([{"start": a, "end": b} for a, b in zip(begins, ends)])
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, spans)],
                ["doc_id", "n_bytes", "kept", "removed"],
            )

    return texts.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: int, end: int>>")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or before it in the
    same one. Strings are compared as they are in the input, may overlap, and
    never cross documents. Returns per row ``doc_id``, ``n_bytes``, ``kept``
    (the remaining UTF-8 bytes) and ``removed`` (byte ranges by start).

    A NULL text counts as empty and a NULL id as the smallest. Rows that repeat
    an id come in the order of their texts.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("binary").alias("text")
    )
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = texts.select("id", F.lit(1).alias("copy"), "text")
    else:
        number = F.row_number().over(Window.partitionBy("id").orderBy("text"))
        texts = materialize(texts.select("id", number.alias("copy"), "text"), "texts")

    bucket = Window.partitionBy("rank").orderBy("around", *KEY, "start")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = _samples(texts, length).select(
        "*",
        F.coalesce(F.lag("around").over(bucket) == F.col("around"), F.lit(False)).alias("again"),
        (F.first("around").over(whole) != F.last("around").over(whole)).alias("mixed"),
    )
    ranked = materialize(ranked.where("again OR mixed").drop("around", "mixed"), "ranked")

    # The first sample of each surroundings stands for all of them in its bucket.
    open_ = ranked.where("NOT again").groupBy(*KEY).agg(F.collect_list(F.struct("rank", "start", "stop")).alias("samples"))
    order = Window.partitionBy("rank", "digest").orderBy(*KEY, "start")
    single = (
        _suffixes(texts.join(open_, KEY), length)
        .withColumn("before", F.lag("start").over(order))
        .where("before IS NOT NULL")
        .select(*KEY, "start", (F.col("start") + 1).alias("stop"))
    )
    repeats = (
        ranked.where("again")
        .select(*KEY, "start", "stop")
        .union(single)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    )
    none = F.array().cast("array<struct<start: int, stop: int>>")
    return _cut(texts.join(repeats, KEY, "left").withColumn("repeats", F.coalesce("repeats", none)), length)


def repeated_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove strings of 100 bytes that occurred before from every document; describe what is left."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Store token ids in compressed binary files and read them back.

A file row is a segment: consecutive documents, their lengths, one static
frequency table and the blocks coded with it by a range asymmetric numeral
system. A block interleaves many coders ("lanes"), and is cut into sections
that each start from their own checkpoint (coder states and word offset), so
all sections of a block are decoded side by side. Each block has a checksum
of its ids. Rows are written and read by Spark, so files can lie in any store.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfrec.llm.word_encoder import WordEncoder
from shelfrec.llm.words import hand_over_fewer_texts, in_blocks, tokenizer_file
from shelfrec.sources.tables import new_run_dir, read_table, write_parquet

WORD_BPE = "word_bpe_49k.json"
END_ID = 2
#: Documents of a file, about 60 MB of ids, and files that are written at most.
FILE_DOCUMENTS, MOST_FILES = 20_000, 10_000
SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 19
LANES, SECTIONS = 512, 4
LOWEST = np.uint64(1 << 31)
FREQUENCY_BITS = 18

BLOCK = pa.struct(
    [("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("offsets", pa.list_(pa.int32())), ("crc32", pa.int64())]
)
SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        ("blocks", pa.list_(BLOCK)),
    ]
)
SEGMENT_DDL = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary, "
    "blocks array<struct<n: int, states: binary, words: binary, offsets: array<int>, crc32: long>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, their frequencies (at least 1 each) and the power of two these add up to."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(FREQUENCY_BITS, len(symbols).bit_length() + 2)
    frequencies = 1 + counts * ((1 << bits) - len(symbols)) // max(1, counts.sum())
    if len(symbols):
        frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
    return symbols, frequencies, bits


def encode_block(ranks: np.ndarray, frequencies: np.ndarray, bits: int) -> tuple[bytes, bytes, list[int]]:
    """Code symbol numbers: final coder states, 32-bit words and each section's first word."""
    steps = -(-len(ranks) // (SECTIONS * LANES))
    padded = np.full(SECTIONS * steps * LANES, frequencies.argmax())
    padded[: len(ranks)] = ranks
    grid = padded.reshape(SECTIONS, steps, LANES)
    size = frequencies.astype(np.uint64)
    first = np.cumsum(size) - size
    shift, word = np.uint64(bits), np.uint64(32)
    state = np.full((SECTIONS, LANES), LOWEST)
    words = np.empty((steps, SECTIONS, LANES), np.uint32)
    put = np.empty((steps, SECTIONS, LANES), bool)
    for t in range(steps - 1, -1, -1):
        f = size[grid[:, t]]
        np.greater_equal(state, f << (np.uint64(63) - shift), out=put[t])
        words[t] = state  # the low half
        state = np.where(put[t], state >> word, state)
        share = state // f
        state = (share << shift) + (state - share * f) + first[grid[:, t]]
    put, words = put.transpose(1, 0, 2), words.transpose(1, 0, 2)
    offsets = np.concatenate(([0], np.cumsum(put.sum(axis=(1, 2)))[:-1]))
    return state.astype("<u8").tobytes(), words[put].astype("<u4").tobytes(), offsets.tolist()


def decode_block(block: dict, frequencies: np.ndarray, bits: int) -> np.ndarray:
    """The symbol numbers of a block; all its sections advance together."""
    steps = -(-block["n"] // (SECTIONS * LANES))
    size = frequencies.astype(np.uint64)
    first = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), frequencies)
    shift, word, low = np.uint64(bits), np.uint64(32), np.uint64((1 << bits) - 1)
    state = np.frombuffer(block["states"], "<u8").reshape(SECTIONS, LANES).copy()
    words = np.frombuffer(block["words"], "<u4")
    at = np.array(block["offsets"])[:, None]
    out = np.empty((SECTIONS, steps, LANES), np.int64)
    for t in range(steps):
        slot = state & low
        symbol = out[:, t] = owner[slot.astype(np.int64)]
        state = size[symbol] * (state >> shift) + slot - first[symbol]
        take = state < LOWEST
        place = at + np.cumsum(take, axis=1)
        state[take] = (state[take] << word) | words[place[take] - 1]
        at = place[:, -1:]
    return out.reshape(-1)[: block["n"]]


def write_segment(part: int, number: int, doc_ids: list, ids: list[bytes]) -> dict:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    symbols, frequencies, bits = frequency_table(tokens)
    ranks = np.searchsorted(symbols, tokens)
    blocks = []
    for k in range(0, len(tokens), BLOCK_TOKENS):
        states, words, offsets = encode_block(ranks[k : k + BLOCK_TOKENS], frequencies, bits)
        chunk = tokens[k : k + BLOCK_TOKENS]
        blocks.append({"n": len(chunk), "states": states, "words": words, "offsets": offsets, "crc32": zlib.crc32(chunk.tobytes())})
    return {
        "part": part,
        "segment": number,
        "doc_ids": doc_ids,
        "lengths": [len(i) // 4 for i in ids],
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
        "blocks": blocks,
    }


def read_segment(row: dict) -> Iterator[bytes]:
    """The ids of each document of a segment; a block that fails its checksum is an error."""
    symbols, frequencies = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4").astype(np.int64)
    bits = int(frequencies.sum()).bit_length() - 1
    decoded = []
    for block in row["blocks"]:
        chunk = symbols[decode_block(block, frequencies, bits)].astype("<u4").tobytes()
        if zlib.crc32(chunk) != block["crc32"]:
            raise ValueError(f"token file damaged in part {row['part']}, segment {row['segment']}")
        decoded.append(chunk)
    tokens, at = memoryview(b"".join(decoded)), 0
    for n in row["lengths"]:
        yield bytes(tokens[4 * at : 4 * (at + n)])
        at += n


def write_token_files(encoded: DataFrame, path: str) -> str:
    """Write ``doc_id`` and ``ids`` (little-endian unsigned 32-bit) in ascending ``doc_id`` order.

    Each file holds a range of ids, and the files' names follow the same order; a
    NULL id comes first. Their number grows with the documents.
    """
    parts = min(MOST_FILES, max(int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")), encoded.count() // FILE_DOCUMENTS))
    cuts = encoded.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, number, doc_ids, ids, size = None, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([write_segment(here, number, doc_ids, ids)], SEGMENT)

        for batch in batches:
            for part, doc_id, i in zip(*(batch.column(c) for c in ("part", "doc_id", "ids"))):
                if ids and (size >= 4 * SEGMENT_TOKENS or part.as_py() != here):
                    yield segment()
                    number, doc_ids, ids, size = number + 1, [], [], 0
                here = part.as_py()
                doc_ids.append(doc_id.as_py())
                ids.append(i.as_py() or b"")
                size += len(ids[-1])
        if ids:
            yield segment()

    ordered = (
        encoded.select(part.cast("int").alias("part"), "doc_id", "ids")
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", "doc_id", "ids")
    )
    return write_parquet(ordered.mapInArrow(pack, SEGMENT_DDL), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    segments = spark.read.parquet(path)
    sizes = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per part at most is numbered in a single task.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("a"))
    starts = (
        sizes.withColumn("b", before(Window.partitionBy("part").orderBy("segment")))
        .join(parts, "part")
        .select("part", "segment", (F.col("a") + F.col("b")).alias("first"))
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                starts = np.cumsum([0, *row["lengths"]])[:-1]
                columns = [
                    pa.array([row["part"]] * len(starts), pa.int32()),
                    pa.array([row["segment"]] * len(starts), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(list(read_segment(row)), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "at", "ids"])

    documents = segments.mapInArrow(unpack, "part int, segment int, doc_id long, at long, ids binary")
    return documents.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "ids")


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def word_ids(documents: DataFrame, tokenizer_path: str, end_id: int | None = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, followed by ``end_id``.

    For tokenizers that drop white space. A NULL or empty text has only the end id.
    """
    hand_over_fewer_texts(documents.sparkSession)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(BinaryType())
    def encode(text: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_path)
        return pa.array([i + end for texts in in_blocks(text.to_pylist()) for i in encoder(texts)], pa.binary())

    return documents.select(F.col("doc_id").cast("long"), encode("text").alias("ids"))


def token_files_job(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus's token ids to files, read them back and describe each document's."""
    encoded = word_ids(read_table(spark, base_dir, "documents"), tokenizer_path or tokenizer_file(WORD_BPE))
    path = write_token_files(encoded, new_run_dir(spark, "tokens"))
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

"""BPE encoding and decoding with a lexicon of frequent words.

The corpus's most frequent pieces (words with the space before them) are
compiled with their ids into a minimal acyclic transducer: a letter automaton
that shares prefixes and suffixes, whose arcs add up to a word's number in
alphabetical order, which leads to its ids. Workers map the file into memory
and look up all new pieces of a block of texts at once. Pieces outside the
lexicon are merged by the tokenizer itself, so ids never depend on what the
lexicon holds.
"""

from __future__ import annotations

import functools
import os
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from shelfrec.llm.words import SPACED_PIECES, PieceEncoder, hand_over_fewer_texts, in_blocks, merge_pieces, token_bytes, tokenizer_file
from shelfrec.sources.tables import materialize, read_table

BYTE_BPE = "byte_bpe_50k.json"
#: Frequent pieces compiled into the lexicon, about 4 MB; the rest are merged when met.
LEXICON_PIECES = 1 << 16
LONGEST_PIECE = 64


def frequent_pieces(documents: DataFrame, tokenizer_path: str, limit: int = LEXICON_PIECES) -> list[str]:
    """The pieces that occur most often in all texts, about ``limit`` at most.

    Of those near the least count a share is drawn by hash.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = PieceEncoder(tokenizer_path, SPACED_PIECES, None).split
        counts = Counter()
        for rows in batches:
            for texts in in_blocks(rows["text"].tolist()):
                for text in texts:
                    counts.update(split(text or ""))
                if len(counts) > max(limit, 1 << 16):
                    yield pd.DataFrame(counts.items(), columns=["piece", "n"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["piece", "n"])

    counted = documents.select("text").mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    short = materialize(counted.where((F.col("n") > 1) & (F.length("piece") <= LONGEST_PIECE)), "pieces")
    # Steps of a twelfth in the count, so that the driver learns the least count from few rows.
    step = F.floor(F.log2("n") * 8)
    left, least, share = limit, 0, 1.0
    for r in short.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if r["count"] >= left:
            least, share = r["step"], left / r["count"]
            break
        left -= r["count"]
    drawn = F.pmod(F.xxhash64("piece"), F.lit(1 << 20)) < int(share * (1 << 20))
    return sorted(r["piece"] for r in short.where((step > least) | ((step == least) & drawn)).select("piece").collect())


def compile_lexicon(outputs: dict[bytes, bytes]) -> np.ndarray:
    """Minimal acyclic transducer from words to their ids, as one array of integers.

    Words are added in order. A state is final as soon as the next word leaves
    it, and then replaced by an equal one if there is one.
    """
    known: dict[tuple, int] = {}
    final, reach, arcs = [], [], []  # by state: end of a word, words from here, (letter, target)

    def register(state: tuple[bool, list]) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(final)
            final.append(state[0])
            reach.append(state[0] + sum(reach[t] for _, t in state[1]))
            arcs.append(key[1])
        return known[key]

    path, last = [[False, []]], b""
    for word in [*sorted(outputs), None]:
        shared = 0 if word is None else len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            target = register(path.pop())
            path[-1][1].append((last[len(path) - 1], target))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
    start = register(path[0])

    keys, targets, skips = [], [], []
    for s, out in enumerate(arcs):
        before = int(final[s])
        for letter, target in out:
            keys.append(s * 256 + letter)
            targets.append(target)
            skips.append(before)
            before += reach[target]
    ids = [np.frombuffer(outputs[w], "<u4") for w in sorted(outputs)]
    stops = np.cumsum([0] + [len(i) for i in ids])
    parts = [keys, targets, skips, final, stops, np.concatenate(ids) if ids else []]
    return np.concatenate([[start], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, many at once."""

    def __init__(self, table: np.ndarray):
        self.start, sizes = int(table[0]), table[1:7]
        bounds = 7 + np.concatenate(([0], np.cumsum(sizes)))
        self.keys, self.targets, self.skips, self.final, self.stops, self.ids = (
            table[a:b] for a, b in zip(bounds, bounds[1:])
        )

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids, or None if the lexicon doesn't hold it."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(size) - size
        letters = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        alive = np.nonzero((size > 0) & (len(self.keys) > 0))[0]
        ended = []
        depth = 0
        while len(alive):
            key = state[alive] * 256 + letters[begin[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            alive, arc = alive[found], arc[found]
            number[alive] += self.skips[arc]
            state[alive] = self.targets[arc]
            depth += 1
            done = size[alive] == depth
            ended.append(alive[done])
            alive = alive[~done]
        out: list[bytes | None] = [None] * len(words)
        ended = np.concatenate(ended) if ended else np.empty(0, np.int64)
        ended = ended[self.final[state[ended]] == 1]
        ids = self.ids.astype("<u4")
        for w, a, b in zip(ended.tolist(), self.stops[number[ended]].tolist(), self.stops[number[ended] + 1].tolist()):
            out[w] = ids[a:b].tobytes()
        return out


def share_lexicon(spark: SparkSession, pieces: list[str], tokenizer_path: str) -> str:
    """Compile the pieces and hand the file to all executors; returns its name there."""
    table = compile_lexicon({p.encode(): ids for p, ids in zip(pieces, merge_pieces(tokenizer_path, pieces))})
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as out:
        np.save(out, table)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@functools.lru_cache(maxsize=1)
def _encoder(lexicon_name: str, tokenizer_path: str) -> PieceEncoder:
    lookup = Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r"))

    def encode(pieces: list[str]) -> list[bytes]:
        ids = lookup([p.encode() for p in pieces])
        unseen = [k for k, i in enumerate(ids) if i is None]
        for k, merged in zip(unseen, merge_pieces(tokenizer_path, [pieces[k] for k in unseen])):
            ids[k] = merged
        return ids

    return PieceEncoder(tokenizer_path, SPACED_PIECES, encode)


def _encode(text: pa.Array, lexicon_name: str, tokenizer_path: str) -> pa.Array:
    encoder = _encoder(lexicon_name, tokenizer_path)
    return pa.array([i for texts in in_blocks(text.to_pylist()) for i in encoder(texts)], pa.binary())


def _decode(ids: pa.Array, tokenizer_path: str) -> pa.Array:
    of = token_bytes(tokenizer_path).__getitem__
    texts = (b"".join(map(of, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids)
    return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())


def _corpus_lexicon(documents: DataFrame, tokenizer_path: str, lexicon_pieces: int) -> str:
    hand_over_fewer_texts(documents.sparkSession)
    pieces = frequent_pieces(documents, tokenizer_path, lexicon_pieces)
    return share_lexicon(documents.sparkSession, pieces, tokenizer_path)


def encode_texts(documents: DataFrame, tokenizer_path: str, lexicon_pieces: int = LEXICON_PIECES) -> DataFrame:
    """Add ``ids``: each whole text's token ids as little-endian unsigned 32-bit integers.

    The tokenizer must be a byte-level BPE that keeps white space. Strings of
    its special tokens become those tokens. A NULL or empty text has no ids.
    All rows and columns stay; a column named ``ids`` is replaced.
    """
    name = _corpus_lexicon(documents, tokenizer_path, lexicon_pieces)

    @F.arrow_udf(BinaryType())
    def encode(text: pa.Array) -> pa.Array:
        return _encode(text, name, tokenizer_path)

    return documents.withColumn("ids", encode("text"))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, tokenizer_path)

    return encoded.withColumn("decoded", decode("ids"))


def round_trip(documents: DataFrame, tokenizer_path: str, lexicon_pieces: int = LEXICON_PIECES) -> DataFrame:
    """Add ``ids`` and ``decoded``, as ``encode_texts`` and ``decode_ids`` do one after the other.

    One Python worker a task does both, instead of two that each hold a tokenizer.
    """
    name = _corpus_lexicon(documents, tokenizer_path, lexicon_pieces)

    @F.arrow_udf("ids binary, decoded string")
    def both(text: pa.Array) -> pa.Array:
        ids = _encode(text, name, tokenizer_path)
        return pa.StructArray.from_arrays([ids, _decode(ids, tokenizer_path)], ["ids", "decoded"])

    result = both("text")
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def token_digests_job(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every text of the corpus; digests of ids and decoded text."""
    path = tokenizer_path or tokenizer_file(BYTE_BPE)
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return round_trip(documents, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

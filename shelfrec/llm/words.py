"""Encode text by its distinct words, with a tokenizer file of the tokenizers library.

BPE never merges across white space, so a text's ids are the ids of its
pieces in order. Each distinct piece is encoded once and remembered.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Unicode white space, as tokenizer patterns understand ``\s``.
SPACE = "\t-\r \x85\xa0  -     　"
#: A run of ASCII letters that no other letter follows: tokenizers always cut after it,
#: and without the punctuation behind them far fewer words differ.
_LETTERS = r"[A-Za-z]++(?![^\x00-\x7f])"
#: Such letters and runs of other characters, each with a space before it if there is one.
#: White space that remains stays together, except the last character before a run.
SPACED_PIECES = re.compile(f" ?{_LETTERS}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Pieces that keep their length and their ids when others stand beside them.
SPACED_ALIKE = re.compile(f" [^{SPACE}]+")
#: Remembered pieces of a worker, about 60 MB; beyond that it starts afresh.
REMEMBERED = 250_000
#: Pieces handed to the tokenizer at once.
TOGETHER = 1_000


def hand_over_fewer_texts(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Spark pass at most so many rows to Python at once: texts are large, and a batch is held whole.

    This sets the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` if it is higher.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer, without truncation or padding; once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte.

    A visible byte is the character of that number; the others are the next free
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE, by id."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


@functools.cache
def token_sizes(path: str) -> np.ndarray:
    """How many bytes of text every token stands for, by id."""
    return np.array(list(map(len, token_bytes(path))))


def merge_pieces(path: str, pieces: list[str]) -> list[bytes]:
    """Each piece's ids as little-endian unsigned 32-bit integers, by the tokenizer's own merges.

    Pieces that begin with a space are encoded many at once, as one text, and told
    apart by the lengths of their tokens.
    """
    encode = functools.partial(load_tokenizer(path).encode_batch_fast, add_special_tokens=False)
    out: list[bytes] = [b""] * len(pieces)
    joined = [k for k, p in enumerate(pieces) if SPACED_ALIKE.fullmatch(p)]
    alone = sorted(set(range(len(pieces))).difference(joined))
    for a in range(0, len(joined), TOGETHER):
        group = joined[a : a + TOGETHER]
        ids = np.array(encode(["".join(pieces[k] for k in group)])[0].ids, "<u4")
        reached = np.cumsum(token_sizes(path)[ids])
        wanted = np.cumsum([len(pieces[k].encode()) for k in group])
        last = np.searchsorted(reached, wanted)
        if reached[-1] != wanted[-1] or (reached[last] != wanted).any():
            alone += group
            continue
        raw, stops = ids.tobytes(), (4 * last + 4).tolist()
        for k, i, j in zip(group, [0, *stops], stops):
            out[k] = raw[i:j]
    for a in range(0, len(alone), TOGETHER):
        group = alone[a : a + TOGETHER]
        for k, e in zip(group, encode([pieces[k] for k in group])):
            out[k] = np.array(e.ids, "<u4").tobytes()
    return out


class PieceEncoder:
    """Encodes texts piece by piece and remembers what it has met."""

    def __init__(self, path: str, pieces: re.Pattern, encode: Callable[[list[str]], Iterable[bytes]]):
        self.find, self.encode, self.known = pieces.findall, encode, {}
        special = [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]
        self.special = set(special)
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def split(self, text: str) -> list[str]:
        """The pieces of a text; strings of special tokens are pieces of their own."""
        if self.cut is None or not self.cut.search(text):
            return self.find(text)
        return [p for part in self.cut.split(text) for p in ([part] if part in self.special else self.find(part))]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [self.split(t or "") for t in texts]
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.encode(new)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, pieces)) for pieces in split]


def in_blocks(texts: list[str | None], characters: int = 1 << 21) -> Iterable[list[str | None]]:
    """Consecutive texts in lists of about so many characters, at least one text each."""
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t or "")
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block

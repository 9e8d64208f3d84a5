"""Encode texts with a BPE that drops white space, word by word.

Texts become codes of their distinct words, and ids are copied from a table of
the words' ids, for all texts of a block at once. A worker merges a word when it
meets it first, and forgets only words that it has rarely met.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from shelfrec.llm.words import SPACE, PieceEncoder, byte_letters, load_tokenizer

#: Letters of Western languages that no normal form joins or splits.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
#: Words of such letters, and runs of other characters without white space.
PIECES = re.compile(f"[{LETTERS}]++(?![^\x00-\x7f])|[^{SPACE}]+")
#: Words that a worker keeps when it holds twice as many; together about 60 MB.
REMEMBERED = 150_000
#: Words handed to the tokenizer at once.
TOGETHER = 1_000


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        return code


def _copied(ids: np.ndarray, stops: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all codes, one after the other, and where each code's end."""
    n = sizes[codes]
    ends = np.cumsum(n)
    return ids[np.repeat(stops[codes] - ends, n) + np.arange(n.sum())], ends


class WordEncoder:
    """Encodes texts with a tokenizer file whose words end in tokens of their own.

    The tokenizer must be a byte-level BPE with a mark for the end of a word, drop
    white space and keep letters together, as patterns with ``\\p{L}+`` do.
    """

    def __init__(self, path: str):
        whole = load_tokenizer(path)
        self.split = PieceEncoder(path, PIECES, None).split
        self.encode = functools.partial(whole.encode_batch_fast, add_special_tokens=False)
        # The merges alone, for words of plain letters that are already in normal form.
        merges = Tokenizer(whole.model)
        merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.merge = functools.partial(merges.encode_batch_fast, add_special_tokens=False)
        mark, vocabulary = whole.model.end_of_word_suffix, whole.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        letters = [chr(c) for c in range(256) if WORD.fullmatch(chr(c))]
        normal = whole.normalizer.normalize_str(" ".join(letters)).split(" ") if whole.normalizer else letters
        spelled = ("".join(map(byte_letters().__getitem__, n.encode())) for n in normal)
        self.spellings = dict(zip(map(ord, letters), spelled))
        self.codes = _Codes()
        self.uses = self.sizes = self.stops = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Merge new words, which have the next codes."""
        plain = np.array([WORD.fullmatch(w) is not None for w in words], bool)
        sizes = np.zeros(len(words), np.int64)
        spelled = " ".join(itertools.compress(words, plain)).translate(self.spellings).split(" ")
        merged = [
            np.array(self.merge([" ".join(spelled[a : a + TOGETHER])])[0].ids, np.uint32) for a in range(0, len(spelled), TOGETHER)
        ]
        merged = np.concatenate(merged)
        ends = np.nonzero(self.is_end[merged])[0] + 1
        sizes[plain] = np.diff(ends, prepend=0)
        others = [e.ids for e in self.encode(list(itertools.compress(words, ~plain)))]
        sizes[~plain] = list(map(len, others))
        # Ids stand in the order of plain words, then others; ``stops`` says where each word's end.
        stops = np.empty(len(words), np.int64)
        order = np.concatenate([np.nonzero(plain)[0], np.nonzero(~plain)[0]])
        stops[order] = len(self.ids) + np.cumsum(sizes[order])
        self.ids = np.concatenate([self.ids, merged, np.array(list(itertools.chain(*others)), np.uint32)])
        self.sizes, self.stops = np.append(self.sizes, sizes), np.append(self.stops, stops)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def _forget(self) -> None:
        """Keep the words met most often."""
        kept = np.sort(np.argpartition(-self.uses, REMEMBERED)[:REMEMBERED])
        words = list(self.codes)
        self.ids, self.stops = _copied(self.ids, self.stops, self.sizes, kept)
        self.codes = _Codes(zip([words[k] for k in kept], range(len(kept))))
        self.uses, self.sizes = self.uses[kept] // 2, self.sizes[kept]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a NULL or empty text."""
        if len(self.codes) > 2 * REMEMBERED:
            self._forget()
        split = [self.split(t or "") for t in texts]
        counts = np.array(list(map(len, split)), np.int64)
        codes = np.fromiter(map(self.codes.__getitem__, itertools.chain.from_iterable(split)), np.int64, counts.sum())
        if len(self.codes) > len(self.sizes):
            self._learn(list(itertools.islice(self.codes, len(self.sizes), None)))
        self.uses += np.bincount(codes, minlength=len(self.uses))
        ids, ends = _copied(self.ids, self.stops, self.sizes, codes)
        raw = ids.astype("<u4").tobytes()
        cuts = 4 * np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return [raw[a:b] for a, b in itertools.pairwise(cuts.tolist())]

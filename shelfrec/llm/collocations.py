"""Find phrases whose words stand together more often than chance.

Phrase counts come from truncated suffix subtrees. Every word position starts a
suffix; suffixes are cut at the longest phrase length and grouped by their first
words, as many to a group as memory allows. One task sorts a group's suffixes,
which lays its subtree out in order, and reads each phrase's count from the
suffixes below its node. Counting goes from short prefixes to long ones, so a
suffix ends where no frequent phrase can go on, and only repeated text is
shuffled.

Words travel as 64-bit numbers, hashes of language and word under a seed for
which no frequent word shares its number with another word.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.llm.words import hand_over_fewer_texts, in_blocks
from shelfrec.sources.tables import materialize, read_table

#: Suffixes that one task sorts at once, about 50 MB.
GROUP_SUFFIXES = 1_000_000
#: Prefixes are grouped by cells of their hash, so that the driver only sees one count for each cell.
PREFIX_CELLS = 1 << 12
#: Bits that mark frequent words or word pairs; others may share a bit, which costs time only.
MARKS = 1 << 25
#: Words read before their counts are handed to Spark.
WORDS_AT_ONCE = 1 << 20
#: Distinct words that a task remembers, about 60 MB.
REMEMBERED = 400_000

BREAK = b"."
#: Punctuation and line ends become breaks, tabs become spaces.
_SIMPLER = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")


def tokens(texts: Iterable[str | None]) -> list[bytes]:
    """The words of all texts in lower case (A-Z only), with a break between pieces and between texts."""
    joined = BREAK.join((t or "").encode() for t in texts)
    return joined.lower().translate(_SIMPLER).replace(BREAK, b" . ").split()


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and tokens of consecutive blocks of texts."""
    for rows in batches:
        for lang, texts in rows.groupby("lang", sort=False)["text"]:
            for block in in_blocks(texts.tolist()):
                yield lang, tokens(block)


class WordNumbers(dict):
    """Small codes for words, and the 64-bit number that each code stands for; 0 is a break.

    With ``marks``, words that are not marked count as breaks.
    """

    def __init__(self, lang: str, seed: int, marks: np.ndarray | None = None):
        self.lang, self.seed, self.marks = lang.encode() + b"\0", seed, marks
        self.numbers = [0]
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh64_intdigest(self.lang + word, self.seed)
        number -= (number >> 63) << 64
        code = 0
        if self.marks is None or is_marked(self.marks, np.array([number]))[0]:
            code = len(self.numbers)
            self.numbers.append(number)
        self[word] = code
        return code


def is_marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & (MARKS - 1)
    return (marks[place >> 6] >> (place & 63)) & 1 == 1


def mark(numbers: DataFrame) -> np.ndarray:
    """One bit for each value of the only column; at most ``MARKS / 64`` rows reach the driver."""
    place = F.col(numbers.columns[0]).bitwiseAND(F.lit(MARKS - 1))
    rows = (
        numbers.select((place / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast({numbers.columns[0]} & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    marks = np.zeros(MARKS // 64, np.int64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks


def pair_number(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two, as ``PAIR_NUMBER`` in SQL; different pairs may share one, which costs time only."""
    return first ^ (second << 17 | second >> 47 & (1 << 17) - 1)


PAIR_NUMBER = "w1 ^ (shiftleft(w2, 17) | shiftrightunsigned(w2, 47))"


def count_words(documents: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, its number ``id`` and how often it occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(lang: str, counts: Counter) -> pd.DataFrame:
            counts.pop(BREAK, None)
            numbers = WordNumbers(lang, seed)
            codes = [numbers[w] for w in counts]
            ids = np.array(numbers.numbers, np.int64)[codes]
            words = [w.decode() for w in counts]
            return pd.DataFrame({"lang": lang, "word": words, "id": ids, "n": np.array(list(counts.values()), np.int64)})

        every: dict[str, Counter] = {}
        for lang, found in _by_language(batches):
            counts = every.setdefault(lang, Counter())
            counts.update(found)
            if len(counts) > REMEMBERED:
                yield table(lang, every.pop(lang))
        for lang, counts in every.items():
            yield table(lang, counts)

    return (
        documents.mapInPandas(count, "lang string, word string, id long, n long")
        .groupBy("lang", "word", "id")
        .agg(F.sum("n").alias("n"))
    )


def _blocks_of_codes(batches: Iterator[pd.DataFrame], seed: int, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of consecutive words (0 for a break) and the numbers they stand for, in large blocks of one language."""
    known: dict[str, WordNumbers] = {}
    waiting: dict[str, list[np.ndarray]] = {}
    size = 0

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for lang, codes in waiting.items():
            yield np.concatenate(codes), np.array(known[lang].numbers, np.int64)
        known.clear()
        waiting.clear()

    for lang, found in _by_language(batches):
        numbers = known.setdefault(lang, WordNumbers(lang, seed, marks))
        codes = np.fromiter(map(numbers.__getitem__, [*found, BREAK]), np.int64, len(found) + 1)
        waiting.setdefault(lang, []).append(codes)
        size += len(codes)
        if size > WORDS_AT_ONCE or sum(map(len, known.values())) > REMEMBERED:
            yield from blocks()
            size = 0
    yield from blocks()


def count_pairs(documents: DataFrame, seed: int, marks: np.ndarray, min_count: int) -> DataFrame:
    """``w1``, ``w2`` and ``n`` of word pairs that occur at least ``min_count`` times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, numbers in _blocks_of_codes(batches, seed, marks):
            first, second = codes[:-1], codes[1:]
            pairs, n = np.unique((first << 32 | second)[(first > 0) & (second > 0)], return_counts=True)
            yield pd.DataFrame({"w1": numbers[pairs >> 32], "w2": numbers[pairs & 0xFFFFFFFF], "n": n})

    counted = documents.mapInPandas(count, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def prefix_groups(pairs: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups for each cell of two-word prefixes.

    Neighbouring cells share a group while their suffixes fit into ``budget``;
    a cell with more gets several groups, told apart by the third word.
    """
    cell = F.pmod(F.expr(PAIR_NUMBER), F.lit(PREFIX_CELLS)).alias("cell")
    rows = pairs.groupBy(cell).agg(F.sum("n").alias("n")).toPandas()
    suffixes = np.zeros(PREFIX_CELLS, np.int64)
    suffixes[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy()
    first, many = np.zeros(PREFIX_CELLS, np.int64), np.ones(PREFIX_CELLS, np.int64)
    group, held = 0, 0
    for c, n in enumerate(suffixes):
        if held and held + n > budget:
            group, held = group + 1, 0
        first[c], many[c] = group, -(-max(n, 1) // budget)
        group, held = (group + many[c], 0) if many[c] > 1 else (group, held + n)
    return first, many


def count_phrases(
    documents: DataFrame, seed: int, marks: np.ndarray, pairs: DataFrame, longest: int, min_count: int, budget: int
) -> DataFrame:
    """``words`` (numbers) and ``f`` of phrases of 3 to ``longest`` words that occur at least ``min_count`` times."""
    names = [f"w{k + 1}" for k in range(longest)]
    pair_marks = mark(pairs.select(F.expr(PAIR_NUMBER).alias("pair")))
    first_group, groups = prefix_groups(pairs, budget)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, numbers in _blocks_of_codes(batches, seed, marks):
            ids = numbers[codes]
            joined = (codes[:-1] > 0) & (codes[1:] > 0)
            joined[joined] = is_marked(pair_marks, pair_number(ids[:-1][joined], ids[1:][joined]))
            joined = np.append(joined, np.zeros(longest, bool))
            start = np.nonzero(joined[:-1] & joined[1:])[0]  # at least three words go on
            if not len(start):
                continue
            padded = np.append(codes, np.zeros(longest, np.int64))
            columns, goes_on = [padded[start]], np.ones(len(start), bool)
            for k in range(1, longest):
                goes_on = goes_on & joined[start + k - 1]
                columns.append(np.where(goes_on, padded[start + k], 0))
            key = columns[0]
            for column in columns[1:]:  # number equal beginnings, word by word
                key = np.unique(key << 32 | column, return_inverse=True)[1]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            out = pd.DataFrame({name: numbers[c[at]] for name, c in zip(names, columns)})
            cell = pair_number(out["w1"].to_numpy(), out["w2"].to_numpy()) % PREFIX_CELLS
            out["part"] = first_group[cell] + out["w3"].to_numpy() % groups[cell]
            out["n"] = n
            yield out

    def subtree(rows: pd.DataFrame) -> pd.DataFrame:
        """The frequent nodes from depth 3 on; all suffixes with the same three words are here."""
        words = rows[names].to_numpy()
        order = np.lexsort(words.T[::-1])
        words, n = words[order], rows["n"].to_numpy()[order]
        fresh = np.append(True, (words[1:, :2] != words[:-1, :2]).any(axis=1))
        found = []
        for depth in range(3, longest + 1):
            column = words[:, depth - 1]
            fresh[1:] |= column[1:] != column[:-1]
            nodes = np.nonzero(fresh)[0]
            f = np.add.reduceat(n, nodes)
            kept = (column[nodes] != 0) & (f >= min_count)
            found += zip(words[nodes[kept], :depth].tolist(), f[kept].tolist())
        return pd.DataFrame(found, columns=["words", "f"])

    types = ", ".join(f"{name} long" for name in names)
    return (
        documents.mapInPandas(suffixes, f"{types}, part long, n long")
        .groupBy("part", *names)
        .agg(F.sum("n").alias("n"))
        .groupBy("part")  # bounded by the budget: equal suffixes are one row
        .applyInPandas(subtree, "words array<long>, f long")
    )


def phrase_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase's weakest cut: ``words``, ``lang``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``phrases`` has ``words`` and ``f`` for all frequent phrases and words, and
    ``lang`` for words. Products are exact in 38 digits.
    """
    size = F.size("words")
    cuts = phrases.where(size > 1).select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    first_word = phrases.where(size == 1).select(F.col("words")[0].alias("w"), "lang")
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    scored = (
        cuts.join(phrases.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
        .join(phrases.select(F.col("words").alias("right"), F.col("f").alias("r")), "right")
        .withColumn("w", F.col("words")[0])
        .join(first_word, "w")
        .join(totals, "lang")
        .withColumns({"over": exact("a") * exact("n") * 1000, "under": exact("l") * exact("r")})
        .withColumn("score", F.expr("over div under"))
    )
    weakest = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    return scored.groupBy("words", "lang", "a").agg(weakest).select("words", "lang", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_parts(phrases: DataFrame, scored: DataFrame, share: int = 100) -> DataFrame:
    """Drop phrases that stand in a longer one ``share`` percent of the time.

    A phrase one word longer decides, since no phrase is more frequent than its parts.
    """
    size = F.size("words")
    parts = phrases.where(size > 2).select(
        F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "f"
    )
    longer = parts.groupBy("words").agg(F.max("f").alias("longer"))
    return scored.join(longer, "words", "left").where((F.coalesce("longer", F.lit(0)) * 100) < F.col("a") * share).drop("longer")


def collocations(
    documents: DataFrame, min_count: int = 100, longest: int = 5, best: int = 2000, budget: int = GROUP_SUFFIXES
) -> DataFrame:
    """The ``best`` phrases of each language, by how much likelier they are than their parts side by side.

    ``documents`` has ``text`` and ``lang``; every row counts, also repeated
    ones, a NULL text is empty and a NULL language reads ``und``. Words are
    split at spaces and tabs, phrases never cross ``.,;:!?`` or line ends.
    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its parts at the weakest cut), ``n`` (all words of the
    language) and ``score``, which is ``1000 * a * n / (l * r)`` rounded down.
    Ties go to the more frequent phrase, then to the smaller one in byte order.
    Phrases that only occur inside longer ones are left out. Other columns are
    ignored, and an empty table has no phrases.
    """
    hand_over_fewer_texts(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    for seed in itertools.count():
        words = materialize(count_words(texts, seed), "words")
        numbers = words.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if numbers.where((F.col("words") > 1) & (F.col("n") >= min_count)).isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= min_count)
    marks = mark(frequent.select("id"))
    pairs = materialize(count_pairs(texts, seed, marks, min_count), "pairs")
    longer = count_phrases(texts, seed, marks, pairs, longest, min_count, budget)
    unknown = F.lit(None).cast("string").alias("lang")
    phrases = materialize(
        frequent.select(F.array("id").alias("words"), F.col("n").alias("f"), "lang")
        .union(pairs.select(F.array("w1", "w2"), "n", unknown))
        .union(longer.select("words", "f", unknown)),
        "phrases",
    )
    kept = without_parts(phrases, phrase_scores(phrases, totals))
    spelled = (
        kept.select("*", F.posexplode("words").alias("at", "id"))
        .join(frequent.select("id", "word"), "id")
        .groupBy("lang", "words", "a", "l", "r", "n", "score")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return collocations(read_table(spark, base_dir, "documents"))

"""Find toxic passages and score documents by them.

Each word stem gets its log-odds between toxic and clean labelled documents,
with the whole corpus's stem counts as Dirichlet prior, so rare stems stay
near zero. Each repeat of a word within a passage adds half as much as the one
before, so a repeated insult weighs more than a single one, but junk that
repeats itself proves little. A linear scan then finds all maximal-scoring runs of words.
Karlin and Altschul's extreme-value law says how often a clean text of the
same length would hold so strong a run by chance; that turns the runs of a
document into its probability of being toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.llm.words import hand_over_fewer_texts
from shelfrec.sources.tables import read_table

#: Words count by their first letters, which joins inflected forms.
STEM_LETTERS = 5
STEMS = re.compile(r"\b\w{1,%d}" % STEM_LETTERS)
WORDS = re.compile(r"\w+")
#: Labelled documents the model is fitted on at most, chosen by a hash of their ids.
FIT_DOCUMENTS = 200_000
PRIOR_TOKENS = 10_000.0
SIGNIFICANT_Z = 3.0
LEAST_SCORE = 1.0
#: What every word costs a passage, so that long neutral stretches end it.
WORD_COST = 0.02
#: After so many words without a score, words that were seen before count in full again.
FORGET_WORDS = 200
PASSAGE = "struct<start: int, end: int, score: double, expected: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Stem scores, decay of chance scores and share of toxic documents."""

    scores: dict[str, float]
    decay: float
    share: float

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """All maximal-scoring runs as (first character, end, score), in linear time.

        Every run scores more than any run inside or overlapping it.
        """
        if self.scores.keys().isdisjoint(STEMS.findall(text.lower())):
            return []
        total, seen, last = 0.0, Counter(), 0
        # Total before the run and at its end, first character, end, and the last run before it that starts lower.
        runs: list[tuple[float, float, int, int, int]] = []
        for number, word in enumerate(WORDS.finditer(text)):
            before = total
            total -= WORD_COST
            score = self.scores.get(word[0][:STEM_LETTERS].lower())
            if score is None:
                continue
            if number - last > FORGET_WORDS:
                seen.clear()
            last, lower = number, word[0].lower()
            score *= 0.5 ** seen[lower]
            seen[lower] += 1
            if score <= WORD_COST:
                continue
            total += score
            low, (start, end), lower = before, word.span(), -1
            while runs:
                # Runs that start higher can't be extended to this one; a lower start that ends lower can.
                lower = len(runs) - 1
                while lower >= 0 and runs[lower][0] >= low:
                    lower = runs[lower][4]
                if lower < 0 or runs[lower][1] >= total:
                    break
                low, _, start, _, _ = runs[lower]
                del runs[lower:]
                lower = -1
            runs.append((low, total, start, end, lower))
        return [(start, end, high - low) for low, high, start, end, _ in runs]

    def judge(self, text: str | None) -> dict:
        """Probability of being toxic, and the passages that chance would give less than once."""
        text = text or ""
        found = self.passages(text)
        if not found:
            return {"score": self.share / 2 if self.scores else 0.0, "passages": []}
        n = len(WORDS.findall(text))
        chance = [n * math.exp(-min(self.decay * s, 500.0)) for _, _, s in found]
        rare = [e for e in chance if e < 1] or [min(chance)]
        together = math.exp(max(-500.0, sum(map(math.log, rare))))
        p_clean = -math.expm1(-together)
        return {
            "score": self.share / (self.share + (1 - self.share) * p_clean),
            "passages": [
                {"start": a, "end": b, "score": s, "expected": e} for (a, b, s), e in zip(found, chance) if e < 1
            ],
        }


def stem_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``stem`` and its distinct words in all texts, in toxic and in clean labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` for a bounded number of documents,
    and is broadcast.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, by_label = Counter(), {0: Counter(), 1: Counter()}
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                stems = Counter(w[:STEM_LETTERS] for w in set(WORDS.findall((text or "").lower())))
                every.update(stems)
                if toxic in (0, 1):
                    by_label[int(toxic)].update(stems)
            if len(every) > 100_000:
                yield table(every, by_label)
                every, by_label = Counter(), {0: Counter(), 1: Counter()}
        yield table(every, by_label)

    def table(every: Counter, by_label: dict[int, Counter]) -> pd.DataFrame:
        rows = [(s, n, by_label[1][s], by_label[0][s]) for s, n in every.items()]
        return pd.DataFrame(rows, columns=["stem", "n", "n_toxic", "n_clean"])

    marked = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left").select("text", "toxic")
    return (
        marked.mapInPandas(count, "stem string, n long, n_toxic long, n_clean long")
        .groupBy("stem")
        .agg(*[F.sum(c).alias(c) for c in ("n", "n_toxic", "n_clean")])
    )


def _decay(chances: list[tuple[float, float]]) -> float:
    """The positive solution of sum(p * exp(x * score)) = 1, by bisection."""
    excess = lambda x: sum(p * math.exp(min(x * s, 700.0)) for s, p in chances) - 1
    low, high = 0.0, 1.0
    while excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn stem scores from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``documents``.

    Labels with a NULL are ignored; a document labelled twice counts as toxic
    if any label says so. Without both kinds of labels no text is toxic.
    """
    hand_over_fewer_texts(documents.sparkSession)
    clean = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = clean.count()
    if n > fit_documents:
        clean = clean.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < fit_documents)
    toxic, kinds = clean.agg(F.avg("toxic"), F.count_distinct("toxic")).first()
    if kinds < 2:
        return ToxicityModel({}, 1.0, 0.0)

    counts = stem_counts(documents, clean).persist()
    n, n_toxic, n_clean = counts.agg(F.sum("n"), F.sum("n_toxic"), F.sum("n_clean")).first()
    if not n_toxic or not n_clean:
        counts.unpersist()
        return ToxicityModel({}, 1.0, 0.0)
    prior = F.col("n") * (PRIOR_TOKENS / n)
    in_toxic, in_clean = F.col("n_toxic") + prior, F.col("n_clean") + prior
    odds = F.log(in_toxic / (n_toxic + PRIOR_TOKENS - in_toxic)) - F.log(in_clean / (n_clean + PRIOR_TOKENS - in_clean))
    significant = (
        counts.select("stem", odds.alias("score"), (in_clean / (n_clean + PRIOR_TOKENS)).alias("p"), (1 / in_toxic + 1 / in_clean).alias("variance"))
        .where((F.col("score") > LEAST_SCORE) & (F.col("score") > SIGNIFICANT_Z * F.sqrt("variance")))
        .collect()  # bounded by the stems of the labelled sample
    )
    counts.unpersist()
    if not significant:
        return ToxicityModel({}, 1.0, 0.0)
    chances = [(r["score"] - WORD_COST, r["p"]) for r in significant]
    chances.append((-WORD_COST, max(0.0, 1 - sum(p for _, p in chances))))
    drift = sum(s * p for s, p in chances)
    decay = _decay(chances) if drift < 0 else 1.0
    return ToxicityModel({r["stem"]: r["score"] for r in significant}, decay, float(toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: ``score`` (0 to 1) and ``passages`` of the whole text.

    A passage has its character range, its score and how many such passages
    chance would give a clean text of that length. NULL and empty texts have
    none and score like any text without toxic words.
    """
    kind = T.StructType.fromDDL(f"score double, passages array<{PASSAGE}>")
    shape = pa.struct(
        [
            ("score", pa.float64()),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))),
        ]
    )

    @F.arrow_udf(kind)
    def judge(text: pa.Array) -> pa.Array:
        return pa.array([model.judge(t.as_py()) for t in text], shape)

    return documents.withColumn("toxicity", judge("text"))


def is_held_out(doc_id: str) -> Column:
    """A fifth of all documents, chosen by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, whatever their names.

    Repeated rows are judged alike, NULL and empty texts stay, and so does
    everything if the labels teach nothing.
    """
    model = fit_toxicity(documents, labels)
    rows = documents.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, model).where(F.col("toxicity.score") < threshold).select("row.*")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out for evaluation."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out("doc_id"))
    score = F.col("toxicity.score")
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )

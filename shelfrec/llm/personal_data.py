"""Find and redact personal data: email, IP address, payment card and phone numbers.

Exact patterns give the base spans, which always stay. Generators with loose
patterns then propose further, overlapping candidates, and boosted trees judge
each by its format and surroundings. The trees learn from the corpus itself:
candidates that a base span confirms are the positive examples, and features
hide what the exact patterns insist on (a plus sign, a check digit, a range),
so the trees recognise the same data written carelessly. Thresholds are set on
held-out candidates.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.llm.words import hand_over_fewer_texts
from shelfrec.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Runs are possessive and start where no run is under way, so scans stay linear in long texts.
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_HERE.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose candidates: anything around an at sign, and runs of digits with separators.
AT_CANDIDATE = re.compile(r"(?<!\S)[^\s@]{1,64}+ ?@ ?[^\s@]{1,255}+")
NUMBER_CANDIDATE = re.compile(r"(?<![\w.+-])[(0-9][ ().0-9/-]{2,40}(?<=[0-9])(?!\w)")
CANDIDATE_DIGITS = range(4, 20)

ROUNDS, DEPTH, LEARNING_RATE, BINS = 20, 3, 0.3, 32
PRECISION, LEAST_PROBABILITY = 0.99, 0.9


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while text.find("@", at) >= 0:
        # Right after a match the next one may start within a run.
        found = EMAIL_HERE.match(text, at) or EMAIL.search(text, at)
        if not found:
            return
        yield found
        at = found.end()


def base_spans(text: str) -> list[Span]:
    """The exact patterns' matches, leftmost and without overlaps within a kind."""
    spans = [("email", *m.span()) for m in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Loose matches of all generators as character ranges."""
    found = [m.span() for m in AT_CANDIDATE.finditer(text)] if "@" in text else []
    for m in NUMBER_CANDIDATE.finditer(text):
        if sum(map(str.isdigit, m[0])) in CANDIDATE_DIGITS:
            found.append(m.span())
    return found


def features(text: str, start: int, end: int) -> list[int]:
    """Format of a candidate and of what surrounds it, as small counts."""
    span = text[start:end]
    groups = re.findall(r"\d+", span)
    host = span.rpartition("@")[2]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    counts = [
        len(span),
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0,
        *(span.count(c) for c in ".- ()/@"),
        sum(map(str.isalpha, span)),
        host.count(".") if "@" in span else 0,
        int(before.isspace()),
        int(after.isspace()) + 2 * (after in (".", ",", ";")),
    ]
    return [min(c, BINS - 1) for c in counts]


def _grow(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple | float:
    """A regression tree as nested (feature, limit, left, right); leaves are values."""
    total_s, total_w = slope.sum(), weight.sum()
    leaf = float(LEARNING_RATE * total_s / (total_w + 1))
    if depth == 0 or len(x) < 2:
        return leaf
    best = (1e-6, 0, 0)
    for f in range(x.shape[1]):
        s = np.cumsum(np.bincount(x[:, f], slope, BINS))[:-1]
        w = np.cumsum(np.bincount(x[:, f], weight, BINS))[:-1]
        gain = s**2 / (w + 1) + (total_s - s) ** 2 / (total_w - w + 1) - total_s**2 / (total_w + 1)
        best = max(best, (float(gain.max()), f, int(gain.argmax())))
    if best[0] <= 1e-6:
        return leaf
    left = x[:, best[1]] <= best[2]
    grown = [_grow(x[side], slope[side], weight[side], depth - 1) for side in (left, ~left)]
    return (best[1], best[2], *grown)


def _value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, limit, left, right = tree
    return np.where(x[:, feature] <= limit, _value(left, x), _value(right, x))


def boost(x: np.ndarray, y: np.ndarray, n: np.ndarray | float = 1.0) -> list[tuple | float]:
    """Trees whose summed values are the log-odds of ``y``, by gradient boosting; each row counts ``n`` times."""
    trees, odds = [], np.zeros(len(x))
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, n * (y - p), n * p * (1 - p), DEPTH))
        odds += _value(trees[-1], x)
    return trees


def probability(trees: list[tuple | float], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum(_value(t, x) for t in trees)))


class Taken:
    """Base spans by position, to look up overlaps in logarithmic time."""

    def __init__(self, base: list[Span]):
        spans = sorted((a, b, kind) for kind, a, b in base)
        self.starts = [a for a, _, _ in spans]
        self.farthest = list(itertools.accumulate(((b, kind) for _, b, kind in spans), max))

    def kind_at(self, start: int, end: int) -> str:
        """The kind of a base span that overlaps this range, or an empty string."""
        before = bisect.bisect_left(self.starts, end)
        reached, kind = self.farthest[before - 1] if before else (0, "")
        return kind if reached > start else ""


@dataclass(frozen=True)
class PersonalDataModel:
    """Trees and threshold of each kind that could be learned."""

    kinds: dict[str, tuple[list, float]]

    def find(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All spans by start and kind; the last item tells base spans from added ones."""
        text = text or ""
        base = base_spans(text)
        taken = Taken(base)
        free = [(a, b) for a, b in candidates(text) if not taken.kind_at(a, b)] if self.kinds else []
        added = []
        if free:
            x = np.array([features(text, a, b) for a, b in free])
            odds = {k: probability(trees, x) for k, (trees, _) in self.kinds.items()}
            for n, (a, b) in enumerate(free):
                kind = max(odds, key=lambda k: odds[k][n])
                if odds[kind][n] >= self.kinds[kind][1]:
                    added.append((kind, a, b, False))
        spans = [(*s, True) for s in base] + added
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def fit_personal_data(documents: DataFrame) -> PersonalDataModel:
    """Learn the trees from all candidates of the corpus.

    Spark counts how often each format occurs. Formats are a few small numbers, so
    there are far fewer of them than candidates, and only their counts are
    collected. Every third document is held out to set the thresholds. A kind
    without confirmed or without other candidates is left to its exact pattern.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for held_out, text in zip(rows["held_out"], rows["text"]):
                text = text or ""
                taken = Taken(base_spans(text))
                found += [(held_out, taken.kind_at(a, b), bytes(features(text, a, b))) for a, b in candidates(text)]
            yield pd.DataFrame(found, columns=["held_out", "kind", "x"])

    hand_over_fewer_texts(documents.sparkSession)
    held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out")
    formats = (
        documents.select(held_out, "text")
        .mapInPandas(examples, "held_out boolean, kind string, x binary")
        .groupBy("held_out", "kind", "x")
        .agg(F.count("*").alias("n"))
        .toPandas()
        .sort_values(["x", "kind", "held_out"])
    )
    if formats.empty:
        return PersonalDataModel({})
    x = np.array([list(f) for f in formats["x"]])
    n, held_out = formats["n"].to_numpy(float), formats["held_out"].to_numpy(bool)
    kinds = {}
    for kind in KINDS:
        y = (formats["kind"] == kind).to_numpy(float)
        if not 0 < y[~held_out].sum() < (~held_out).sum() or not y[held_out].any():
            continue
        trees = boost(x[~held_out], y[~held_out], n[~held_out])
        p = probability(trees, x[held_out])
        order = np.argsort(-p, kind="stable")
        seen = n[held_out][order]
        precise = np.cumsum(y[held_out][order] * seen) / np.cumsum(seen) >= PRECISION
        if precise.any():
            kinds[kind] = (trees, max(LEAST_PROBABILITY, float(p[order][precise][-1])))
    return PersonalDataModel(kinds)


SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def _named(spans: Iterable[tuple]) -> list[dict]:
    return [dict(zip(("kind", "start", "end", "base"), s)) for s in spans]


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``personal_data``: the spans of every whole text, by start.

    Positions count characters (code points); ``end`` is exclusive. ``base``
    marks matches of the exact patterns. NULL and empty texts have no spans.
    """
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @F.arrow_udf(T.StructType.fromDDL(f"s {SPANS}")["s"].dataType)
    def find(text: pa.Array) -> pa.Array:
        return pa.array([_named(model.find(t.as_py())) for t in text], shape)

    return documents.withColumn("personal_data", find("text"))


def redact(text: str | None, spans: list[dict]) -> str | None:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """All documents and columns, with personal data in ``text`` replaced by its kind."""

    model = fit_personal_data(documents)

    @F.arrow_udf(T.StringType())
    def replace(text: pa.Array) -> pa.Array:
        return pa.array([redact(t, _named(model.find(t))) for t in text.to_pylist()], pa.string())

    return documents.withColumn("text", replace("text"))


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_personal_data(documents))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["base"])
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )

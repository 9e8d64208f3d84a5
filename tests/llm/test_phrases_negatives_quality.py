"""Phrases, hard negatives and quality scores against plain versions.

All texts, vectors and labels here are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrec.llm import collocations, hard_negatives, quality

DOCS = "doc_id long, text string, lang string, word string, n string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows, min_count, longest=5, best=2000):
    """Every phrase of every piece is counted, and every longer phrase is looked through for parts."""
    size, f, longer = collections.Counter(), collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(len(words), i + longest) + 1):
                    f[lang or "und", tuple(words[i:j])] += 1
    common = {k: n for k, n in f.items() if n >= min_count}
    for (lang, p), n in common.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    longer[lang, p[i:j]] = max(longer[lang, p[i:j]], n)
    found = collections.defaultdict(list)
    for (lang, p), a in common.items():
        if len(p) > 1 and longer[lang, p] < a:
            cuts = [(f[lang, p[:k]], f[lang, p[k:]], k) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * size[lang] // (l * r), k, l, r) for l, r, k in cuts)
            found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, size[lang], -s)
        for lang, listed in found.items()
        for rank, (s, a, p, l, r) in enumerate(sorted(listed)[:best], 1)
    }


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(2)
    words = "Amber birch cedar Ärger delta\x00 ember .fjord grove, heath\tislet jetty?".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(150)]
    hot = "one passage that very many texts share word for word"
    texts += [hot + " " + rng.choice(words) for _ in range(120)] + ["the the the the the the the", "", None, " . , ", "x" * 5000]
    return [(k, t, ("en", "de", None)[k % 3], "x", "x") for k, t in enumerate(texts)] + [(None, hot, "en", None, None)] * 2


@pytest.mark.parametrize("best, budget", [(2000, 10**6), (7, 40)])
def test_phrases_equal_the_plain_count(spark, phrase_rows, best, budget):
    docs = spark.createDataFrame(phrase_rows, DOCS).repartition(5)
    got = [tuple(r) for r in collocations.collocations(docs, min_count=5, best=best, budget=budget).collect()]
    assert set(got) == plain_phrases([(r[1], r[2]) for r in phrase_rows], 5, best=best)
    assert len(got) == len(set(got)) > 20


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_one_group_never_holds_more_suffixes_than_its_budget_unless_they_share_a_prefix(spark):
    pairs = spark.range(5000).select(F.xxhash64("id").alias("w1"), F.xxhash64("id", F.lit(1)).alias("w2"), (F.col("id") % 9 + 1).alias("n"))
    first, many = collocations.prefix_groups(pairs, 100)
    cell = F.pmod(F.expr(collocations.PAIR_NUMBER), F.lit(collocations.PREFIX_CELLS))
    held = collections.Counter()
    for r in pairs.groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).collect():
        assert many[r["cell"]] == 1
        held[first[r["cell"]]] += r["n"]
    assert max(held.values()) <= 100 and sum(held.values()) / len(held) > 80


def plain_negatives(ids, labels, vectors, anchors):
    out = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]][:5]
            out |= {(int(ids[a]), int(ids[p]), n, int(ids[k]), int(scores[p]), int(scores[k])) for n, k in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 5)) * 40
    vectors = np.floor(centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 5)) * 6)
    vectors[100:300] = vectors[100]  # one vector many times
    vectors[5] = 0
    labels = rng.integers(0, 4, 700)
    labels[::3] = 0
    rows = [(k, int(l), v.tolist(), "x") for k, (l, v) in enumerate(zip(labels, vectors))]
    odd = [(7, int(labels[7]), vectors[7].tolist(), "y"), (900, None, [1.0] * 5, "x"), (901, 1, None, "x"), (None, 1, [1.0] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>, rank string")
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(np.arange(700), labels, vectors.astype(int), range(0, 700, 10))
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_score_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 6)) * rng.integers(0, 90, (400, 1)))
    references = hard_negatives.choose_references(vectors[:50])
    shard = hard_negatives.pack_shard(np.arange(400), np.zeros(400), vectors, references)
    low, high = hard_negatives.score_bounds(shard, *hard_negatives.angles_and_norms(vectors, references))
    scores = vectors @ shard["vectors"].T
    window = np.arange(400) // hard_negatives.WINDOW_ROWS
    assert (low[:, window] <= scores).all() and (scores <= high[:, window]).all()


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(5)
    words = "amber birch cedar delta ember fjord grove heath islet jetty".split()
    good = lambda: " ".join(rng.choice(words) for _ in range(40)).capitalize() + "."
    bad = lambda: rng.choice([rng.choice(words) + " "] * 2 + ["#$ | % "]) * 40
    rows = [(k, good() if k % 3 else bad(), int(k % 3 > 0), "x") for k in range(300)]
    rows += [(300, "", None, "x"), (301, None, None, "x"), (302, good() * 3000, 1, "x"), (None, good(), 1, "x"), (4, rows[4][1], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, quality string")
    labels = docs.select("doc_id", F.col("label").alias("quality")).where(~quality.is_held_out("doc_id"))
    model = quality.fit_quality(docs, labels)
    out = quality.score_quality(docs, model).collect()
    assert len(out) == len(rows)
    for r in out:
        assert 0 <= r["quality"] <= 1
        assert r["label"] is None or (r["quality"] >= 0.5) == (r["label"] == 1)
    assert {round(r["quality"], 6) for r in out if not r["text"]} == {round(model.share, 6)}
    assert quality.score_quality(docs.limit(0), model).count() == 0
    unlearned = quality.fit_quality(docs, labels.limit(0))
    assert {r["quality"] for r in quality.score_quality(docs, unlearned).collect()} == {0.5}
    few = quality.fit_quality(docs, labels, voters=60)
    assert 20 < len(few.labels) < 120

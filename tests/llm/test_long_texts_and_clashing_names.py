"""Very long texts take time in proportion, and columns keep their contents whatever their names.

All texts, insults and addresses are made up for the tests.
"""

import random
import time

import pytest
from pyspark.sql import functions as F

from shelfrec.llm import bpe, personal_data, sharding, toxicity, words


def plain_passages(model, text):
    """Every maximal-scoring run, found by looking back over all earlier runs."""
    total, seen, last, runs = 0.0, {}, 0, []
    for number, word in enumerate(toxicity.WORDS.finditer(text)):
        before, total = total, total - toxicity.WORD_COST
        score = model.scores.get(word[0][: toxicity.STEM_LETTERS].lower())
        if score is None:
            continue
        if number - last > toxicity.FORGET_WORDS:
            seen.clear()
        last, key = number, word[0].lower()
        score *= 0.5 ** seen.get(key, 0)
        seen[key] = seen.get(key, 0) + 1
        if score <= toxicity.WORD_COST:
            continue
        total += score
        run = [before, total, *word.span()]
        while (lower := [k for k, r in enumerate(runs) if r[0] < run[0]]) and runs[lower[-1]][1] < run[1]:
            run[0], run[2] = runs[lower[-1]][0], runs[lower[-1]][2]
            del runs[lower[-1] :]
        runs.append(run)
    return [(a, b, high - low) for low, high, a, b in runs]


def test_linked_runs_equal_looking_back():
    rng = random.Random(4)
    model = toxicity.ToxicityModel({f"bad{k}": rng.random() for k in range(9)}, 1.0, 0.1)
    for _ in range(50):
        text = " ".join(rng.choice([f"bad{rng.randrange(9)}"] + ["calm"] * rng.randrange(1, 60)) for _ in range(400))
        assert model.passages(text) == plain_passages(model, text)


@pytest.mark.parametrize("kind", ["toxicity", "personal data"])
def test_ten_times_the_text_takes_about_ten_times_as_long(kind):
    if kind == "toxicity":
        model = toxicity.ToxicityModel({"grumb": 0.5}, 1.0, 0.1)
        text = lambda n: " ".join(f"grumb{k}" + " calm" * 30 for k in range(n))
    else:
        trees = [0.0]
        model = personal_data.PersonalDataModel({"email": (trees, 0.9)})
        text = lambda n: " ".join(f"write to a{k}@mail.example or b{k}@ now" for k in range(n))
    work = model.judge if kind == "toxicity" else model.find
    seconds = []
    for n in (3_000, 30_000):
        long = text(n)
        start = time.process_time()
        work(long)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 25 * seconds[0] + 0.2


def test_operators_keep_columns_that_share_their_names(spark):
    names = ["toxicity", "ids", "decoded", "place", "settled", "alone", "small", "goal", "others", "row"]
    docs = spark.createDataFrame([(k, f"calm text {k}", f"h{k % 5}") for k in range(60)], "doc_id long, text string, hub string")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).cache()
    wanted = sorted(map(tuple, docs.collect()))
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.drop_toxic(docs, labels, 2.0).select(docs.columns).collect())) == wanted
    assert sorted(map(tuple, sharding.balanced_shards(docs).select(docs.columns).collect())) == wanted


def test_lexicon_holds_the_most_frequent_pieces(spark):
    texts = spark.createDataFrame([(" ".join(f"w{chr(97 + k)}" for k in range(20) for _ in range(2**k // 300 + 1)),)], "text string")
    path = words.tokenizer_file(bpe.BYTE_BPE)
    assert set(bpe.frequent_pieces(texts, path, 5)) == {f" w{chr(97 + k)}" for k in range(15, 20)}
    assert len(bpe.frequent_pieces(texts, path, 1000)) == 11  # the others occur once

"""Corpus operations against plain versions on small rows that the tests build.

All texts, addresses and numbers here are made up for the tests.
"""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrec.llm import (
    bpe,
    decontaminate,
    exact_search,
    personal_data,
    repeated_text,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filter,
    words,
)

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll lagoon marsh notch ocean".split()
DOCS = "doc_id long, text string, ids string, rank string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, repeated, empty, NULL and long texts; a NULL and a repeated id; columns with clashing names."""
    base = [prose(k, 60) for k in range(12)]
    texts = base + [base[0], base[1] + " tail", base[2][200:] + base[3][:150], "", None, "ä" * 300, prose(99, 9000)]
    listed = [(k, t, "x", None) for k, t in enumerate(texts)]
    return listed + [(None, base[4], None, "y"), (3, base[3], "x", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeats_are_removed_as_by_brute_force(docs, no_docs, rows):
    expected, seen = [], set()
    for i, t in sorted(((r[0], (r[1] or "").encode()) for r in rows), key=lambda r: (-1 if r[0] is None else r[0], r[1])):
        covered = set()
        for a in range(len(t) - 99):
            if t[a : a + 100] in seen:
                covered.update(range(a, a + 100))
            seen.add(t[a : a + 100])
        expected.append((str(i), bytes(c for k, c in enumerate(t) if k not in covered)))
    got = [(str(r["doc_id"]), bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_equal_strings_have_a_sample_at_the_same_offset():
    shared = prose(5, 40).encode()
    found = []
    for text in (b"left " + shared, shared + b" right", b"x" * 77 + shared):
        at = text.index(shared)
        ranks, starts, stops = repeated_text.cover_sample(text)
        of = {a: r for r, s, e in zip(ranks, starts, stops) for a in range(s, e)}
        found.append([of[at + k] for k in range(len(shared) - 99)])
    assert found[0] == found[1] == found[2]


def test_benchmark_items_are_found_inside_long_documents(spark, docs, no_docs):
    item, other = prose(1000, 20), prose(1001, 20)
    damaged = " ".join(item.split()[:18] + ["new", "end"])
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    extra = [(100, prose(7, 3000) + " " + item.upper() + " " + prose(8, 3000)), (101, damaged), (102, "two words here")]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(corpus, items).collect()}
    assert found == {(100, 1), (101, 1), (102, 5)}
    assert decontaminate.drop_contaminated(corpus, items).count() == corpus.count() - 3
    assert decontaminate.contained_items(no_docs, items).count() == 0
    assert decontaminate.contained_items(corpus, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def byte_bpe():
    return words.tokenizer_file(bpe.BYTE_BPE)


def test_bpe_equals_the_tokenizer_and_decodes_exactly(spark, docs, no_docs, byte_bpe):
    odd = ["  two  spaces \n\n end ", "it's <|endoftext|>  <|endoftext|>x", "\x1c\x85\xa0a　b", "é🙂 ́", "don't\tSTOP!!"]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 50)), "doc_id long, text string"))
    for size in (3, 1000):
        out = bpe.decode_ids(bpe.encode_texts(corpus, byte_bpe, lexicon_pieces=size), byte_bpe).collect()
        assert len(out) == corpus.count()
        assert sorted(out, key=str) == sorted(bpe.round_trip(corpus, byte_bpe, lexicon_pieces=size).collect(), key=str)
        for r in out:
            expected = words.load_tokenizer(byte_bpe).encode(r["text"] or "", add_special_tokens=False).ids
            assert np.frombuffer(r["ids"], "<u4").tolist() == expected
            assert r["decoded"] == (r["text"] or "")
    assert bpe.encode_texts(no_docs, byte_bpe).count() == 0


def test_lexicon_shares_suffixes_and_knows_only_its_words():
    listed = {w.encode(): np.array([k], "<u4").tobytes() for k, w in enumerate(["taps", "tops", "top", "stops", ""], 7)}
    table = bpe.compile_lexicon(listed)
    lexicon = bpe.Lexicon(table)
    asked = [b"taps", b"tap", b"top", b"stops", b"topsy", b"x"]
    assert lexicon(asked) == [listed.get(w) for w in asked]
    assert table[4] < 1 + sum(map(len, listed))  # states


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[100:300] = vectors[100]
    listed = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (None, vectors[0].tolist())]
    table = spark.createDataFrame(listed + odd, "vec_id long, e array<double>")
    numbers = table.select("vec_id", exact_search.whole_numbers(F.col("e")).alias("vector"))
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:5]
        expected |= {(q, n, int(k), int(scores[k])) for n, k in enumerate(best, 1)}
    got = exact_search.exact_top_k(numbers, numbers.where("vec_id % 50 = 0 AND vec_id < 900")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    few = exact_search.exact_top_k(numbers.where("vec_id < 3"), numbers.where("vec_id = 0"))
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]
    assert exact_search.exact_top_k(numbers.limit(0), numbers.limit(0)).count() == 0


def test_vectors_are_searched_without_a_broadcast(spark):
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 11).alias("vector"))
    plan = exact_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))._jdf.queryExecution().toString()
    assert "Broadcast" not in plan


def test_token_files_return_what_was_written(spark, docs, no_docs, tmp_path):
    path = words.tokenizer_file(token_files.WORD_BPE)
    encoded = token_files.word_ids(docs, path)
    files = token_files.write_token_files(encoded, str(tmp_path / "ids"))
    read = token_files.read_token_files(spark, files).orderBy("start").collect()
    tokenizer, at = words.load_tokenizer(path), 0
    expected = collections.Counter(
        (r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2])) for r in docs.collect()
    )
    assert collections.Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in read) == expected
    for r in read:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    assert [r["doc_id"] for r in read] == sorted((r["doc_id"] for r in read), key=lambda i: -1 if i is None else i)
    empty = token_files.write_token_files(token_files.word_ids(no_docs, path), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, empty).count() == 0


def test_damaged_token_block_is_an_error():
    ids = np.random.default_rng(3).geometric(0.01, 5000).astype("<u4")
    row = token_files.write_segment(0, 0, [1], [ids.tobytes()])
    assert list(token_files.read_segment(row)) == [ids.tobytes()]
    row["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError):
        list(token_files.read_segment(row))


def test_shards_are_even_and_keep_copies_together(spark, no_docs):
    listed = [(k, "hot" if k % 3 == 0 else f"g{k // 4}" if k % 5 else None) for k in range(803)] + [(None, None), (7, "g1")]
    out = sharding.balanced_shards(spark.createDataFrame(listed, "doc_id long, hub string")).collect()
    assert collections.Counter((r["doc_id"], r["hub"]) for r in out) == collections.Counter(listed)
    slots = collections.defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.balanced_shards(no_docs.select("doc_id", F.col("text").alias("hub"))).count() == 0


def test_small_groups_stay_whole_beside_one_larger_than_a_shard(spark):
    hub = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("g"), (F.col("id") / 12).cast("int")))
    documents = spark.range(24_000).select(F.col("id").alias("doc_id"), hub.alias("hub"))
    placed = sharding.balanced_shards(documents).where("hub IS NOT NULL").groupBy("hub").agg(F.count_distinct("shard").alias("n"))
    spread = {r["hub"]: r["n"] for r in placed.collect()}
    assert spread.pop("hot") >= 3
    assert len(spread) == 2000 and set(spread.values()) == {1}


def test_near_duplicate_groups_equal_brute_force(spark, docs, no_docs):
    near = [(200 + k, prose(20, 400) + " " + WORDS[k]) for k in range(15)]
    corpus = docs.select("doc_id", "text", "ids").union(spark.createDataFrame([(*r, "x") for r in near], "a long, b string, c string"))
    out = simhash.near_duplicate_groups(corpus).collect()
    marks = {r["fingerprint"] for r in out}
    group = {m: {m} for m in marks}
    for a in marks:
        for b in marks:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for m in group[b]:
                    group[m] = group[a]
    for r in out:
        ids = [x["doc_id"] for x in out if x["fingerprint"] in group[r["fingerprint"]] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_toxic_passages_are_learned_and_found(spark, no_docs):
    # The insults are stand-ins made up for this test.
    toxic = [(k, prose(k, 50) + f" grumbolt{k % 7} snarvick{k % 5} grumbolt " + prose(k + 1, 20), 1) for k in range(0, 200, 4)]
    clean = [(k, prose(k, 70), 0) for k in range(200) if k % 4]
    corpus = spark.createDataFrame(toxic + clean + [(900, "", 0), (901, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(corpus.drop("toxic"), corpus.select("doc_id", "toxic").where(~toxicity.is_held_out("doc_id")))
    for r in toxicity.score_toxicity(corpus, model).collect():
        assert (r["toxicity"]["score"] >= 0.5) == (r["toxic"] == 1)
        assert 0 <= r["toxicity"]["score"] <= 1
        if r["toxic"]:
            assert any("snarvick" in r["text"][p["start"] : p["end"]] for p in r["toxicity"]["passages"])
    nothing = toxicity.fit_toxicity(no_docs, corpus.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(corpus, nothing).where("toxicity.score >= 0.5").count() == 0


def test_repeated_insults_count_and_later_passages_are_found():
    # The insults and scores are stand-ins made up for this test.
    model = toxicity.ToxicityModel({"grumb": 6.0, "snarv": 6.0, "shrub": 1.0}, 1.0, 0.1)
    calm = prose(1, 160)
    assert model.judge(calm + " grumbolt")["score"] < 0.5 <= model.judge(calm + " grumbolt" * 10)["score"]
    assert model.judge(calm + " shrubby" * 100)["score"] < 0.5
    passage = " grumbolt snarvick "
    text = passage + prose(2, 1000) + passage + prose(3, 1000) + passage
    assert [text[p["start"] : p["end"]] for p in model.judge(text)["passages"]] == [passage.strip()] * 3


def test_personal_data_is_found_and_redacted(spark, docs, no_docs):
    made_up = "Write to ann.b@mail.example.com, call +1 (555) 010-0199 from 10.0.0.7 or pay with 4111 1111 1111 1111."
    not_data = "Version 1.2.3.999, room 12345678901234, a@b, +12 34."
    assert [k for k, *_ in personal_data.base_spans(made_up)] == ["email", "ip", "card", "phone"]
    assert personal_data.base_spans(not_data) == []
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame([(70, made_up), (71, not_data)], "a long, b string"))
    out = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(corpus).where("doc_id >= 15").collect()}
    assert out[70] == "Write to [EMAIL], call [PHONE] from [IP] or pay with [CARD]."
    assert out[15] == "" and out[16] is None
    assert personal_data.redact_personal_data(no_docs).count() == 0


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    learned, boost = [], personal_data.boost
    monkeypatch.setattr(personal_data, "boost", lambda x, y, n: learned.append(n.sum()) or boost(x, y, n))
    text = "write to ann@example.org or 192.0.2.7 " * 30  # made up for the test
    documents = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    personal_data.fit_personal_data(documents)
    fitted = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0).count()
    assert learned == [fitted * len(personal_data.candidates(text))] * 2 and fitted * 60 == learned[0]


def test_boosted_trees_learn_a_rule():
    x = np.random.default_rng(0).integers(0, 20, (2000, 3))
    y = ((x[:, 0] > 7) & (x[:, 2] < 12)).astype(float)
    assert ((personal_data.probability(personal_data.boost(x, y), x) > 0.5) == y).all()


def test_addresses_follow_the_longest_rule(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("bad.org", "/", "block"), ("bad.org", "/ok", "allow"), (None, "/", "block")],
        url_filter.RULES_SCHEMA,
    )
    expected = {
        "http://a.bad.ORG/x": "bad.org/",
        "https://bad.org/okay?q": "bad.org/ok",
        "http://notbad.org/": "org/",
        "http://bad.org": None,
        "bad.org/": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame([(u, "clash") for u in [*expected, "http://a.bad.ORG/x"]], "url string, host string")
    out = url_filter.filter_urls(urls, rules).collect()
    assert len(out) == len(expected) + 1
    for r in out:
        assert r["rule"] == expected[r["url"]]
        assert r["verdict"] == ("block" if r["rule"] == "bad.org/" else "allow")
    assert url_filter.filter_urls(urls.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.filter_urls(urls, rules.limit(0)).collect()} == {"allow"}


def test_digest_of_kept_text(docs):
    kept = repeated_text.remove_repeats(docs.where("doc_id = 5")).first()
    text = docs.where("doc_id = 5").first()["text"].encode()
    assert hashlib.sha256(bytes(kept["kept"])).digest() == hashlib.sha256(text).digest()

"""The corpus pipeline and the whole-table jobs on tables that the tests write.

All texts, insults and addresses are made up for the tests.
"""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from shelfrec.llm import personal_data, quality, simhash, token_files, toxicity, words
from tests.llm.test_corpus_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars int, ids string, row string, toxicity string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    item = prose(500, 20)
    texts = {k: prose(k, 80) for k in range(120)}
    texts |= {k: prose(k, 40) + " grumbolt snarvick grumbolt " + prose(k + 500, 20) for k in range(0, 120, 5)}
    texts |= {200: texts[1], 201: prose(7, 300) + " " + item, 202: "Ask ann@mail.example.com now", 203: "", 204: None}
    rows = [(k, t, "en", "s", len(t or ""), "x", "y", "z") for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    labels = [(k, int(k % 2), int(k % 5 == 0)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, texts


def test_pipeline_keeps_clean_documents_and_their_columns(spark, tables):
    base, texts = tables
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, base).collect()}
    clean = {k for k in range(120) if k % 5}
    assert set(out) - {203, 204} == clean | {202} and len({203, 204} & set(out)) == 1
    assert out[202]["text"] == "Ask [EMAIL] now" and out[202]["n_chars"] == 15
    for k, r in out.items():
        assert r["round_trip"] and (r["row"], r["toxicity"], r["lang"]) == ("y", "z", "en")
        ids = words.load_tokenizer(words.tokenizer_file("byte_bpe_50k.json")).encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)


def test_stages_of_the_pipeline_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0


def test_fingerprints_equal_their_definition(spark, tables):
    import xxhash

    for r in simhash.near_duplicates_job(spark, tables[0]).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (tables[1][r["doc_id"]] or "").lower())
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["fingerprint"] == f"{bits:016x}"


def test_personal_data_digests_equal_plain_matches(spark, tables):
    for r in personal_data.personal_data_job(spark, tables[0]).collect():
        text = tables[1][r["doc_id"]] or ""
        mails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert r["n_email"] == len(mails) and r["base_sha256"] == hashlib.sha256(",".join(mails).encode()).hexdigest()


def test_token_files_follow_document_order(spark, tables):
    at = 0
    tokenizer = words.load_tokenizer(words.tokenizer_file(token_files.WORD_BPE))
    for r in token_files.token_files_job(spark, tables[0]).orderBy("doc_id").collect():
        ids = tokenizer.encode(tables[1][r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


@pytest.mark.parametrize("job, parts, held", [(toxicity.toxicity_job, 5, 0), (quality.quality_job, 3, 1)])
def test_scores_mark_what_was_held_out(spark, tables, job, parts, held):
    rows = job(spark, tables[0]).collect()
    assert collections.Counter(r["doc_id"] for r in rows) == collections.Counter(tables[1].keys())
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)

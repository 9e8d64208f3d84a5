"""Exact blocked top-k against a brute-force ranking, and list reshaping."""

import pickle

import numpy as np
import pandas as pd
import pytest

from shelfrec.functions import topk_kernel
from shelfrec.operators import recommend as rec

FACTORS = "id bigint, features array<float>"


def _brute(users, items, k, seen=frozenset()):
    out = {}
    for uid, uv in users:
        scores = [
            (-float(np.float32(np.dot(uv, iv))), iid) for iid, iv in items if (uid, iid) not in seen
        ]
        out[uid] = [iid for _, iid in sorted(scores)[:k]]
    return out


def _got(df):
    got = {}
    for r in df.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.book_id)
    return got


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(7)
    # Coarse values make many tied scores, so the tie-break is exercised.
    users = [(int(u), [float(x) for x in rng.integers(0, 3, 3) / 2]) for u in range(60)]
    items = [(int(b * 5 + 2), [float(x) for x in rng.integers(0, 3, 3) / 4]) for b in range(150)]
    return users, items, spark.createDataFrame(users, FACTORS), spark.createDataFrame(items, FACTORS)


@pytest.mark.parametrize("users_per_block", [4096, 7])
def test_top_k_matches_brute_force(factors, users_per_block):
    users, items, uf, bf = factors
    got = _got(rec.top_k_by_dot(uf, bf, 20, users_per_block=users_per_block, user_chunk=5))
    assert got == _brute(users, items, 20)


@pytest.mark.parametrize("share", [1.0, 0.7])
def test_users_are_closed_when_no_book_can_enter_their_list(spark, monkeypatch, share):
    monkeypatch.setattr(topk_kernel, "ITEMS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    users = [(u, rng.random(6).tolist()) for u in range(40)] + [(40, [0.0] * 6)]
    items = [(b, (rng.random(6) * rng.pareto(2.0)).tolist()) for b in range(3000)]
    frames = [spark.createDataFrame(rows, "id long, features array<double>") for rows in (users, items)]
    rows = rec.top_k_by_dot(*frames, 20, certain_share=share, schema=rec.SEARCH_SCHEMA).collect()
    best = _brute(users, items, 20)
    for user, wanted in best.items():
        mine = [r for r in rows if r["user_id"] == user]
        certain = [r["book_id"] for r in mine if r["certain"]]
        assert len(mine) == 20 and len(certain) >= 20 * share and set(certain) <= set(wanted)
        assert share < 1 or sorted(certain) == sorted(wanted)
        assert mine[0]["n_scored"] < 1000 or user == 40


def test_top_k_excludes_seen_before_the_cut(spark, factors):
    users, items, uf, bf = factors
    seen = {(0, 2), (0, 7), (3, 12), (3, 12), (59, 747)}
    seen_df = spark.createDataFrame(list(seen) + [(None, 2), (1, None)], "user_id bigint, book_id bigint")
    got = _got(rec.top_k_by_dot(uf, bf, 20, exclude=seen_df, users_per_block=16))
    assert got == _brute(users, items, 20, frozenset(seen))
    assert all(len(v) == 20 for v in got.values())


def test_k_larger_than_catalogue_and_subset(spark, factors):
    users, items, uf, bf = factors
    subset = spark.createDataFrame([(3,), (5,), (999,)], "user_id bigint")
    got = _got(rec.top_k_by_dot(uf, bf, 500, users=subset))
    assert set(got) == {3, 5}
    assert all(len(v) == len(items) for v in got.values())


def test_nest_explode_round_trip_and_reshaping(spark):
    flat = spark.createDataFrame(
        [(1, 1, 10, 2.5), (1, 2, 11, 1.5), (2, 1, 10, 0.4)], "user_id bigint, rank int, book_id bigint, score float"
    )
    nested = rec.nest_recommendations(flat)
    back = rec.explode_recommendations(nested)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in flat.collect())
    ids = {r.user_id: r.book_ids for r in rec.rec_item_ids(nested).collect()}
    assert ids == {1: [10, 11], 2: [10]}
    rounded = {r.user_id: [(x.book_id, x.rating) for x in r.recommendations] for r in rec.round_rec_scores(nested).collect()}
    assert rounded == {1: [(10, 3.0), (11, 2.0)], 2: [(10, 0.0)]}
    preview = rec.recommendations_preview(flat, 2).collect()
    assert [(r.user_id, r.rank) for r in preview] == [(1, 1), (1, 2)]


def test_block_count_balances_memory_cores_and_copies():
    # Small: one block per core.
    assert rec.block_count(2_000, 10_000, 500, 4096, 8) == 8
    # Tiny: never split below the smallest useful block.
    assert rec.block_count(300, 10_000, 500, 4096, 8) == 2
    # Large catalogue on a large cluster: memory decides, not the core count.
    assert rec.block_count(876_000, 2_400_000, 500, 4096, 8000) == 214


def test_large_tables_send_few_packed_copies_of_the_books():
    assert rec.block_count(876_000, 2_400_000, 500, rec.MAX_USERS_PER_BLOCK, 12) <= 27
    books = pd.DataFrame({"id": range(5000), "features": [np.array([i % 10, 1], np.float32) for i in range(5000)]})
    packed = pd.concat(topk_kernel.pack_items(iter([books, books[:0]])))
    assert len(packed) == 3 and packed["_length"].is_monotonic_decreasing
    assert sorted(i for part in packed["_packed"] for i in pickle.loads(part)[0]) == list(range(5000))


def test_exact_search_skips_packs_that_cannot_change_a_list(spark, monkeypatch):
    monkeypatch.setattr(topk_kernel, "ITEMS_AT_ONCE", 50)
    angles = np.linspace(0.0, np.pi, 2000)  # equal lengths, so no user is closed by length
    items = [(int(b), [float(np.cos(a)), float(np.sin(a))]) for b, a in enumerate(angles)]
    users = [(u, [float(np.cos(u)), float(np.sin(u) - 0.5)]) for u in range(30)]
    frames = [spark.createDataFrame(rows, "id long, features array<double>") for rows in (users, items)]
    found = rec.top_k_by_dot(*frames, 20, schema=rec.SEARCH_SCHEMA)
    assert _got(found) == _brute(users, items, 20)
    assert max(r["n_scored"] for r in found.select("n_scored").collect()) < len(items) / 2

"""Similar books by common readers, against plain counting."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd

from shelfrec.functions import pair_counts
from shelfrec.operators import similar


def _pairs(readers, at_least):
    counts = Counter(pair for books in readers.values() for pair in combinations(sorted(books), 2))
    return {pair: n for pair, n in counts.items() if n >= at_least}


def _counted(spark, readers, at_least, **limits):
    enjoyed = spark.createDataFrame([(u, b) for u, books in readers.items() for b in books], "user_id long, book_id long")
    rows = similar.common_readers(enjoyed, at_least, **limits).collect()
    assert len({(r["a"], r["b"]) for r in rows}) == len(rows)
    return {(r["a"], r["b"]): r["n_common"] for r in rows}


def test_common_readers_match_plain_counting_over_many_groups(spark):
    rng = np.random.default_rng(5)
    readers = {u: set(rng.integers(-3, 40, rng.integers(1, 25)).tolist()) for u in range(50)}
    for at_least in (1, 3):
        assert _counted(spark, readers, at_least, pairs_per_task=500) == _pairs(readers, at_least)


def test_readers_of_most_books_add_no_pairs_alone(spark):
    readers = {1: set(range(3000)), 2: set(range(1, 3000)), 3: {5, 6, 7}, 4: {6, 7, 4000}}
    # The two greatest readers would need millions of groups of books at one pair a task.
    assert _counted(spark, readers, 3, pairs_per_task=1) == {(5, 6): 3, (5, 7): 3, (6, 7): 4}


def test_one_book_with_more_pairs_than_fit_at_once(monkeypatch):
    monkeypatch.setattr(pair_counts, "PAIRS_AT_ONCE", 3)
    entries = pd.DataFrame([(0, u, b, 0) for u in range(4) for b in range(5)], columns=["group", "user_id", "book_id", "marks"])
    found = pair_counts.count_common(3)((0, 0), pd.concat(pair_counts.pack_readers([entries])))
    assert sorted(zip(found["a"], found["b"])) == list(combinations(range(5), 2)) and set(found["n_common"]) == {4}

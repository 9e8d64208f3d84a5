"""Counting of common readers for the pairs of books of two groups, run inside Spark tasks.

This module is shipped to tasks by value (it does not need to be installed on executors).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd

# Reader-and-pair rows that a task holds at once; a single book may need more.
PAIRS_AT_ONCE = 4_000_000


def pack_readers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack rows of ``group, user_id, book_id, marks`` into few rows for each group."""
    for batch in batches:
        for group, rows in batch.groupby("group"):
            columns = [rows[name].to_numpy(np.int64) for name in ("user_id", "book_id", "marks")]
            yield pd.DataFrame({"group": [group], "packed": [pickle.dumps(columns)]})


def _unpack(packs: pd.Series) -> tuple[np.ndarray, ...]:
    """Users, ranks of their books, and the books with their marks by rank."""
    users, books, marks = (np.concatenate(part) for part in zip(*map(pickle.loads, packs)))
    distinct, first, ranks = np.unique(books, return_index=True, return_inverse=True)
    return users, ranks, distinct, marks[first]


def count_common(at_least: int):
    """Function that counts the common readers of all pairs of one or two groups of packed books."""

    def run(groups: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        packs = [rows.loc[rows["group"] == group, "packed"] for group in groups]
        if packs[0].empty or packs[1].empty:
            return pd.DataFrame({"a": [], "b": [], "n_common": []}, dtype=np.int64)
        users_a, ranks_a, books_a, marks_a = _unpack(packs[0])
        users_b, ranks_b, books_b, marks_b = _unpack(packs[1])
        order = np.argsort(users_b)
        users_b, ranks_b = users_b[order], ranks_b[order]
        order = np.argsort(ranks_a, kind="stable")
        users_a, ranks_a = users_a[order], ranks_a[order]
        starts = np.searchsorted(users_b, users_a)
        lengths = np.searchsorted(users_b, users_a, side="right") - starts
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.searchsorted(ranks_a, np.arange(len(books_a)), side="right")  # where each book's readers end
        found, at = [], 0
        while at < len(users_a):
            fits = ends[np.searchsorted(before[ends], before[at] + PAIRS_AT_ONCE, side="right") - 1]
            stop = fits if fits > at else ends[ranks_a[at]]
            n = lengths[at:stop]
            places = np.arange(n.sum()) + np.repeat(starts[at:stop] - (before[at:stop] - before[at]), n)
            a, b = np.repeat(ranks_a[at:stop], n), ranks_b[places]
            if groups[0] == groups[1]:
                a, b = a[a < b], b[a < b]
            pairs, n_common = np.unique(a * len(books_b) + b, return_counts=True)
            a, b = np.divmod(pairs, len(books_b))
            n_common = n_common + np.bitwise_count(marks_a[a] & marks_b[b])
            enough = n_common >= at_least
            found.append((books_a[a[enough]], books_b[b[enough]], n_common[enough]))
            at = stop
        a, b, n_common = (np.concatenate(part) for part in zip(*found))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "n_common": n_common.astype(np.int64)})

    return run

"""Vectorised running top-k by dot product, run inside Spark tasks.

This module is shipped to tasks by value (it does not need to be installed
on executors). ``block_top_k`` consumes one partition of routed rows sorted
by (block, kind): for each block its users, then pairs to exclude, then items,
one by one or packed by ``pack_items``, and yields ranked rows per user once the
block is complete.

Items come with the longest vectors first. A score is at most the product of both
vectors' lengths, so once that product falls below a user's k-th best score, no
later item can enter the list and the user is closed. With ``share`` below 1 a
user is already closed when that share of the list is certain to belong there.

Exact lists rule out whole packs as well. A pack's smallest and largest value in
each position bound what any of its items can score. Several packs are held, the
most promising are scored first, and a user skips those that can't change the list.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd

RECS_COLUMNS = ("user_id", "rank", "book_id", "score")

KIND_USER, KIND_SEEN, KIND_ITEM = 0, 1, 2
_LOW32 = np.uint64(0xFFFFFFFF)
# Item ids are packed into the low 32 bits of a ranking key.
_MAX_ID = 0xFFFFFFFF
# Items scored between two looks at who can be closed, and of one packed row.
ITEMS_AT_ONCE = 2_000
# Packed items held to choose the most promising first; 40 MB at rank 50.
ITEMS_HELD = 100_000
# Users whose lists are handed over at once.
USERS_AT_ONCE = 1_000
# Relative error allowed for lengths and scores.
_ROUNDING = 1e-6
# The same for sums in double precision, small enough to leave equal scores equal as FLOAT.
_DOUBLE_ROUNDING = 1e-12


def _score_keys(scores: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """Pack FLOAT scores and ids into keys ordered by (score desc, id asc)."""
    bits = scores.astype(np.float32).view(np.uint32)
    ordered = np.where(bits & np.uint32(0x80000000), ~bits, bits | np.uint32(0x80000000))
    return (ordered.astype(np.uint64) << np.uint64(32)) | (_LOW32 - item_ids.astype(np.uint64))


def _decode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = (keys >> np.uint64(32)).astype(np.uint32)
    bits = np.where(ordered & np.uint32(0x80000000), ordered & np.uint32(0x7FFFFFFF), ~ordered)
    scores = bits.astype(np.uint32).view(np.float32)
    ids = (_LOW32 - (keys & _LOW32)).astype(np.int64)
    return scores, ids


def pack_items(batches: Iterator[pd.DataFrame], in_order: bool = False) -> Iterator[pd.DataFrame]:
    """Pack rows of ``id, features`` into few rows, each with its longest item's squared length.

    A pack holds items of similar length, or with ``in_order`` such as follow each other.
    """
    for rows in batches:
        if rows.empty:
            continue
        ids, vecs = rows["id"].to_numpy(np.int64), np.vstack(rows["features"].to_numpy())
        squares = (vecs.astype(np.float64) ** 2).sum(axis=1)
        order = np.arange(len(ids)) if in_order else np.argsort(-squares, kind="stable")
        parts = [order[i : i + ITEMS_AT_ONCE] for i in range(0, len(order), ITEMS_AT_ONCE)]
        packed = [pickle.dumps((ids[part], vecs[part])) for part in parts]
        yield pd.DataFrame({"_packed": packed, "_length": [squares[part].max() for part in parts]})


def _check_ids(item_ids: np.ndarray) -> None:
    if len(item_ids) and (item_ids.min() < 0 or item_ids.max() > _MAX_ID):
        raise ValueError("item ids must lie in 0..4294967295 for top-k ranking")


class _BlockTopK:
    """Running top-k of one user block."""

    def __init__(self, k: int, chunk: int, share: float = 1.0):
        self.k = k
        self.chunk = chunk
        self.certain = max(1, int(np.ceil(share * k)))  # entries that must be certain to close a user
        self.user_ids: list[np.ndarray] = []
        self.user_vecs: list[np.ndarray] = []
        self.seen: list[np.ndarray] = []
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.ready = False

    def add_users(self, ids: np.ndarray, vecs: np.ndarray) -> None:
        self.user_ids.append(ids)
        self.user_vecs.append(vecs)

    def add_seen(self, user_ids: np.ndarray, item_ids: np.ndarray) -> None:
        self.seen.append((user_ids, item_ids))

    def _prepare(self) -> None:
        self.ids = np.concatenate(self.user_ids) if self.user_ids else np.zeros(0, np.int64)
        self.vecs = np.vstack(self.user_vecs) if self.user_vecs else np.zeros((0, 0))
        alike = np.lexsort(self.vecs.T[::-1]) if self.vecs.size else np.arange(len(self.ids))
        self.ids, self.vecs = self.ids[alike], self.vecs[alike]  # users of a chunk skip the same packs
        self.keys = np.zeros((len(self.ids), self.k), dtype=np.uint64)
        self.last = np.zeros(len(self.ids), dtype=np.uint64)  # lowest key of each list, 0 until it is full
        self.lengths = np.sqrt((self.vecs**2).sum(axis=1))
        self.open = np.ones(len(self.ids), bool)
        self.scored = np.zeros(len(self.ids), np.int64)
        self.bounds = np.full(len(self.ids), -np.inf)  # what an item that was not scored has at most
        order = np.argsort(self.ids, kind="stable")
        self.sorted_ids = self.ids[order]
        self.sorted_pos = order
        if self.seen and len(self.ids):
            su = np.concatenate([s[0] for s in self.seen])
            si = np.concatenate([s[1] for s in self.seen])
            at = np.minimum(np.searchsorted(self.sorted_ids, su), len(self.sorted_ids) - 1)
            known = (self.sorted_ids[at] == su) & (si >= 0) & (si <= _MAX_ID)
            pos = self.sorted_pos[at[known]]
            self.seen_keys = np.unique((pos.astype(np.uint64) << np.uint64(32)) | si[known].astype(np.uint64))
        else:
            self.seen_keys = None
        self.ready = True

    def add_pack(self, item_ids: np.ndarray, item_vecs: np.ndarray) -> None:
        if self.certain < self.k:  # closing users early needs the items by falling length
            self.add_items(item_ids, item_vecs)
            return
        _check_ids(item_ids)
        self.held.append((item_ids, item_vecs))
        if sum(len(ids) for ids, _ in self.held) >= ITEMS_HELD:
            self._score_held()

    def _score_held(self) -> None:
        """Score the held packs, but only for users whose list they can change."""
        if not self.ready:
            self._prepare()
        packs, self.held = self.held, []
        if not packs or not self.open.any():
            return
        low, high = (np.array([f(vecs, axis=0) for _, vecs in packs]).T for f in (np.min, np.max))
        longest = np.sqrt([(vecs**2).sum(axis=1).max() for _, vecs in packs])
        first_ids = np.array([ids.min() for ids, _ in packs])
        self._close(longest.max())
        open_users = np.nonzero(self.open)[0]
        for start in range(0, len(open_users), self.chunk):
            users = open_users[start : start + self.chunk]
            vecs, by_length = self.vecs[users], self.lengths[users, None] * longest
            by_place = np.maximum(vecs, 0) @ high + np.minimum(vecs, 0) @ low
            bounds = np.minimum(by_place, by_length) + by_length * _DOUBLE_ROUNDING
            best = np.where(np.isnan(bounds), np.uint64(2**64 - 1), _score_keys(bounds, first_ids))
            for pack in np.argsort(-best.max(axis=0).astype(np.float64), kind="stable"):
                can_change = best[:, pack] > self.last[users]
                if can_change.any():
                    self._score(users[can_change], *packs[pack])

    def add_items(self, item_ids: np.ndarray, item_vecs: np.ndarray) -> None:
        _check_ids(item_ids)
        if not self.ready:
            self._prepare()
        for start in range(0, len(item_ids), ITEMS_AT_ONCE):
            if not self.open.any():
                return
            part = slice(start, start + ITEMS_AT_ONCE)
            self._close(np.sqrt((item_vecs[start:] ** 2).sum(axis=1).max()))
            users = np.nonzero(self.open)[0]
            for first in range(0, len(users), self.chunk):
                self._score(users[first : first + self.chunk], item_ids[part], item_vecs[part])

    def _close(self, longest: float) -> None:
        """Close users whose list can't change enough any more, given the longest vector still to come."""
        users = np.nonzero(self.open)[0]
        bounds = self.lengths[users] * longest * (1 + _ROUNDING) + 1e-30
        last = self.last[users]
        if self.certain < self.k:
            last = np.partition(self.keys[users], self.k - self.certain, axis=1)[:, self.k - self.certain]
        closed = (last != 0) & (_decode_keys(last)[0] > bounds)
        self.open[users[closed]] = False
        self.bounds[users[closed]] = bounds[closed]

    def _score(self, users: np.ndarray, item_ids: np.ndarray, item_vecs: np.ndarray) -> None:
        scores = (self.vecs[users] @ item_vecs.T).astype(np.float32)
        self.scored[users] += len(item_ids)
        last = self.last[users]
        too_low = scores < np.where(last == 0, -np.inf, _decode_keys(last)[0]).astype(np.float32)[:, None]
        rows, cols = ~too_low.all(axis=1), ~too_low.all(axis=0)
        if not rows.any():
            return
        users, last, item_ids = users[rows], last[rows], item_ids[cols]
        keys = _score_keys(scores[np.ix_(rows, cols)], np.broadcast_to(item_ids, (len(users), len(item_ids))))
        if self.seen_keys is not None and len(self.seen_keys):
            pair = (users.astype(np.uint64)[:, None] << np.uint64(32)) | item_ids.astype(np.uint64)[None, :]
            idx = np.searchsorted(self.seen_keys, pair)
            idx[idx >= len(self.seen_keys)] = 0
            keys[self.seen_keys[idx] == pair] = 0
        better = keys > last[:, None]  # of equal scores, smaller ids only
        rows, cols = better.any(axis=1), better.any(axis=0)
        if not rows.any():
            return
        users = users[rows]
        cand = np.concatenate([self.keys[users], keys[np.ix_(rows, cols)]], axis=1)
        top = np.argpartition(cand, cand.shape[1] - self.k, axis=1)[:, -self.k :]
        self.keys[users] = cand = np.take_along_axis(cand, top, axis=1)
        self.last[users] = cand.min(axis=1)

    def emit(self) -> Iterator[pd.DataFrame]:
        """Ranked rows, some users at a time."""
        self._score_held()
        for start in range(0, len(self.ids), USERS_AT_ONCE):
            part = slice(start, start + USERS_AT_ONCE)
            keys = np.sort(self.keys[part], axis=1)[:, ::-1]
            valid = keys != 0
            if not valid.any():
                continue
            scores, items = _decode_keys(keys)
            ranks = np.cumsum(valid, axis=1)
            yield pd.DataFrame(
                {
                    "user_id": np.broadcast_to(self.ids[part, None], keys.shape)[valid].astype(np.int64),
                    "rank": ranks[valid].astype(np.int32),
                    "book_id": items[valid],
                    "score": scores[valid].astype(np.float32),
                    "n_scored": np.broadcast_to(self.scored[part, None], keys.shape)[valid],
                    "certain": (scores > self.bounds[part, None])[valid],
                }
            )


def block_top_k(k: int, chunk: int, share: float = 1.0, columns: tuple[str, ...] = RECS_COLUMNS):
    """Rank each block's items; ``columns`` may add ``n_scored`` and ``certain`` to the ranked rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            for block, part in pdf.groupby("_block", sort=False):
                if block != current:
                    if state is not None:
                        yield from (out[list(columns)] for out in state.emit())
                    current, state = block, _BlockTopK(k, chunk, share)
                for kind, rows in part.groupby("_kind", sort=True):
                    if kind == KIND_USER:
                        state.add_users(
                            rows["_uid"].to_numpy(np.int64),
                            np.vstack(rows["_f"].to_numpy()).astype(np.float64),
                        )
                    elif kind == KIND_SEEN:
                        state.add_seen(rows["_uid"].to_numpy(np.int64), rows["_iid"].to_numpy(np.int64))
                    elif rows["_packed"].iloc[0] is not None:
                        for ids, vecs in map(pickle.loads, rows["_packed"]):
                            state.add_pack(ids, vecs.astype(np.float64))
                    else:
                        state.add_items(
                            rows["_iid"].to_numpy(np.int64),
                            np.vstack(rows["_f"].to_numpy()).astype(np.float64),
                        )
        if state is not None:
            yield from (out[list(columns)] for out in state.emit())

    return run

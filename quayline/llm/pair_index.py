"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair positions.

All words share one linked list of symbols. The index maps the rank of each mergeable pair to its positions. Merges run
in ascending rank order, each at all its positions in one step, and only the pairs adjacent to a merge are reindexed.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

_NONE = -1


class MergeTable:
    """BPE merge rules by rank. Each combines a ``left`` and a ``right`` symbol into the merged symbol ``product``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, product: np.ndarray):
        self.product = product.tolist()
        self.doubles = (left == right).tolist()
        ranks = np.arange(len(left))
        # Duplicate pairs use their last rank. A maximum-value sentinel key avoids a bounds check on lookup.
        keys, last_indices = np.unique(
            _encode_pair_keys(left, right)[::-1], return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[::-1][last_indices], _NONE)
        min_input_rank = np.full(
            max(symbols.max(initial=0) for symbols in (left, right, product)) + 1,
            len(left),
        )
        np.minimum.at(min_input_rank, np.concatenate([left, right]), np.tile(ranks, 2))
        self.feeds_lower_rank = (min_input_rank[product] < ranks).tolist()

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _encode_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges and return the resulting symbols and word offsets."""
    boundaries = offsets + np.arange(len(offsets))
    merged = _PairIndex(
        np.insert(symbols.astype(np.int32), offsets, _NONE), boundaries, merges
    ).merge_all()
    valid_positions = np.flatnonzero(merged != _NONE)
    return merged[valid_positions], np.searchsorted(valid_positions, boundaries)


class _PairIndex:
    def __init__(self, symbols: np.ndarray, boundaries: np.ndarray, merges: MergeTable):
        self._symbols = symbols
        self._fences = boundaries
        self._merges = merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> np.ndarray:
        while self._active:
            rank = heappop(self._active)
            candidates = np.concatenate(self._positions.pop(rank))
            # Lazy deletion: positions invalidated by another merge stay in the index and are skipped here.
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(
                    self._due(valid_positions, rank), self._merges.product[rank]
                )
        return self._symbols

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions that can be merged in one step with the same result as merging left to right."""
        if self._merges.feeds_lower_rank[rank]:
            positions = np.unique(positions)
            first_in_word = (
                np.diff(self._fences.searchsorted(positions), prepend=_NONE) != 0
            )
            self._file(positions[~first_in_word])
            return positions[first_in_word]
        if self._merges.doubles[rank]:
            positions = np.unique(positions)
            indices = np.arange(len(positions))
            is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
            return positions[
                (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
            ]
        return positions

    def _merge(self, positions: np.ndarray, product: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions] = product
        self._symbols[right_positions] = self._rank_at[right_positions] = _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._file(np.concatenate([self._previous[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index each distinct position under the merge rank of the pair that starts there."""
        ranks = self._rank_at[positions] = self._merges.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = (ranks << 32 | positions)[ranks != _NONE]
        if not len(entries):
            return
        entries.sort()
        entries = entries[np.concatenate([[True], entries[1:] != entries[:-1]])]
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:stop])
            else:
                self._positions[rank] = [positions[start:stop]]
                heappush(self._active, rank)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each symbol pair into an int64 key, which is negative if either symbol is a word-boundary sentinel."""
    return left.astype(np.int64) << 32 | right

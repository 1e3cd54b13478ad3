"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair positions."""

import heapq

import numpy as np

from equilake.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_NONE = -1


class MergeRules:
    """BPE merge rules as (left, right, merged) token rows. A rule's row index is its rank."""

    def __init__(self, rules: np.ndarray) -> None:
        self.rules = rules
        keys = self._keys(rules[:, 0], rules[:, 1])
        order = np.argsort(keys)
        self._sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NONE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or a negative value if no rule matches."""
        keys = self._keys(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], _NONE)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each non-empty word until no rule applies; return tokens and offsets."""
        index = _PairIndex(self, tokens, offsets)
        while index.active_ranks:
            index.merge_lowest_rank()
        keep_mask = index.tokens[:-1] != _NONE
        return index.tokens[:-1][keep_mask], lengths_to_offsets(keep_mask)[offsets]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Words stored as linked lists of tokens, with an index from merge rank to pair start positions.

    Invalidation is lazy: entries made stale by an adjacent merge are skipped when their rank is
    processed.
    """

    def __init__(
        self, merges: MergeRules, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        positions = np.arange(len(tokens), dtype=np.int32)
        # Append a sentinel so that looking up a missing neighbour (index -1) returns _NONE.
        self.tokens = np.append(tokens, _NONE).astype(np.int32)
        self.active_ranks: list[int] = []
        self._merges = merges
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._enter(positions)

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self._merges.rules[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self._next[positions]] == right)
        ]
        if left == right:
            positions = self._without_overlaps(positions)
        removed_positions = self._next[positions]
        next_positions = self._next[removed_positions]
        prev_positions = self._previous[positions]
        self.tokens[positions], self.tokens[removed_positions] = merged, _NONE
        self._next[positions] = next_positions
        self._previous[next_positions[next_positions != _NONE]] = positions[
            next_positions != _NONE
        ]
        # Skip left neighbours that were just removed; the merge that removed them indexes that pair.
        self._enter(
            np.concatenate(
                [prev_positions[self.tokens[prev_positions] != _NONE], positions]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of a repeated token by keeping every other pair, left to right."""
        positions = np.sort(positions)
        is_run_start = np.ones(len(positions), bool)
        is_run_start[1:] = self._next[positions[:-1]] != positions[1:]
        return positions[
            concat_ranges(0, np.diff(run_offsets(np.cumsum(is_run_start)))) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self.tokens[positions], self.tokens[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self._positions[rank].append(positions[start:end])

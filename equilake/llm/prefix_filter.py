"""Compare the sets in a bounded-size tile, using prefix filters under multiple global orderings.

If two sets meet a Jaccard threshold, their prefixes share a token under any token ordering.
Dissimilar sets may share one by chance under a single ordering, but rarely under several (Rong
et al., IEEE TKDE 2013). Sets of rows are stored as Python integer bitmaps, with one bit per row.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np

from equilake.llm.arrays import lengths_to_offsets, mix_hashes

# A row is indexed for lookup, probes the rows before it, or both. A tile's rows are sorted by role.
INDEXED, BOTH, PROBING = range(3)


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return one more than the maximum number of a set's tokens that a similar set can lack."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


class Tile:
    """A batch of hashed token sets to compare. Each is sorted rarest first (the first ordering)."""

    def __init__(
        self,
        token_sets: Sequence[np.ndarray],
        roles: Sequence[int],
        threshold: Fraction,
        num_orderings: int,
    ) -> None:
        self._threshold = threshold.as_integer_ratio()
        self._sizes = [len(tokens) for tokens in token_sets]
        self._bitmaps = _shared_token_bitmaps(token_sets)
        self.candidates = [(1 << row) - 1 for row in range(len(token_sets))]
        for ordering in range(num_orderings):
            prefix_matches = _find_candidate_rows(
                [_get_prefix(s, ordering, threshold) for s in token_sets], roles
            )
            self.candidates = [
                current & matches
                for current, matches in zip(self.candidates, prefix_matches)
            ]

    def similarity(self, row: int, other: int) -> float | None:
        """Return the exact Jaccard similarity of two rows, or None if it is below the threshold."""
        overlap = (self._bitmaps[row] & self._bitmaps[other]).bit_count()
        union = self._sizes[row] + self._sizes[other] - overlap
        numerator, denominator = self._threshold
        return overlap / union if overlap * denominator >= union * numerator else None

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield (probing row, indexed row, similarity) for each pair that meets the threshold."""
        for row, pending in enumerate(self.candidates):
            while pending:
                other, pending = _pop_first_row(pending)
                if similarity := self.similarity(row, other):
                    yield row, other, similarity

    def connect(self, labels: Sequence[int], leader: int) -> list[int]:
        """Merge the labels of similar rows with union-find, preferring `leader`, then the smallest.

        Rows already in the same component are not compared, so n duplicates cost n comparisons.
        """
        parent = {label: label for label in labels}
        members = defaultdict(int)
        for row, label in enumerate(labels):
            members[label] |= 1 << row

        def find_root(row: int) -> int:
            label = labels[row]
            while parent[label] != label:
                parent[label] = parent[parent[label]]
                label = parent[label]
            return label

        for row, pending in enumerate(self.candidates):
            pending &= ~members[find_root(row)]
            while pending:
                other, pending = _pop_first_row(pending)
                if self.similarity(row, other):
                    new_root, old_root = sorted(
                        [find_root(row), find_root(other)],
                        key=lambda x: (x != leader, x),
                    )
                    parent[old_root] = new_root
                    members[new_root] |= members.pop(old_root)
                    pending &= ~members[new_root]
        return [find_root(row) for row in range(len(labels))]


def _pop_first_row(row_bitmap: int) -> tuple[int, int]:
    """Return the lowest row index and the remaining bitmap.

    The pivot, which is the most likely match, comes first.
    """
    remaining = row_bitmap & (row_bitmap - 1)
    return (row_bitmap ^ remaining).bit_length() - 1, remaining


def _get_prefix(tokens: np.ndarray, ordering: int, threshold: Fraction) -> list[int]:
    length = prefix_length(len(tokens), threshold)
    ordered = (
        np.partition(mix_hashes(tokens, ordering), length - 1) if ordering else tokens
    )
    return ordered[:length].tolist()


def _find_candidate_rows(
    prefixes: Sequence[list[int]], roles: Sequence[int]
) -> list[int]:
    inverted_index = defaultdict(int)
    for row, prefix in enumerate(prefixes):
        if roles[row] != PROBING:
            bit = 1 << row
            for token in prefix:
                inverted_index[token] |= bit
    return [
        0 if role == INDEXED else reduce(or_, map(inverted_index.__getitem__, prefix))
        for prefix, role in zip(prefixes, roles)
    ]


def _shared_token_bitmaps(token_sets: Sequence[np.ndarray]) -> list[int]:
    """Encode each set as a bitmap over the tokens that occur in at least two sets."""
    _, token_ids, counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    num_shared = int(is_shared.sum())
    bit_positions = np.where(is_shared, np.cumsum(is_shared) - 1, num_shared)[token_ids]
    bitmaps = []
    for start, end in pairwise(
        lengths_to_offsets([len(tokens) for tokens in token_sets])
    ):
        is_present = np.zeros(num_shared + 1, bool)
        is_present[bit_positions[start:end]] = True
        bitmaps.append(int.from_bytes(np.packbits(is_present[:num_shared]).tobytes()))
    return bitmaps

"""Find passages in text within a maximum edit distance (Rasmussen, Stoye and Myers, 2006).

An edit affects at most q of a passage's q-grams, so a match with k edits preserves at least
m - q + 1 - kq of them (the q-gram lemma). These lie on k + 1 adjacent diagonals of the alignment
matrix. Bands of diagonals overlap by at least k, so one band contains them all, along with the whole
alignment. Bands with fewer hits can be pruned without false negatives, and the rest only need a
banded alignment.
"""

from collections.abc import Iterator

import numpy as np

from equilake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)

# Sentinel outside the Unicode range, so it never matches a character.
GAP = 0x110000

# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = 0x9E3779B1
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 12


class PassageIndex:
    """A q-gram index over passages of at least `q` characters.

    `budgets` holds the maximum edit distance for each passage. It is capped so that the q-gram lemma
    always guarantees at least one shared q-gram.
    """

    def __init__(
        self, code_points: np.ndarray, offsets: np.ndarray, q: int, error_rate: float
    ) -> None:
        self._points = code_points
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._q = q
        max_edits = np.floor(error_rate * self._lengths + 1e-9).astype(np.int64)
        self.budgets = np.minimum(max_edits, self._lengths // q - 1)
        self._needed = self._lengths - q + 1 - self.budgets * q
        self._longest = int(self._lengths.max())
        self._step = max(int(self.budgets.max()), 1)

        qgram_counts = self._lengths - q + 1
        self._bits = min(max((32 * int(qgram_counts.sum())).bit_length(), 16), 23)
        buckets = self._buckets(code_points)[concat_ranges(self._starts, qgram_counts)]
        order = np.argsort(buckets)
        self._passage = np.repeat(
            np.arange(len(qgram_counts), dtype=np.int32), qgram_counts
        )[order]
        self._offset = concat_ranges(0, qgram_counts).astype(np.int32)[order]
        self._first = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._first) > 0

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return matches as (passage, start, end, edits) rows. A match may appear once per band."""
        matches = [np.zeros((0, 4), np.int64)]
        for positions, buckets in self._stretches(text):
            passage_ids, diagonals = self._promising_bands(positions, buckets)
            for start in range(0, len(passage_ids), _BANDS_AT_ONCE):
                batch = slice(start, start + _BANDS_AT_ONCE)
                matches.append(self._align(text, passage_ids[batch], diagonals[batch]))
        return np.concatenate(matches)

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a bucket. Collisions only add hits, so no match is missed."""
        num_qgrams = max(len(code_points) - self._q + 1, 0)
        hashes = np.zeros(num_qgrams, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + num_qgrams]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._bits)

    def _stretches(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text's indexed q-grams in batches of bounded hit count that overlap by a band."""
        buckets = self._buckets(text)
        positions = np.flatnonzero(self._is_used.take(buckets))
        buckets = buckets[positions].astype(np.int64)
        cumulative_hits = lengths_to_offsets(
            self._first[buckets + 1] - self._first[buckets]
        )
        start = 0
        while start < len(positions):
            stop = min(
                int(
                    np.searchsorted(
                        cumulative_hits, cumulative_hits[start] + _HITS_AT_ONCE
                    )
                ),
                len(positions),
            )
            overlap_stop = np.searchsorted(
                positions, positions[stop - 1] + self._longest + 2 * self._step
            )
            yield positions[start:overlap_stop], buckets[start:overlap_stop]
            start = stop

    def _promising_bands(
        self, positions: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage id and first diagonal of each band that meets the hit threshold.

        A band covers two adjacent bins of diagonals.
        """
        bucket_sizes = self._first[buckets + 1] - self._first[buckets]
        entries = concat_ranges(self._first[buckets], bucket_sizes)
        offsets = self._offset[entries]
        origin = positions[0] - self._longest - self._step
        num_bins = (positions[-1] - origin) // self._step + 2
        bin_ids = (np.repeat(positions - origin, bucket_sizes) - offsets) // self._step
        bin_keys = self._passage[entries] * num_bins + bin_ids
        # Deduplicate hits: repetitive text can hit a passage q-gram many times, but it counts once.
        bin_keys = sorted_distinct(bin_keys * self._longest + offsets) // self._longest
        bin_offsets = run_offsets(bin_keys)
        bin_keys = bin_keys[bin_offsets[:-1]]
        hit_counts = np.diff(bin_offsets)
        is_adjacent = np.diff(bin_keys) == 1
        min_hits = self._needed[bin_keys // num_bins]
        band_meets_threshold = (
            hit_counts + np.append(hit_counts[1:] * is_adjacent, 0) >= min_hits
        )
        bands = sorted_distinct(
            np.concatenate(
                [bin_keys[band_meets_threshold], bin_keys[hit_counts >= min_hits] - 1]
            )
        )
        passage_ids, bin_ids = np.divmod(bands, num_bins)
        return passage_ids, origin + bin_ids * self._step

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the best banded alignment of each full passage, if it is within the edit budget.

        Each dynamic programming cell encodes `edits * band_width + start_diagonal` for its path.
        """
        band_width = 2 * self._step
        lengths = self._lengths[passage_ids]
        positions = diagonals + np.arange(self._longest + band_width)[:, None]
        region = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            GAP,
        )
        diagonal_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        cost = np.repeat(diagonal_offsets, len(passage_ids), axis=1)
        for row in range(lengths.max()):
            passage_chars = self._points.take(
                self._starts[passage_ids] + row, mode="clip"
            )
            next_cost = cost + (
                region[row : row + band_width] != passage_chars
            ) * np.int32(band_width)
            np.minimum(next_cost[:-1], cost[1:] + band_width, out=next_cost[:-1])
            next_cost = (
                np.minimum.accumulate(next_cost - diagonal_offsets * band_width)
                + diagonal_offsets * band_width
            )
            cost = np.where(row < lengths, next_cost, cost)
        edits, start_diagonal = np.divmod(cost.min(axis=0), band_width)
        starts = diagonals + start_diagonal
        ends = diagonals + cost.argmin(axis=0) + lengths
        return np.stack([passage_ids, starts, ends, edits], axis=1)[
            edits <= self.budgets[passage_ids]
        ]

"""A bulk-loaded counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017)."""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from equilake.llm.arrays import concat_ranges, row_sums, run_offsets

# Header fields: quotient bits, remainder bits, bytes per count, number of slots.
_HEADER = "<BBBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints that stores only their low bits (the remainders).

    The high bits (the quotient) select a home slot. Remainders with the same quotient form a sorted
    run that starts at the home slot or directly after the previous run. `occupied` flags home slots
    that have a run and `run_ends` flags the last slot of each run, so their n-th set bits
    correspond. Unlike a Bloom filter, it can recover every fingerprint, so filters of any size can
    be merged losslessly.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "CountingQuotientFilter":
        """Build the smallest filter for ascending, distinct `fingerprints` of width `bits`."""
        quotient_bits = min(bits, len(fingerprints).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        ranks = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        size = max(1 << quotient_bits, slots.max(initial=0) + 1)
        cqf = cls(
            quotient_bits,
            remainder_bits,
            occupied=np.zeros(size, bool),
            run_ends=np.zeros(size, bool),
            remainders=np.zeros(size, _remainder_type(remainder_bits)),
            counts=np.zeros(size, np.min_scalar_type(counts.max(initial=0))),
        )
        cqf.occupied[quotients] = True
        cqf.run_ends[slots[run_offsets(quotients)[1:] - 1]] = True
        cqf.remainders[slots] = fingerprints & ((1 << remainder_bits) - 1)
        cqf.counts[slots] = counts
        return cqf

    @classmethod
    def merge(
        cls, filters: Sequence["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge the sorted entries of `filters`, summing the counts of matching fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        # NumPy's stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        offsets = run_offsets(fingerprints[order])
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.build(
            fingerprints[order[offsets[:-1]]], row_sums(counts[order], offsets), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        slots = concat_ranges(starts, ends - starts)
        high_bits = np.repeat(quotients, ends - starts) << self.remainder_bits
        return high_bits | self.remainders[slots].astype(np.int64), self.counts[
            slots
        ].astype(np.int64)

    def to_bytes(self) -> bytes:
        header = (
            self.quotient_bits,
            self.remainder_bits,
            self.counts.itemsize,
            len(self.counts),
        )
        bitmap = np.packbits(np.concatenate([self.occupied, self.run_ends]))
        return b"".join(
            [struct.pack(_HEADER, *header), self.remainders, self.counts, bitmap]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        quotient_bits, remainder_bits, count_bytes, size = struct.unpack_from(
            _HEADER, data
        )
        start = struct.calcsize(_HEADER)
        remainders = np.frombuffer(data, _remainder_type(remainder_bits), size, start)
        counts = np.frombuffer(data, f"u{count_bytes}", size, start + remainders.nbytes)
        bitmap = np.frombuffer(
            data, np.uint8, -1, start + remainders.nbytes + counts.nbytes
        )
        occupied, run_ends = (
            np.unpackbits(bitmap, count=2 * size).view(bool).reshape(2, size)
        )
        return cls(
            quotient_bits, remainder_bits, occupied, run_ends, remainders, counts
        )


def _remainder_type(bits: int) -> np.dtype:
    return np.min_scalar_type((1 << bits) - 1)

"""Tokenize batches of texts into words, so that expensive work runs once per distinct word."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from equilake.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    unpack,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` index `vocabulary`, and `offsets` mark text boundaries.

    `starts` and `ends` are byte positions in the concatenated texts.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary entry, as an array of shape (2, n)."""
        entries = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        digest_bytes = b"".join(map(xxhash.xxh3_128_digest, entries))
        return np.frombuffer(digest_bytes, np.uint64).reshape(-1, 2).T

    def runs(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))


def split_words(
    texts: pa.Array, is_word_char: Callable[[str], bool] | None = None
) -> Words:
    """Tokenize into runs of characters matching `is_word_char`; by default, split on ASCII whitespace."""
    data, bounds = unpack(texts)
    if is_word_char is None:
        mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    else:
        mask = classify_bytes(data, is_word_char).view(bool)
    prev_in_word = np.concatenate([[False], mask])
    next_in_word = np.concatenate([mask, [False]])
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[bounds] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    ends = np.flatnonzero(prev_in_word & is_boundary)
    encoded = (
        pack(data[mask], lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    offsets = np.searchsorted(starts, bounds)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends)


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each UTF-8 byte to its character's class, calling `classify` once per distinct character."""
    ascii_classes = bytes(classify(chr(code)) for code in range(0x80)).ljust(
        0x100, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_codes = _decode_utf8(data[non_ascii])
    lookup = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [classify(chr(char_code)) for char_code in distinct_codes]
    classes[non_ascii] = lookup[char_codes][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts and the offsets of the text boundaries."""
    data, bounds = unpack(texts)
    return _decode_utf8(data), character_positions(data, bounds)


def character_positions(data: np.ndarray, byte_positions: np.ndarray) -> np.ndarray:
    """Convert byte positions in UTF-8 `data` to character positions."""
    return byte_positions - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_positions
    )


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def spelling_features(
    words: pa.StringArray,
    hash_bits: int,
    ngram_sizes: Collection[int],
    affix_sizes: Collection[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, prefixes and suffixes to `hash_bits` bits.

    Return the features and per-word offsets. Word boundary markers count as n-gram characters.
    """
    char_codes, bounds = code_points(pc.binary_join_element_wise("<", words, ">", ""))
    word_index = owners(bounds)
    position = np.arange(len(char_codes))
    is_first = position == bounds[word_index]
    remaining = bounds[word_index + 1] - position
    rolling_hash = np.zeros(len(char_codes), np.uint64)
    features, masks = [], []
    for length in range(
        1, max([*ngram_sizes, *(size + 1 for size in affix_sizes)]) + 1
    ):
        rolling_hash = (rolling_hash + np.roll(char_codes, 1 - length)) * np.uint64(
            GOLDEN_RATIO
        )
        if length in ngram_sizes or length - 1 in affix_sizes:
            features.append(
                (rolling_hash >> np.uint64(64 - hash_bits)).astype(np.int32)
            )
            masks.append(
                (remaining >= length)
                & ((length in ngram_sizes) | is_first | (remaining == length))
            )
    feature_counts = np.sum(masks, axis=0)
    return (
        np.stack(features, 1)[np.stack(masks, 1)],
        lengths_to_offsets(feature_counts)[bounds],
    )


class WordCache:
    """Cache the binary result of `compute` for each word, up to `capacity` bytes.

    There is no eviction: frequent words tend to appear early, so a full cache stops adding entries.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def look_up(self, distinct_words: pa.StringArray) -> pa.BinaryArray:
        # To save memory, build the hash table on the few requested words and probe with the cache.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        value_indices = np.full(len(distinct_words), -1)
        value_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(value_indices)

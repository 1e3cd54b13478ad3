"""A Bloom filter on key columns, used to prune non-matching rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from equilake.session import bounded_tasks, materialize

_HASH, _IS_POSSIBLE = "_key_hash", "_is_possible"
_WORDS_PER_PAGE = 32
_KEYS_PER_PAGE = 4 * _WORDS_PER_PAGE
# Caps the filter at 32 MB. Exceeding capacity adds false positives, but never false negatives.
_MAX_PAGES = 1 << 17


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter that splits rows into `possible` matches and `ruled_out` non-matches.

    The false positive rate is about 1%, so an exact check must follow. The key columns must have
    the same types as those used to build the filter.
    """

    key: Sequence[str]
    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys in `df`, which is scanned twice."""
        return cls._of_hashes(df.select(xxhash64(*key).alias(_HASH)), key)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from the duplicate keys in `df`, shuffling only key hashes."""
        counts = df.groupBy(xxhash64(*key).alias(_HASH)).count()
        with bounded_tasks(df):
            return cls._of_hashes(
                materialize(counts.filter("count > 1").select(_HASH)), key
            )

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: Sequence[str]) -> "KeyFilter":
        with bounded_tasks(hashes):
            page_count = min(1 + hashes.count() // _KEYS_PER_PAGE, _MAX_PAGES)
            word_ids = hashes.sparkSession.range(
                0, page_count * _WORDS_PER_PAGE, 1, 1 + page_count // 8192
            )
            words = (
                hashes.select(
                    _word_index(page_count).alias("word"), _bits().alias("bits")
                )
                .union(word_ids.select("id", lit(0)))
                .groupBy("word")
                .agg(bit_or("bits").alias("bits"))
            )
            bitmap = sort_array(collect_list(struct("word", "bits")))["bits"]
            pages = words.groupBy(_page(col("word")).alias("_page")).agg(
                bitmap.alias("_words")
            )
            return cls(key, materialize(pages), page_count)

    @property
    def is_full(self) -> bool:
        """Whether the filter has reached its size cap and may have a high false positive rate."""
        return self.page_count >= _MAX_PAGES

    def possible(self, df: DataFrame, early: bool = False) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives.

        If `early` is set, use a semi join, which Catalyst pushes below the derived columns of `df`.
        This helps when computing those columns costs more than hashing the key a few times.
        """
        if not early:
            return self._select(df, True)
        might_contain = _matches_page(self.page_count) & _has_bits(self.page_count)
        hashed = df.withColumn(_HASH, xxhash64(*self.key))
        return hashed.join(broadcast(self.pages), might_contain, "left_semi").drop(
            _HASH
        )

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._select(df, False)

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row's key may be in the filter."""
        return (
            df.withColumn(_HASH, xxhash64(*self.key))
            .join(broadcast(self.pages), _matches_page(self.page_count))
            .withColumn(flag_col, _has_bits(self.page_count))
            .drop(_HASH, "_page", "_words")
        )

    def _select(self, df: DataFrame, is_possible: bool) -> DataFrame:
        predicate = col(_IS_POSSIBLE) if is_possible else ~col(_IS_POSSIBLE)
        return self.marked(df, _IS_POSSIBLE).filter(predicate).drop(_IS_POSSIBLE)


def _matches_page(page_count: int) -> Column:
    return _page(_word_index(page_count)) == col("_page")


def _has_bits(page_count: int) -> Column:
    return (
        col("_words")[_word_index(page_count) % _WORDS_PER_PAGE].bitwiseAND(_bits())
        == _bits()
    )


def _word_index(page_count: int) -> Column:
    return shiftrightunsigned(_HASH, 18) % (page_count * _WORDS_PER_PAGE)


def _page(word: Column) -> Column:
    return floor(word / _WORDS_PER_PAGE)


def _bits() -> Column:
    """Build a key's three-bit mask from the low 18 hash bits, which `_word_index` doesn't use."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(({_HASH} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )

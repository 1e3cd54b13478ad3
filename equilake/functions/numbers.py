"""Numeric helpers that return null for undefined results instead of raising or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. Null, NaN and infinite values return false."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def divide_if_positive(value: Column, denominator: Column) -> Column:
    """Divide `value` by `denominator`, returning null unless the denominator is positive."""
    return when(denominator > 0, try_divide(value, denominator))


def relative_change(value: Column, previous: Column) -> Column:
    """Compute the change relative to `abs(previous)`, so a shrinking loss counts as growth."""
    return try_divide(value - previous, F.abs(previous))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation, returning null if either series is constant."""
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), std_product),
    )

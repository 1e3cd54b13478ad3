"""As-of (point-in-time) lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from equilake.operators.keyed import union_all


def with_max_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each of `values` over events with the row's key, on or before its date.

    Both DataFrames must contain `keys` and `date_col`, and `df` must be unique on those columns.
    Events are aggregated by day and unioned with `df`, which avoids a join and limits each window
    partition to two rows per calendar day.
    """
    daily = events.groupBy(*keys, date_col).agg(
        *[F.max(v).alias(name) for name, v in values.items()]
    )
    as_of_window = Window.partitionBy(*keys).orderBy(date_col)
    return (
        union_all(df.withColumn("_is_probe", lit(True)), daily)
        .withColumns({name: F.max(name).over(as_of_window) for name in values})
        .filter("_is_probe")
        .drop("_is_probe")
    )

"""Ranks, lag/lead values and exact medians within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from equilake.session import materialize


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    weight: str | None = None,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add `position` (the number of preceding rows in the group) and `group_size`.

    `order_by` must be unique within a group; if `keys` is empty, all rows form one group. Rows are
    weighted by `weight`, if given. If `neighbours` lists columns, the structs `previous` and `next`
    hold their lag and lead values, and are null at group boundaries.

    A plain window would sort each group in one task. Instead, rows are evenly range-partitioned
    and the window runs within each partition. Only a partition's first and last groups can span
    other partitions, so two summary rows per partition are enough to combine the results. The
    partitions are checkpointed because their range bounds are sampled.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": struct(*keys or [lit(0)]), "_slice": spark_partition_id()}
        )
    )
    local_keys = ["_slice", "_group"]
    row_weight = col(weight) if weight else lit(1)
    local_window = Window.partitionBy(*local_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_window = Window.partitionBy("_group").orderBy("_slice")

    aggs = [F.sum(row_weight).alias("_rows")]
    boundary_cols = {
        "position": F.sum("_rows").over(boundary_window) - col("_rows"),
        "group_size": F.sum("_rows").over(Window.partitionBy("_group")),
    }
    output_cols = {
        "position": zeroifnull("position")
        + F.sum(row_weight).over(running_window)
        - row_weight,
        "group_size": coalesce(
            "group_size", F.sum(row_weight).over(Window.partitionBy(*local_keys))
        ),
    }
    if neighbours:
        values = struct(*neighbours)
        sort_key = struct(*order_by)
        aggs += [
            min_by(values, sort_key).alias("_first"),
            max_by(values, sort_key).alias("_last"),
        ]
        boundary_cols["previous"] = lag("_last").over(boundary_window)
        boundary_cols["next"] = lead("_first").over(boundary_window)
        output_cols["previous"] = coalesce(lag(values).over(local_window), "previous")
        output_cols["next"] = coalesce(lead(values).over(local_window), "next")

    boundary_groups = explode(array(F.min("_group"), F.max("_group"))).alias("_group")
    boundaries = (
        partitioned.join(
            broadcast(partitioned.groupBy("_slice").agg(boundary_groups)),
            local_keys,
            "left_semi",
        )
        .groupBy(*local_keys)
        .agg(*aggs)
        .withColumns(boundary_cols)
        .select(*local_keys, *boundary_cols)
    )
    return (
        partitioned.join(broadcast(boundaries), local_keys, "left")
        .withColumns(output_cols)
        .drop(*local_keys)
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `frequency`, `position` and `group_size` per group and distinct non-null value."""
    frequencies = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )
    return with_position(frequencies, keys, [value_col], weight="frequency")


def middle_value(value_col: str) -> Column:
    """Build a median aggregate over `value_positions`, averaging the middle two for even counts."""
    start = col("position")
    end = col("position") + col("frequency")
    middle = when(col("group_size").between(2 * start, 2 * end), col(value_col))
    return F.min(middle) / 2 + F.max(middle) / 2


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median without collecting its values in a single task."""
    return (
        value_positions(df, keys, value_col)
        .groupBy(*keys)
        .agg(middle_value(value_col).alias(output_col))
    )

"""Skew-resistant joins and per-key aggregations."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from equilake.session import broadcast_threshold, materialize, shuffle_partitions

_MIN_ROWS_PER_SALT = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join that treats null keys as equal.

    Also use this to join a group's aggregate back to its rows. Adaptive query execution (AQE) only
    splits a hot key when both sides come directly from the join's own shuffle. A plain equi-join
    would prevent that by reusing the aggregate's shuffle; null-safe keys hash differently.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_one_task(scan: DataFrame) -> bool:
    """Return whether a scan's input files are small enough to skip skew handling.

    Always false when broadcasting is disabled, which is treated as a request for large-data plans.
    """
    spark = scan.sparkSession
    size_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        broadcast_threshold(spark) >= 0
        and int(str(size_bytes)) <= max_partition_bytes / 4
    )


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], weight: Column | None = None
) -> pa.Table:
    """Return the hash and salt count of each key larger than a quarter of an average partition.

    This threshold bounds the result size in proportion to the number of shuffle partitions. Rows
    are weighted by `weight`, if given.
    """
    hashes = explode(array(*[xxhash64(*keys) for keys in key_sets]))
    row_count = count("*") if weight is None else F.sum(weight)
    counts = df.withColumn("_hot", hashes).groupBy("_hot").agg(row_count.alias("_rows"))
    skew_threshold = F.sum("_rows") / (
        4 * shuffle_partitions(df.sparkSession) * len(key_sets)
    )
    rows_per_salt = counts.select(
        greatest(skew_threshold, lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = counts.select(
        "_hot", ceil(col("_rows") / rows_per_salt).alias("_salts")
    )
    return salt_counts.filter(col("_salts") > 1).toArrow()


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Column | None = None,
    hot: pa.Table | None = None,
) -> DataFrame:
    """Perform a `null_safe_join`, salting each hot key of `left` in proportion to its row count.

    AQE detects skew by compressed size, so it misses keys whose rows compress well. This join
    counts rows instead, unless a precomputed `find_hot_keys` result is passed as `hot`.

    `spread` determines the salt, so it must vary within a key and be deterministic across retries.
    It defaults to the row hash plus the source partition ID, which separates even exact duplicates.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not len(hot):
        return null_safe_join(left, right, keys, how)
    if spread is None:
        spread = F.hash(*left.columns).cast("long") + spark_partition_id()
    else:
        spread = xxhash64(spread)
    hot_keys = broadcast(left.sparkSession.createDataFrame(hot))
    num_salts = expr("nvl(_salts, 1)")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, xxhash64(*keys) == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_left = add_salt(left, pmod(spread, num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a materialized DataFrame with a flat schema."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (len(df.columns) + 1)
    return df.select(F.sum(row_bytes)).first()[0] or 0


def is_small(df: DataFrame) -> bool:
    """Return whether a flat, materialized DataFrame fits within the broadcast threshold."""
    return measure_size_bytes(df) <= broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_small(df)`, and a sort-merge join hint otherwise.

    Spark has only a rough size estimate for a checkpoint, and would shuffle the large side of a
    join before discovering that the other side is small.
    """
    return broadcast(df) if is_small(df) else df.hint("merge")


def look_up(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    left_rows: str | None = None,
) -> DataFrame:
    """Join the lookup table `right`, using a broadcast if it `is_small` and `skew_join` otherwise.

    `left_rows` optionally names a column of `right` with the row count of every key in `left`,
    which avoids scanning `left` for hot keys. That column is excluded from the result.
    """
    materialized = materialize(right)
    right = materialized.drop(left_rows) if left_rows else materialized
    if is_small(right):
        return null_safe_join(left, broadcast(right), keys, how)
    hot_keys = (
        find_hot_keys(materialized, keys, weight=col(left_rows)) if left_rows else None
    )
    return skew_join(left, right, keys, how, hot=hot_keys)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Perform an inner join, salting the hot keys of `left` and replicating `right` per salt.

    Intended for many-to-many joins. AQE detects skew by input size, so it misses keys with few
    input rows but a large join fan-out.
    """
    salt_counts = left.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast_if_small(materialize(salt_counts.filter(col("_salts") > 1)))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
        return salted.repartition(shuffle_partitions(df.sparkSession), key, "_salt")

    salted_left = add_salt(left, pmod(xxhash64(*left.columns), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return (
        salted_left.hint("merge").join(replicated_right, [key, "_salt"]).drop("_salt")
    )


def filter_to_batch_range(
    target: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter `target` to the batch's min/max range of `column` to enable data skipping."""
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return target.filter(col(column).between(lit(min_value), lit(max_value)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key when sorted by `order_by`, plus any extra `aggregates`.

    Unlike a ranking window, this partially aggregates each input partition before the shuffle.
    """
    return _select_row_per_key(max_by, df, keys, order_by, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`."""
    return _select_row_per_key(min_by, df, keys, order_by, ())


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_fn(values, struct(*order_by)).alias("_row"), *aggregates
    )
    return selected.select(*keys, "_row.*", *selected.columns[len(keys) + 1 :])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

"""Mapping from the rows of a partitioned table to its partition directories."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    nullif,
    pmod,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructType

from equilake.schemas import TableSpec, columns

# The directory name that Spark uses for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A `str.translate` table for the characters that Spark escapes in partition paths.
PARTITION_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^")
}

_BUCKET_PREFIX = "ticker_bucket_of_"
_EXACT_VALUE_COLUMN = "_exact_partition_value"
_SAFE_PARTITION_PATTERN = rf"\A(?!{HIVE_DEFAULT_PARTITION})[ -~]{{1,64}}\z"


@dataclass(frozen=True)
class Layout:
    """Partition layout: one directory per partition value, or per hash bucket if `buckets` is set.

    Some strings are unsafe as directory names because they are empty, too long, or contain
    characters the file system doesn't support. Except in the ticker column, such values are
    partitioned by their MD5 hash, and the original value is stored in the data files.
    """

    spec: TableSpec
    buckets: int | None = None

    @classmethod
    def of_folder(cls, spec: TableSpec, dir_name: str) -> "Layout":
        column = dir_name.partition("=")[0]
        is_bucketed = column.startswith(_BUCKET_PREFIX)
        return cls(
            spec, int(column.removeprefix(_BUCKET_PREFIX)) if is_bucketed else None
        )

    @property
    def column(self) -> str:
        """The physical partition column used in directory names."""
        return (
            f"{_BUCKET_PREFIX}{self.buckets}"
            if self.buckets
            else self.spec.partition_by
        )

    def folder_value(self, value: Column) -> Column:
        """Map a logical partition value to the physical value stored in `column`."""
        if self.buckets:
            return pmod(F.hash(value), lit(self.buckets))
        if _has_string_partition_column(self.spec):
            return when(value.rlike(_SAFE_PARTITION_PATTERN), value).otherwise(
                md5(value)
            )
        return value

    def folder_of(self, spark: SparkSession, value: object) -> str:
        """Return the directory name for a logical partition value."""
        typed_value = lit(value).cast(self.spec.schema[self.spec.partition_by].dataType)
        (physical_value,) = (
            spark.sql("VALUES (0)")
            .select(self.folder_value(typed_value).cast("string"))
            .first()
        )
        return self.folder_name(physical_value)

    def folder_name(self, value: str | None) -> str:
        """Return the directory name for a `folder_value` that has been cast to a string."""
        return f"{self.column}={value.translate(PARTITION_PATH_ESCAPES) if value else HIVE_DEFAULT_PARTITION}"

    def arrange(
        self, df: DataFrame, grouped: bool, in_place: bool = False
    ) -> DataFrame:
        """Rebalance and sort rows so each partition is written by one task, or several if skewed.

        Buckets use the same hash as the shuffle, so each bucket gets its own shuffle partition.
        With `in_place`, rows are assigned their partition value but not shuffled or sorted.
        """
        partition_col = self.spec.partition_by
        if self.spec.by_ticker:
            null_ticker_error = raise_error(f"A row of {self.spec.name} has no ticker.")
            df = df.withColumn(
                partition_col, coalesce(partition_col, null_ticker_error)
            )
        if not in_place and (self.buckets or not grouped):
            df = df.hint(
                "rebalance", *([self.buckets] if self.buckets else []), partition_col
            )
        physical_value = self.folder_value(col(partition_col))
        if _has_string_partition_column(self.spec):
            df = df.withColumn(
                _EXACT_VALUE_COLUMN, nullif(col(partition_col), physical_value)
            )
        df = df.withColumn(self.column, physical_value)
        return df if in_place else df.sortWithinPartitions(self.column, partition_col)


def file_schema(spec: TableSpec) -> StructType:
    """Return the schema used to read a table's data files."""
    return (
        columns(spec.schema, **{_EXACT_VALUE_COLUMN: "string"})
        if _has_string_partition_column(spec)
        else spec.schema
    )


def restore_partition_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Restore the partition values that were hashed because they are unsafe as directory names."""
    if not _has_string_partition_column(spec):
        return df
    return df.withColumn(
        spec.partition_by, coalesce(_EXACT_VALUE_COLUMN, spec.partition_by)
    )


def _has_string_partition_column(spec: TableSpec) -> bool:
    if spec.partition_by is None or spec.by_ticker:
        return False
    return isinstance(spec.schema[spec.partition_by].dataType, StringType)

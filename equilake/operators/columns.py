"""Operators that add columns or conform them to a schema."""

from collections.abc import Collection

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructField, StructType


def conform(
    frame: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema` by name. Missing `optional` columns default to null."""
    missing_cols = set(optional) - set(frame.columns)

    def build_cast_expr(field: StructField) -> str:
        value = "NULL" if field.name in missing_cols else f"`{field.name}`"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return frame.selectExpr(*map(build_cast_expr, schema))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognises as empty."""
    return conform(spark.range(0).select().limit(0), schema, optional=schema.names)


def as_frame(
    spark: SparkSession, df: DataFrame | pd.DataFrame, schema: StructType
) -> DataFrame:
    """Convert a pandas DataFrame to Spark, applying `schema` by name. Spark input is returned as is."""
    if not isinstance(df, pd.DataFrame):
        return df
    input_schema = StructType([field for field in schema if field.name in df.columns])
    table = pa.Table.from_pandas(df[input_schema.names], preserve_index=False)
    return spark.createDataFrame(table, input_schema)


def evaluate_once(frame: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in later filters.

    Catalyst pushes a filter through a projection by copying the expression into every predicate.
    A generator blocks this pushdown, so a one-row `inline` evaluates each expression only once.
    """
    passthrough_cols = [name for name in frame.columns if name not in expressions]
    computed = struct(*[value.alias(name) for name, value in expressions.items()])
    return frame.select(*passthrough_cols, inline(array(computed)))

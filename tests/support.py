"""Helpers for building small inputs and comparing results."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equilake.schemas import INPUT_SCHEMAS
from equilake.sources.files import Files

# Force large-input execution paths on small data: shuffle joins and groups that span partitions.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_df(spark, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from literal rows, using Arrow so reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write input table rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir`. Tables that are not provided are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: Path | str):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": "2"})
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    def get_exact_key(value):
        return "number" if isinstance(value, float) else repr(value)

    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [get_exact_key(value) for value in row], rounded_floats


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        both_nan = math.isnan(got) and math.isnan(expected)
        return both_nan or math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, connection, sql: str) -> None:
    """Assert that `df` matches the column names, types and rows of the DuckDB query result."""
    relation = connection.sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in relation.types]
    expected = [
        (n, _SPARK_TYPE_NAMES.get(t, t)) for n, t in zip(relation.columns, duckdb_types)
    ]
    assert df.dtypes == expected, f"got {df.dtypes}, expected {expected}"
    assert_rows(df, relation.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Override Spark session config values, restoring the originals on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sum_stage_metrics(spark, action: Callable[[], object], *metrics: str) -> list[int]:
    """Run `action` and sum each of the given metrics across the Spark stages it executed."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id := uuid.uuid4().hex)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # In long sessions Spark evicts skipped stages first. They did no I/O, so omitting them is safe.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [*map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)]
    return [sum(getattr(stage, metric)() for stage in stages) for metric in metrics]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at_move(number: int):
    """Inject a crash just before file move `number` (zero-based) and assert the block raises it."""
    original_move = Files.move
    counter = itertools.count()

    def move_or_crash(files, source, target):
        if next(counter) == number:
            raise SimulatedCrash
        original_move(files, source, target)

    with mock.patch.object(Files, "move", move_or_crash), pytest.raises(SimulatedCrash):
        yield


def list_data_files(data_dir: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under `data_dir`, recursively."""
    return {
        str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("*.parquet")
    }

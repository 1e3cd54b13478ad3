"""A Parquet table with a declared schema that supports append, overwrite and upsert."""

import posixpath
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, regexp_replace, substring_index
from pyspark.sql.types import StructType

from equilake.operators.columns import as_frame, conform, empty_frame
from equilake.operators.keyed import (
    broadcast_if_small,
    is_small,
    null_safe_join,
    look_up,
    union_all,
)
from equilake.operators.upsert import Upsert, cast_to_schema, upsert
from equilake.schemas import VERSION, VERSIONS, TableSpec, columns
from equilake.session import (
    bounded_tasks,
    default_settings,
    input_bytes,
    is_bulky,
    is_plain_scan,
    materialize,
    materialize_large,
)
from equilake.sources.files import Move, StagingArea, get_mounted_file_sizes
from equilake.sources.layout import (
    HIVE_DEFAULT_PARTITION,
    Layout,
    file_schema,
    restore_partition_values,
)
from equilake.sources.ticker_folders import (
    FILE_COLUMN,
    is_clustered_by_ticker,
    read_ticker_files,
    write_ticker_partitions,
)

# Updates rewrite whole files, so this limits the write amplification of a single changed row.
ROWS_PER_FILE = 250_000

# Up to this many buckets, a task can keep a writer open for each and still write well-sized files.
_MAX_OPEN_BUCKETS = 32
_TICKER_FILE_BYTES_PER_TASK = 1 << 20

# Flags the rows in an upsert that haven't been shuffled since they were read from the table.
_UNMOVED = "_unmoved"
_ALL_ROWS_MARKER = "_HOLDS_ALL_ROWS"
# On a mounted disk Hadoop would add a checksum file per data file, though Parquet has its own.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

Transform = Callable[[DataFrame], DataFrame]


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partition discovery at two tasks per core, not one per directory."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@dataclass(frozen=True)
class StagedCommit:
    """Data staged under `path`, and the file moves that will commit it to the table."""

    path: str
    moves: list[Move]


@dataclass(frozen=True)
class GroupDerivation:
    """Derived `columns`, such as a mean, that `derive` computes over all rows of a `group`.

    The group is defined by named expressions over the table's key columns.
    """

    columns: Sequence[str]
    group: Mapping[str, Column]
    derive: Transform


class Table:
    """A directory of plain Parquet files that any reader can open. Assumes a single writer.

    A table partitioned by ticker has one directory per ticker, or one per ticker hash bucket if
    `buckets` is given. An existing table keeps its current layout.

    `archived` supplies historical rows stored elsewhere. They are read in place, so appends never
    copy them; they are migrated into the table on its first rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        staging: StagingArea,
        buckets: int | None = None,
        archived: Callable[[], DataFrame] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spec = spec
        self.path = f"{staging.root}/{spec.name}"
        self._spark = spark
        self._staging = staging
        self._files = staging.files
        self._buckets = buckets if spec.by_ticker else None
        self._archived = archived
        self._rows_per_file = rows_per_file

    def exists(self) -> bool:
        self._staging.recover()
        return self._files.exists(self.path)

    def has_files(self) -> bool:
        return self.exists() and self._files.any_name(self.path) is not None

    def layout(self) -> Layout:
        partition_dir = self._files.any_name(self.path)
        return (
            Layout.of_folder(self.spec, partition_dir)
            if partition_dir
            else Layout(self.spec, self._buckets)
        )

    def read(self) -> DataFrame:
        """Read all rows (none if the table is missing). The next rewrite invalidates the result."""
        self._staging.recover()
        return self.with_archived(self.scan(self.path))

    def read_columns(self, column_names: Sequence[str]) -> DataFrame:
        """Read the given columns. Faster than `read` over many tickers, but prunes no files."""
        self._staging.recover()
        if self._leans_on_archive():
            return self.read().select(*column_names)
        return self.scan_columns(self.path, column_names)

    def read_partition(self, value: object) -> DataFrame:
        """Read the rows with the given partition value, listing only their directory."""
        self._staging.recover()
        partition_dir = self.layout().folder_of(self._spark, value)
        existing_dirs = (
            [partition_dir]
            if self._files.exists(f"{self.path}/{partition_dir}")
            else []
        )
        partition_col = col(self.spec.partition_by)
        df = self.with_archived(self.scan(self.path, existing_dirs))
        return df.where(
            partition_col.isNull() if value is None else partition_col == value
        )

    def read_tickers(self, tickers: DataFrame) -> DataFrame:
        """Read the rows for `tickers`, pruning partitions unless there are too many tickers."""
        tickers = materialize(tickers.select("ticker").distinct())
        df = self.read_folders_of(tickers)
        return null_safe_join(df, broadcast_if_small(tickers), ["ticker"], "left_semi")

    def read_folders_of(self, tickers: DataFrame) -> DataFrame:
        """Like `read_tickers`, but skip the semi join, so other tickers' rows may be included."""
        return self.with_archived(self._locate(tickers).drop(FILE_COLUMN))

    def scan(self, path: str, subpaths: Sequence[str] | None = None) -> DataFrame:
        """Read `path`, or only the given directories and files under it, with the table schema."""
        if subpaths == [] or not self._files.exists(path):
            return empty_frame(self._spark, self.spec.schema)
        df = conform(self._open(path, subpaths), self.spec.schema)
        if not self.spec.by_ticker or self.layout().buckets:
            return df
        # Spark assumes an open cost of megabytes per file, so it would start a task per few tickers.
        num_tasks = input_bytes(df) // _TICKER_FILE_BYTES_PER_TASK
        return df.coalesce(max(num_tasks, self._spark.sparkContext.defaultParallelism))

    def scan_columns(self, path: str, column_names: Sequence[str]) -> DataFrame:
        """Read the given columns from all files under `path`, as `read_columns` does."""
        return self._sweep(path, column_names)[0]

    def with_archived(self, df: DataFrame) -> DataFrame:
        """Union `df` with the archived rows if they haven't been migrated into the table yet."""
        if not self._leans_on_archive():
            return df
        return df.unionByName(conform(self._archived(), self.spec.schema, VERSIONS))

    def overwrite(self, df: DataFrame | pd.DataFrame, files: int | None = None) -> None:
        """Replace all rows with `df`, which may be derived from the table itself.

        `files` sets the number of output files for an unpartitioned table.
        """
        self._staging.recover()
        staging_path = self._staging.new_path(self.spec.name)
        self._write(
            as_frame(self._spark, df, self.spec.schema),
            f"{staging_path}/new",
            files=files,
        )
        self._files.write_text(f"{staging_path}/new/{_ALL_ROWS_MARKER}", "")
        removal_moves = (
            [(self.path, f"{staging_path}/replaced")] if self.exists() else []
        )
        self._staging.publish(removal_moves, [(f"{staging_path}/new", self.path)])

    def adopt_archive(self) -> None:
        """Copy the archived rows into the table, unless they have already been migrated."""
        self._staging.recover()
        if self._leans_on_archive():
            self.overwrite(self.read())

    def append(self, df: DataFrame | pd.DataFrame) -> None:
        """Append rows atomically. An empty input leaves the table unchanged."""
        self._staging.publish(self.stage_append(df).moves)

    def stage_append(
        self, df: DataFrame | pd.DataFrame, grouped: bool = False
    ) -> StagedCommit:
        """Stage an append without publishing it, so that several tables can commit together.

        Set `grouped` to avoid the shuffle when each ticker's rows are already in a single task.
        """
        self._staging.recover()
        return self._stage(as_frame(self._spark, df, self.spec.schema), [], grouped)

    def rewrite(self, tickers: DataFrame, transform: Transform) -> None:
        """Rewrite only the files that contain `tickers`, applying `transform` to their rows.

        `transform` must preserve any rows it receives for other tickers.
        """
        self._staging.publish(self.stage_rewrite(tickers, transform).moves)

    def stage_rewrite(self, tickers: DataFrame, transform: Transform) -> StagedCommit:
        """Stage a `rewrite` without publishing it, so that several tables can commit together."""
        self.adopt_archive()
        tickers = materialize(tickers.select("ticker").distinct())
        files = self._files_with(self._locate(tickers), tickers)
        return self._stage(transform(self.scan(self.path, files)), files)

    def upsert(
        self,
        updates: DataFrame,
        version: str = VERSION,
        renewal: GroupDerivation | None = None,
        new: DataFrame | None = None,
    ) -> None:
        """Upsert `updates` (one row per key) and recompute `renewal` columns for changed groups.

        A scan of the key columns finds the files with changed rows. Only those are read in full
        and rewritten; new keys go into new files. If the ticker is not part of the key, an update
        can move a row to another ticker.

        `new` holds insert-only rows whose keys are known to be in neither the table nor `updates`.
        They are added in the same commit, without key matching.
        """
        key_cols = self.spec.key
        updates = materialize(cast_to_schema(updates, self.spec.schema))
        inserts = [] if new is None else [cast_to_schema(new, self.spec.schema)]
        if all(df.isEmpty() for df in (updates, *inserts)):
            return
        if not self.exists() or self._leans_on_archive():
            derived_cols = () if renewal is None else renewal.columns
            merged = upsert(
                self.read().drop(*derived_cols),
                updates.drop(*derived_cols),
                key_cols,
                version,
            )
            df = union_all(merged, *inserts)
            if renewal is not None:
                df = renewal.derive(materialize_large(df.drop(*derived_cols)))
            self.overwrite(df)
            return

        incoming = updates if renewal is None else union_all(updates, *inserts)
        partition_dirs = (
            self._folders_of(incoming if "ticker" in key_cols else None)
            if self.has_files()
            else []
        )
        version_cols = [version] if version in updates.columns else []
        existing_keys, size_bytes = self._sweep(
            self.path, [*key_cols, *version_cols, FILE_COLUMN], partition_dirs
        )
        with bounded_tasks(existing_keys, size_bytes):
            plan = Upsert.plan(
                existing_keys, updates, key_cols, version, places=[FILE_COLUMN]
            )
        if renewal is None:
            files = self._names_of(plan.changed)
            df = union_all(self._changed(plan, files, _UNMOVED), *inserts)
        else:
            changed_keys = union_all(plan.changed, plan.inserted, *inserts).select(
                *key_cols
            )
            groups = materialize(
                changed_keys.withColumns(renewal.group)
                .select(*renewal.group)
                .distinct()
            )
            files = self._files_with(existing_keys.withColumns(renewal.group), groups)
            df = _recompute_derived_columns(
                union_all(self._changed(plan, files), *inserts), groups, renewal
            )
        self._staging.publish(self._stage(df, files).moves)

    def merge_small_files(self) -> None:
        """Compact each partition's less-than-half-full files, which incremental writes produce."""
        row_counts = self._locate(None).groupBy(FILE_COLUMN).count()
        small_files = row_counts.where(col("count") < self._rows_per_file / 2)
        dir_window = Window.partitionBy(regexp_replace(FILE_COLUMN, "[^/]*$", ""))
        files = self._names_of(
            small_files.withColumn("n", count("*").over(dir_window)).where("n > 1")
        )
        if files:
            self._staging.publish(self._stage(self.scan(self.path, files), files).moves)

    def _changed(
        self, plan: Upsert, files: list[str], unshuffled_col: str | None = None
    ) -> DataFrame:
        """Apply an upsert plan to the rows of `files` and return them with the inserted rows."""
        df, size_bytes = self._sweep(self.path, self.spec.schema.names, files)
        # A large upsert reads its input twice, and opening one file per ticker is expensive.
        if not plan.is_small and self.layout().column == "ticker":
            df = materialize_large(df, size_bytes)
        return plan.apply(df, unshuffled_col)

    def _leans_on_archive(self) -> bool:
        return self._archived is not None and not self._files.exists(
            f"{self.path}/{_ALL_ROWS_MARKER}"
        )

    def _open(self, path: str, subpaths: Sequence[str] | None = None) -> DataFrame:
        paths = (
            [path]
            if subpaths is None
            else [f"{path}/{subpath}" for subpath in subpaths]
        )
        reader = self._spark.read.schema(file_schema(self.spec))
        with default_settings(self._spark, listing_settings(self._spark)):
            df = reader.load(paths, "parquet", basePath=path)
        df = df.withColumn(FILE_COLUMN, col("_metadata.file_path"))
        if self.spec.by_ticker and self._files.exists(
            f"{path}/ticker={HIVE_DEFAULT_PARTITION}"
        ):
            df = df.fillna({"ticker": ""})
        return restore_partition_values(df, self.spec)

    def _sweep(
        self,
        path: str,
        column_names: Sequence[str],
        subpaths: Sequence[str] | None = None,
    ) -> tuple[DataFrame, int]:
        """Scan the given columns, which may include `FILE_COLUMN`; also return the input bytes."""
        full_schema = columns(self.spec.schema, **{FILE_COLUMN: "string"})
        schema = StructType([full_schema[name] for name in column_names])
        if subpaths == [] or not self._files.exists(path):
            return empty_frame(self._spark, schema), 0
        if mounted_path := self._mounted_ticker_folders(path):
            file_sizes = get_mounted_file_sizes(mounted_path, subpaths)
            return read_ticker_files(
                self._spark, mounted_path, file_sizes, schema
            ), sum(file_sizes.values())
        df = (
            self._open(path, subpaths)
            if FILE_COLUMN in column_names
            else self.scan(path, subpaths)
        )
        return df.select(*column_names), input_bytes(df)

    def _mounted_ticker_folders(self, path: str) -> str | None:
        """Return the `mounted_path` if the table is partitioned directly by a string ticker."""
        has_ticker_partitions = self.layout().column == "ticker"
        if (
            has_ticker_partitions
            and self.spec.schema["ticker"].dataType.simpleString() == "string"
        ):
            return self._files.mounted_path(path)
        return None

    def _locate(self, tickers: DataFrame | None) -> DataFrame:
        """Read the non-archived rows with their file paths, pruning partitions by `tickers`."""
        partition_dirs = self._folders_of(tickers) if self.has_files() else []
        if partition_dirs == []:
            return self.scan(self.path, []).withColumn(FILE_COLUMN, lit(""))
        return self._open(self.path, partition_dirs).select(
            *self.spec.schema.names, FILE_COLUMN
        )

    def _folders_of(self, tickers: DataFrame | None) -> list[str] | None:
        """Return existing partition directories for `tickers`, or None if too many to collect."""
        if tickers is None or not self.spec.by_ticker:
            return None
        layout = self.layout()
        partition_values = tickers.select(
            layout.folder_value(col("ticker")).cast("string").alias("value")
        )
        if not is_small(partition_values := partition_values.distinct()):
            return None
        candidate_dirs = {
            layout.folder_name(value) for (value,) in partition_values.collect()
        }
        return sorted(candidate_dirs.intersection(self._files.names(self.path)))

    def _files_with(self, df: DataFrame, keys: DataFrame) -> list[str]:
        """Return the files with a row that matches `keys`, joining on all columns of `keys`."""
        file_keys = df.select(*keys.columns, FILE_COLUMN).distinct()
        return self._names_of(
            null_safe_join(file_keys, broadcast_if_small(keys), keys.columns, "semi")
        )

    def _names_of(self, df: DataFrame) -> list[str]:
        """Collect the table-relative paths of the rows' files, which are about to be renamed."""
        relative_path = substring_index(
            FILE_COLUMN, "/", -2 if self.spec.partition_by else -1
        )
        return sorted(
            unquote(path) for (path,) in df.select(relative_path).distinct().collect()
        )

    def _stage(
        self, df: DataFrame, replaced_files: list[str], grouped: bool = False
    ) -> StagedCommit:
        staging_path = self._staging.new_path(self.spec.name)
        self._write(df, staging_path, grouped)
        new_files = self._files.names(
            staging_path, depth=2 if self.spec.partition_by else 1
        )
        if not self.spec.partition_by and self.scan(staging_path).isEmpty():
            new_files = []
        if new_files and not self.exists():
            return StagedCommit(staging_path, [(staging_path, self.path)])
        moves = [
            (f"{self.path}/{old_path}", f"{staging_path}/_replaced/{index}")
            for index, old_path in enumerate(
                self._with_emptied_folders(replaced_files, new_files)
            )
        ]
        moves += [
            (f"{staging_path}/{new_file}", f"{self.path}/{new_file}")
            for new_file in new_files
        ]
        return StagedCommit(staging_path, moves)

    def _with_emptied_folders(
        self, replaced_files: list[str], new_files: list[str]
    ) -> list[str]:
        """Return the paths to remove: `replaced_files`, or their directory if it would be empty."""
        removed_counts = Counter(map(posixpath.dirname, replaced_files))
        candidate_dirs = (
            removed_counts.keys() - map(posixpath.dirname, new_files) - {""}
        )
        emptied_dirs = {
            d
            for d in candidate_dirs
            if len(self._files.names(f"{self.path}/{d}")) == removed_counts[d]
        }
        return [
            *sorted(emptied_dirs),
            *(f for f in replaced_files if posixpath.dirname(f) not in emptied_dirs),
        ]

    def _write(
        self, df: DataFrame, path: str, grouped: bool = False, files: int | None = None
    ) -> None:
        input_df = df
        df = conform(df, self.spec.schema, VERSIONS)
        options = {
            "maxRecordsPerFile": 0 if files else self._rows_per_file,
            **_NO_CHECKSUM_FILES,
        }
        if not self.spec.partition_by:
            with bounded_tasks(df):
                (df.repartition(files) if files else df).write.options(
                    **options
                ).parquet(path)
            return
        layout = self.layout()
        mounted_path = self._mounted_ticker_folders(path)
        in_place = 0 < (layout.buckets or 0) <= _MAX_OPEN_BUCKETS and is_bulky(df)
        if mounted_path and not grouped:
            df = self._in_ticker_runs(input_df, layout)
        else:
            df = layout.arrange(df, grouped, in_place)
        if in_place:
            settings = {
                "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_BUCKETS + 1)
            }
        else:
            # Opening files costs more than writing them, so even small writes should use all cores.
            settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
        with bounded_tasks(df), default_settings(df.sparkSession, settings):
            if mounted_path:
                write_ticker_partitions(df, mounted_path, self._rows_per_file)
            else:
                df.write.partitionBy(layout.column).options(**options).parquet(path)

    def _in_ticker_runs(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Cluster rows by ticker for `write_ticker_partitions`, shuffling only unclustered rows."""
        apply_schema = partial(conform, schema=self.spec.schema, optional=VERSIONS)
        arrange = partial(layout.arrange, grouped=False)
        if _UNMOVED in df.columns:
            clustered = df.where(_UNMOVED)
            unclustered = df.where(col(_UNMOVED).isNull())
            return arrange(apply_schema(clustered), in_place=True).union(
                arrange(apply_schema(unclustered))
            )
        df = apply_schema(df)
        return arrange(df, in_place=is_plain_scan(df) and is_clustered_by_ticker(df))


def _recompute_derived_columns(
    df: DataFrame, groups: DataFrame, renewal: GroupDerivation
) -> DataFrame:
    """Recompute derived columns for `groups`. Only those groups need to be complete in `df`."""
    group_flags = groups.withColumn("_is_due", lit(True))
    flagged = materialize_large(
        look_up(df.withColumns(renewal.group), group_flags, groups.columns)
    )
    stale = flagged.where("_is_due")
    unchanged = flagged.where("_is_due IS NULL")
    return renewal.derive(stale.select(*df.columns)).unionByName(
        unchanged.select(*df.columns)
    )

"""Spark session setup and shared storage for checkpoints and scratch tables."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even at the cost of a shuffle. Thresholds are low because
    # duplicate rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress about 50x, so even small files should be split and not broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.openCostInBytes": "256k",
    # A payload can be several megabytes, so the default 4096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Spark sizes tasks by compressed bytes, and a few megabytes of these tables hold a million rows.
_TASK_BYTES = {
    _SPLIT_BYTES: 4 << 20,
    "spark.sql.files.openCostInBytes": 16 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INPUT_BYTES_PER_PARTITION = 1 << 20
# Above this partition count, increase task size instead, as scheduling overhead would dominate.
_MAX_PARTITIONS = 20_000
_ROW_BY_ROW = ("LogicalRelation", "Range", "Project", "Filter", "Union")

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
# Maps (session UUID, setting name) to (reference count, original value).
_settings_in_use: dict[tuple[str, str], tuple[int, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs, which also run on any caller-provided session.

    Configure the master, memory and storage credentials through `settings` or spark-submit.
    """
    merged = {**_RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("equilake").config(map=merged).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="equilake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/equilake-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution can't resize.

    Uses the session's setting. If unset, a local session gets one partition per core, not 200.
    """
    setting = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if sc.master.startswith("local") and spark.conf.get(setting, None) is None:
        return sc.defaultParallelism
    return int(spark.conf.get(setting))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, unless already materialized, to survive executor loss."""
    if df not in _materialized:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_large(df: DataFrame, size: int = 0) -> DataFrame:
    """Materialize a potentially table-sized DataFrame using `bounded_tasks`.

    Large DataFrames are written as Parquet, which is much smaller than a checkpoint and supports
    column pruning.
    """
    with bounded_tasks(df, size):
        if not is_bulky(df, size):
            return materialize(df)
        path = new_scratch_path(df.sparkSession)
        df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_split(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` in one pass and split it by `flag_col` into (true rows, false rows).

    Large DataFrames are partitioned by the flag, so each side is read without scanning the other.
    """
    if not is_bulky(df):
        rows = materialize_large(df)
        return rows.filter(col(flag_col)).drop(flag_col), rows.filter(
            ~col(flag_col)
        ).drop(flag_col)
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    # Concurrent writers let a task keep both output files open instead of sorting by the flag.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    with bounded_tasks(df), default_settings(spark, writer_settings):
        df.write.parquet(path, partitionBy=flag_col)
    reader = spark.read.schema(df.drop(flag_col).schema)
    written_partitions = {
        file.split("/")[-2] for file in reader.parquet(path).inputFiles()
    }

    def read_partition(partition_dir: str) -> DataFrame:
        if partition_dir not in written_partitions:
            return df.drop(flag_col).limit(0)
        return reader.parquet(f"{path}/{partition_dir}")

    return read_partition(f"{flag_col}=true"), read_partition(f"{flag_col}=false")


def is_bulky(df: DataFrame, size: int = 0) -> bool:
    """Return whether `df` reads a table larger than one input split under `bounded_tasks`."""
    return max(input_bytes(df), size) > _task_bytes(df.sparkSession, _SPLIT_BYTES)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` uses only scans and row-wise operators, so a reread needs no shuffle."""

    def is_row_wise(node) -> bool:
        children = map(node.children().apply, range(node.children().size()))
        return node.nodeName() in _ROW_BY_ROW and all(map(is_row_wise, children))

    return is_row_wise(df._jdf.queryExecution().optimizedPlan())


def bounded_tasks(df: DataFrame, size: int = 0) -> AbstractContextManager:
    """Temporarily cap task size so that larger inputs to `df` produce more tasks.

    This keeps sorts and hash tables in memory. Smaller task sizes set on the session are preserved.
    `size` substitutes for `input_bytes` when the input is not a Spark file scan.
    """
    spark = df.sparkSession
    num_partitions = max(input_bytes(df), size) // _INPUT_BYTES_PER_PARTITION
    scale = 1 + num_partitions // _MAX_PARTITIONS
    settings = {name: str(_task_bytes(spark, name, scale)) for name in _TASK_BYTES}
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = spark.conf.get(setting, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if num_partitions // scale > int(configured_partitions):
        settings[setting] = str(num_partitions // scale)
    return _apply_settings(spark, settings, force=True)


def _task_bytes(spark: SparkSession, setting: str, scale: int = 1) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return min(
        java_utils.byteStringAsBytes(spark.conf.get(setting)),
        _TASK_BYTES[setting] * scale,
    )


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of the largest file-based table that `df` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    relations = [
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    ]
    tables = [
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return max((table.location().sizeInBytes() for table in tables), default=0)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply any `settings` that are not already set on the session."""
    return _apply_settings(spark, settings, force=False)


def forced_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply `settings` required for correctness, overriding the session's values."""
    return _apply_settings(spark, settings, force=True)


@contextmanager
def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str], force: bool
) -> Iterator[None]:
    """Apply `settings` for the duration of the context.

    Threads may share a session, so settings are reference-counted and restored on the last exit.
    """
    keys = {name: (spark._jsparkSession.sessionUUID(), name) for name in settings}
    with _settings_lock:
        for name, key in keys.items():
            ref_count, original_value = _settings_in_use.get(key) or (
                0,
                spark.conf.get(name, None),
            )
            _settings_in_use[key] = ref_count + 1, original_value
            if force or original_value is None:
                spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _settings_lock:
            for name, key in keys.items():
                ref_count, original_value = _settings_in_use.pop(key)
                if ref_count > 1:
                    _settings_in_use[key] = ref_count - 1, original_value
                elif original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)

"""Access to the input tables: landed responses, update feeds and exports of stored tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from equilake.operators.columns import conform, empty_frame
from equilake.schemas import INPUT_SCHEMAS, WAREHOUSE_TABLES, TableSpec
from equilake.sources.files import Files
from equilake.sources.warehouse import Warehouse

_BYTES_PER_BATCH = 64 * 2**30


class DataFolder:
    """A read-only directory with a `<name>.parquet` file or subdirectory for each input table.

    Stored facts, filings, prices and constituents are read from `warehouse` if given, or from the
    directory's own warehouse tables if it is a warehouse. Jobs accept a path or a `DataFolder`.
    """

    def __init__(
        self, spark: SparkSession, path: "DataDir", warehouse: Warehouse | None = None
    ) -> None:
        if isinstance(path, DataFolder):
            path, warehouse = path.path, warehouse or path.warehouse
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = Files(spark, self.path)
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"There is no data folder {self.path}.")
        default_warehouse = Warehouse(spark, self.path, read_only=True)
        self.warehouse = warehouse or (
            default_warehouse if default_warehouse.exists() else None
        )

    def has(self, name: str) -> bool:
        return self._is_stored(name) or self._files.exists(self._path_of(name))

    def size_of(self, name: str) -> int:
        """Return a table's on-disk size in bytes."""
        path = (
            self.warehouse.table(name).path
            if self._is_stored(name)
            else self._path_of(name)
        )
        return Files(self.spark, path).size(path)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. A warehouse table not yet loaded is empty."""
        self._require(name)
        if self._is_stored(name):
            return conform(self.warehouse.read(name), INPUT_SCHEMAS[name])
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path_of(name))

    def read_if_any(self, name: str) -> DataFrame:
        """Like `read`, but treat a missing table as empty so jobs can run before the first load."""
        return (
            self.read(name)
            if self.has(name)
            else empty_frame(self.spark, INPUT_SCHEMAS[name])
        )

    def as_warehouse(self, *required_specs: TableSpec) -> Warehouse:
        """Expose the stored tables and their derived columns for querying, without copying data."""
        for spec in required_specs:
            self._require(spec.name)
        return self.warehouse or Warehouse(
            self.spark, self.path, archive=self, read_only=True
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files oldest first, splitting any backlog into bounded micro-batches."""
        # By default Spark would skip a file that lands with a timestamp over a week old.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        path = self._path_of(name)
        if self._files.is_file(path):
            # The file source accepts a directory or a glob, but not the path of a single file.
            escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
            path = f"{escaped_dir}/{{{name}.parquet}}"
        return reader.parquet(path)

    @property
    def facts(self) -> DataFrame:
        return self.read("company_facts")

    @property
    def filings(self) -> DataFrame:
        return self.read("company_filings")

    @property
    def prices(self) -> DataFrame:
        return self.read("stock_prices")

    @property
    def constituents(self) -> DataFrame:
        return self.read("constituents")

    def _is_stored(self, name: str) -> bool:
        return self.warehouse is not None and name in WAREHOUSE_TABLES

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.path}.")

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"


DataDir = str | DataFolder

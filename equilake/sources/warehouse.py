"""The warehouse: a root directory with one subdirectory per table."""

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from equilake.schemas import FACTS, WAREHOUSE_TABLES, TableSpec
from equilake.session import new_scratch_path
from equilake.sources.derived import DERIVATIONS
from equilake.sources.files import StagingArea
from equilake.sources.table import ROWS_PER_FILE, StagedCommit, Table

if TYPE_CHECKING:
    from equilake.sources.data_folder import DataFolder

_BYTES_PER_BUCKET = 256 << 20


class Warehouse:
    """A collection of tables stored under `root`.

    `archive` holds the facts, filings, prices and constituents from earlier loads. Its rows are
    treated as existing table data, and it is never modified. If `buckets` is set, new tables are
    hashed by ticker into that many buckets instead of having one partition per ticker, which suits
    high ticker cardinality and frequent upserts.

    Only one application may write to a warehouse at a time; others must open it `read_only`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        archive: "DataFolder | None" = None,
        buckets: int | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._archive = archive
        self._buckets = buckets
        self._rows_per_file = rows_per_file
        self._staging = StagingArea(spark, self.root, read_only)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, archive: "DataFolder | None" = None
    ) -> "Warehouse":
        """Open an existing warehouse read-only, raising `FileNotFoundError` if there is none."""
        warehouse = cls(spark, root, archive=archive, read_only=True)
        if not warehouse.exists():
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        return warehouse

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        archive: "DataFolder | None" = None,
        *,
        bucketed: bool = False,
    ) -> "Warehouse":
        """Create a warehouse in shared scratch space, optionally bucketed to fit the archive."""
        buckets = None
        if bucketed:
            facts_bytes = archive.size_of(FACTS.name) if archive else 0
            buckets = max(
                spark.sparkContext.defaultParallelism, facts_bytes // _BYTES_PER_BUCKET
            )
        return cls(spark, new_scratch_path(spark), archive=archive, buckets=buckets)

    def exists(self) -> bool:
        """Return whether any of the five standard tables has been written."""
        return any(
            self._staging.files.exists(f"{self.root}/{name}")
            for name in WAREHOUSE_TABLES
        )

    def table(self, table: TableSpec | str) -> Table:
        """Open a table by its spec, or one of the five standard tables by its name."""
        spec = WAREHOUSE_TABLES[table] if isinstance(table, str) else table
        archive = self._archive
        derive = DERIVATIONS.get(spec.name)
        read_archive = (
            (lambda: derive(archive.read_if_any(spec.name)))
            if archive and derive
            else None
        )
        return Table(
            self.spark,
            spec,
            self._staging,
            self._buckets,
            read_archive,
            self._rows_per_file,
        )

    def read(self, table: TableSpec | str) -> DataFrame:
        return self.table(table).read()

    def publish(self, *commits: StagedCommit) -> None:
        """Publish staged commits together, so that after a crash either all or none apply."""
        self._staging.publish([move for commit in commits for move in commit.moves])

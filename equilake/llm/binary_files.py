"""Read binary files and write them from tasks, for formats that Spark has no writer for."""

import uuid
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from equilake.llm.corpus import limit_arrow_batches
from equilake.sources.files import Files


@dataclass(frozen=True)
class OutputFolder:
    """A shared output folder at any URI that PyArrow can write to, such as file, hdfs, s3 or gs."""

    address: str
    suffix: str

    @classmethod
    def create(cls, spark: SparkSession, folder: str, suffix: str) -> "OutputFolder":
        """Create the folder. An existing folder must be empty, so nothing is overwritten."""
        files = Files(spark, folder)
        if files.names(folder):
            raise FileExistsError(f"The folder {folder} already holds files.")
        files.make_folder(folder)
        return cls(files.address(folder).replace("s3a:", "s3:", 1), suffix)

    def write(self, file_index: int, content: bytes) -> str:
        """Write part file `file_index` for the current task and return its name.

        The file is committed by rename, so it is never seen partially written. Its name depends on
        the partition and not on the attempt, so retries are idempotent if the input is sorted.
        """
        fs, folder = FileSystem.from_uri(self.address)
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{self.suffix}"
        )
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder}/{file_name}")
        return file_name


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per file matching the glob `pattern`, with its `file` name and `content`."""
    limit_arrow_batches(spark)
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return files_df.select(substring_index("path", "/", -1).alias("file"), "content")

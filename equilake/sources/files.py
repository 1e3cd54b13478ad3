"""File access through the Hadoop FileSystem API, with the same paths and credentials as Spark."""

import json
import os
import posixpath
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import SparkSession

Move = tuple[str, str]

_MAX_CONCURRENT_MOVES = 8


def _is_visible(name: str) -> bool:
    return bool(name) and not name.startswith(("_", "."))


def _list_mounted_names(directory: str, depth: int) -> Iterator[str]:
    with os.scandir(directory) as entries:
        for entry in entries:
            if _is_visible(entry.name) and depth == 1:
                yield entry.name
            elif _is_visible(entry.name) and entry.is_dir():
                yield from (
                    f"{entry.name}/{n}"
                    for n in _list_mounted_names(entry.path, depth - 1)
                )


def get_mounted_file_sizes(
    directory: str, entries: Sequence[str] | None = None
) -> dict[str, int]:
    """Return the size in bytes of each non-empty file in the subdirectories of `directory`.

    If `entries` is given, only those subdirectories and files are included.
    """
    sizes = {}
    for entry in _list_mounted_names(directory, 1) if entries is None else entries:
        if "/" in entry:
            sizes[entry] = os.path.getsize(f"{directory}/{entry}")
            continue
        with suppress(NotADirectoryError), os.scandir(f"{directory}/{entry}") as files:
            sizes |= {
                f"{entry}/{f.name}": f.stat().st_size
                for f in files
                if _is_visible(f.name)
            }
    return {name: size for name, size in sizes.items() if size}


class Files:
    """A wrapper around the file system that contains `location`. It has no delete operation.

    A table update lists and moves one file per ticker, so these operations bypass the JVM on
    mounted disks.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._scala = spark._jvm.scala.Predef
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        self._is_mounted = self._system.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path if `path` is absolute and on a mounted disk, otherwise None."""
        local_path = re.sub(r"\Afile:(//)?", "", path)
        return local_path if self._is_mounted and local_path.startswith("/") else None

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it is missing."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def address(self, path: str) -> str:
        """Return `path` as a fully qualified URI that resolves the same way on every machine."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str, depth: int = 1) -> list[str]:
        """List relative paths visible to Spark `depth` levels below `directory`, if it exists."""
        if not self.exists(directory):
            return []
        if (root := self.mounted_path(directory)) and os.path.isdir(root):
            return list(_list_mounted_names(root, depth))
        paths = self._path(directory)
        for _ in range(depth):
            paths = self._hadoop.FileUtil.stat2Paths(self._system.listStatus(paths))
        # Concatenate in the JVM, as fetching thousands of entries one by one takes seconds.
        listing = self._scala.genericWrapArray(paths).mkString("\0")
        entries = (path.split("/")[-depth:] for path in listing.split("\0"))
        return ["/".join(entry) for entry in entries if all(map(_is_visible, entry))]

    def any_name(self, directory: str) -> str | None:
        """Return the name of one visible entry, or None, without listing the whole directory."""
        if (root := self.mounted_path(directory)) and os.path.isdir(root):
            return next(_list_mounted_names(root, 1), None)
        entries = self.exists(directory) and self._system.listStatusIterator(
            self._path(directory)
        )
        while entries and entries.hasNext():
            if _is_visible(name := entries.next().getPath().getName()):
                return name
        return None

    def make_folder(self, path: str) -> None:
        if local_path := self.mounted_path(path):
            return os.makedirs(local_path, exist_ok=True)
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        local_src = self.mounted_path(source)
        local_dst = self.mounted_path(target)
        # Fall back to Hadoop if the source has a checksum file or a plain rename fails.
        if (
            local_src
            and local_dst
            and not os.path.exists("{}/.{}.crc".format(*posixpath.split(local_src)))
        ):
            with suppress(OSError):
                return os.rename(local_src, local_dst)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class StagingArea:
    """A warehouse's `_changes` directory, where output is staged until it is complete.

    Spark's overwrite deletes old files before the new ones are in place, and its append commits
    file by file, so an interruption can lose or duplicate rows. Instead, Spark writes to a new
    directory and the output is renamed into place. The renames are recorded in a write-ahead log
    so that the next run can complete them.
    """

    # Serializes publishing across jobs in one application, such as streams into different tables.
    _turn = threading.RLock()

    def __init__(self, spark: SparkSession, root: str, read_only: bool = False) -> None:
        self.files = Files(spark, root)
        self.root = root
        self._read_only = read_only
        self._pending = f"{root}/_changes/pending.json"

    def new_path(self, label: str) -> str:
        if self._read_only:
            raise PermissionError(
                f"The warehouse {self.root} was opened for reading only."
            )
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/_changes/{timestamp}-{uuid.uuid4().hex[:12]}-{label}"

    def publish(self, *steps: Sequence[Move]) -> None:
        """Apply all moves or none, completing them after a restart if interrupted.

        Steps run in order; moves within a step may run in any order.
        """
        moves = [move for step in steps for move in step]
        if not moves:
            return
        source_dirs, target_dirs = (
            {posixpath.dirname(path) for path in paths} for paths in zip(*moves)
        )
        with self._turn, ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            self.recover()
            # Threads hide a remote store's latency, but only slow down renames on a mounted disk.
            map_fn = map if self.files.mounted_path(self.root) else pool.map
            list(map_fn(self.files.make_folder, target_dirs - source_dirs))
            temp_log_path = self.new_path("draft.json")
            relative_moves = [
                [path.removeprefix(self.root) for path in move] for move in moves
            ]
            self.files.write_text(temp_log_path, json.dumps(relative_moves))
            self.files.move(temp_log_path, self._pending)
            for step in steps:
                list(map_fn(lambda move: self.files.move(*move), step))
            self.files.move(self._pending, self.new_path("published.json"))

    def recover(self) -> None:
        """Complete any moves left pending by an interrupted run."""
        with self._turn:
            if not self.files.exists(self._pending):
                return
            if self._read_only:
                raise RuntimeError(
                    f"A change to {self.root} is half published; try again later."
                )
            for source, target in json.loads(self.files.read_text(self._pending)):
                if not self.files.exists(self.root + target):
                    self.files.move(self.root + source, self.root + target)
            self.files.move(self._pending, self.new_path("published.json"))

"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Bulk file operations are I/O-bound, not CPU-bound.
_THREADS = 32


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that it matches only itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystemClient:
    """Client for the file system that contains ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which the catalog and readers resolve identically."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted absolute paths under ``folder`` that match a Hadoop glob."""
        matches = self._system.globStatus(self._path(f"{literal(folder)}/{pattern}"))
        if not matches:
            return []
        # Fetch all paths as one string to avoid several Py4J calls per path.
        return sorted(
            self._sequence(self._paths_of(matches)).mkString("\0").split("\0")
        )

    def counts_and_sizes(self, folders: Sequence[str]) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes for each folder."""

        def get_count_and_size(folder: str) -> tuple[int, int]:
            summary = self._system.getContentSummary(self._path(folder))
            return summary.getFileCount(), summary.getLength()

        with ThreadPoolExecutor(_THREADS) as pool:
            return dict(zip(folders, pool.map(get_count_and_size, folders)))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source``. An existing ``target`` is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        self._rename(self._path(source), self._path(target))

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move files concurrently, each to a distinct target. This operation is idempotent.

        Where rename is implemented as copy and delete, an interruption can leave a complete or
        partial copy at the target. That copy is renamed to a hidden file and the move is retried.
        """

        def move_file(source: str, target: str) -> None:
            source_path = self._path(source)
            target_path = self._path(target)
            if self._system.exists(target_path):
                if not self._system.exists(source_path):
                    return
                self._rename(
                    target_path,
                    self._path(target_path.getParent(), f"_stopped-{uuid.uuid4().hex}"),
                )
            self._rename(source_path, target_path)

        with ThreadPoolExecutor(_THREADS) as pool:
            list(
                pool.map(
                    self.make_folder,
                    {path.rpartition("/")[0] for path in targets.values()},
                )
            )
            list(pool.map(move_file, targets, targets.values()))

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller named and wrote."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def _rename(self, source, target) -> None:
        if not self._system.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

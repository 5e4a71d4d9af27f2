"""Folder utilities for Hadoop-compatible file systems and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Safe as a delimiter: Hadoop collapses repeated slashes, so no path can contain it.
_SEPARATOR = "|//|"


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI, for libraries that do not read Spark's configuration."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> Self:
        self._files.mkdirs(self._path)
        return self

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths_of(self._files.listStatus(self._path))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        return self._paths_of(self._files.globStatus((self / pattern)._path))

    def file_count(self) -> int:
        return (
            self._files.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def note(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder unless the file already exists."""
        if name in self.names():
            return
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _paths_of(self, statuses) -> list[str]:
        """Extract paths from file statuses, joining them in the JVM because a Py4J call per path is ~100x slower."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString(_SEPARATOR)
        )
        return joined.split(_SEPARATOR) if joined else []


class ManagedFolder(Folder):
    """A uniquely named folder owned by the current run. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_entry(self, name: str) -> None:
        if name in self.names():
            self._files.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self.create()._path)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = ManagedFolder(Folder(spark, root), "tallyhouse")
    folder.remove_at_exit()
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, defaulting to a new scratch folder."""
    return Folder(spark, output_dir) if output_dir else create_scratch_folder(spark)


def sanitize_folder_name(column: str) -> Column:
    """Convert column values to safe folder names, replacing unsafe values with their hash."""
    is_safe_expr = rf"{column} rlike r'^[A-Za-z0-9][\w-]{{0,99}}\z'"
    return expr(f"if({is_safe_expr}, {column}, concat('sha.', sha2({column}, 256)))")

"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files without committing leftover output from an earlier, killed write.

    Hadoop commits everything under the write's attempt ID, which defaults to 0, so use a random ID.
    """
    attempt_id = secrets.randbelow(2**31)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


class Location:
    """A file or directory accessed through the Hadoop FileSystem API with the session's config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def beside(self, suffix: str) -> "Location":
        """Return the sibling location named ``<this name>-<suffix>``."""
        return Location(
            self._spark, f"{self._files.makeQualified(self._path)}-{suffix}"
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """List paths matching a glob. The pattern and results are relative to this directory."""
        full_glob = Location(self._spark, f"{escape_glob(self.path)}/{pattern}")
        paths = [
            status.getPath().toString()
            for status in self._files.globStatus(full_glob._path) or []
        ]
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def kept_on_failure(self) -> Iterator[str]:
        """Create a new directory and yield its path. Delete it only if the block succeeds."""
        self._create_new_folder()
        yield self.path
        self._files.delete(self._path, True)

    def _create_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.uri())
        self.create_folder()


class ReplaceableFolder:
    """A directory that is always replaced in full. Old versions are kept in ``<path>-history``."""

    def __init__(self, spark: SparkSession, path: str):
        self._current = Location(spark, path)
        self._history = self._current.beside("history")

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield an unused staging path that replaces the directory if the block succeeds."""
        staging_dir = self._history / f"draft-{uuid.uuid4().hex}"
        yield staging_dir.path
        if self._current.exists():
            self._current.move_to(self._history / f"replaced-{self._n_replaced() + 1}")
        staging_dir.move_to(self._current)

    def latest(self) -> Location:
        """Return the directory, or its last version if a run was killed between the two renames."""
        if self._current.exists() or not (version := self._n_replaced()):
            return self._current
        return self._history / f"replaced-{version}"

    def _n_replaced(self) -> int:
        names = self._history.find("replaced-*")
        return max((int(name.removeprefix("replaced-")) for name in names), default=0)

"""Folder operations on any file system supported by the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"
_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on a file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether the folder has the completion marker written by :meth:`publish`."""
        return (self / COMPLETION_MARKER).exists()

    def names(self, hidden: bool = False) -> list[str]:
        """List the visible (or only the hidden) entry names, sorted; empty for a missing folder."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid one Py4J call per entry on a long listing.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(
            name for name in names if name.startswith(_HIDDEN_PREFIXES) == hidden
        )

    def file_count(self) -> int:
        """Return the number of files in the folder, including subfolders."""
        return self._files.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the size of the folder in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as text."""
        with closing(self._files.open((self / name)._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create((self / name)._path)) as file:
            file.write(bytearray(text.encode()))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a new, randomly named subfolder and delete it recursively on exit."""
        scratch = ScratchFolder(self, prefix)
        try:
            yield scratch
        finally:
            scratch.remove()

    def publish(self, name: str, write: Callable[[str], object]) -> str:
        """Write and commit the subfolder ``name``, and return its path.

        ``write`` fills a hidden staging folder, which is renamed and then marked as complete. If
        the subfolder is already complete, ``write`` is not called, so the step is idempotent.
        """
        target = self / name
        if target.is_complete():
            return target.path
        self.set_aside(name)
        with self.temporary("_draft") as staging_root:
            staging = staging_root / name
            self._files.mkdirs(staging._path)
            write(staging.path)
            staging._move_to(target)
        target.write_text(COMPLETION_MARKER, "")
        return target.path

    def set_aside(self, name: str) -> None:
        """Move an incomplete subfolder to a hidden name, keeping its contents.

        Object stores rename by copying, so a crash can leave partial output under the final name.
        """
        if (self / name).exists():
            # Spark treats any name containing "=" as a partition, even if it is hidden.
            hidden_name = f"_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex}"
            (self / name)._move_to(self / hidden_name)

    def _move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ScratchFolder(Folder):
    """A new, randomly named subfolder. Only scratch folders created in this run can be deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def prune(self, is_needed: Callable[[str], bool]) -> bool:
        """Delete unneeded entries, or the folder if none is needed. Return whether it remains."""
        names = self.names()
        unneeded = [name for name in names if not is_needed(name)]
        if unneeded == names:
            self.remove()
            return False
        for name in unneeded:
            self._files.delete((self / name)._path, True)
        return True

"""Folder operations that the DataFrame API does not provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's shared storage. Names passed to its methods are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._jvm = spark._jvm
        root = self._hadoop_path(str(location))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(root).toString()

    def path(self, *names: str) -> str:
        return "/".join((self.location, *names))

    def exists(self, *names: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path(*names)))

    def children(self, *names: str, pattern: str = "[!_.]*") -> list[str]:
        """Return the sorted names in a subfolder that match the glob ``pattern`` (by default, all non-hidden names)."""
        return self._last_names(self._entries(names, pattern), levels=1)

    def grandchildren(self, name: str) -> list[str]:
        """Like :meth:`children`, but list entries two levels deep, as ``child/grandchild``."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path(name))
        return self._last_names(
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/[!_.]*/[!_.]*")),
            levels=2,
        )

    def count(self, *names: str) -> int:
        """Return the number of entries in a subfolder."""
        return len(self._entries(names, "*"))

    def make_folder(self, *names: str) -> None:
        self._files.mkdirs(self._hadoop_path(self.path(*names)))

    def touch(self, *names: str) -> None:
        """Create an empty file, which must not exist yet."""
        self._files.create(self._hadoop_path(self.path(*names)), False).close()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.make_folder(name)
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._hadoop_path(self.path(name)), True)

    def _entries(self, names: Sequence[str], pattern: str) -> Sequence:
        subfolder = self._hadoop_path(self.path(*names))
        return (
            self._files.listStatus(subfolder, self._glob_filter(pattern))
            if self._files.exists(subfolder)
            else []
        )

    def _last_names(self, entries: Sequence, levels: int) -> list[str]:
        """Return the last ``levels`` components of each entry's path, as a sorted list.

        All paths are fetched from the JVM as one string to avoid a Py4J call per entry.
        """
        if not entries:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-levels:]) for path in listing.split("\0")
        )

"""Directory operations on any Hadoop-compatible file system."""

import logging
import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def jvm_paths_to_strings(jvm: JVMView, paths: JavaObject) -> list[str]:
    """Convert a JVM path array to strings, joining in the JVM to avoid a Py4J call per path."""
    joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


class Folder:
    """A directory that may or may not exist. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme Spark would use."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list for a missing directory."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._location)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(map(posixpath.basename, jvm_paths_to_strings(self._jvm, paths)))

    def size(self) -> int:
        """Return the total size of all files in bytes, including subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``column=value`` subdirectories."""
        entries = (name.partition("=") for name in self.names())
        return [value for name, _, value in entries if name == column]

    def touch(self, name: str) -> None:
        """Create an empty file. It has no content, so readers never see a partial write."""
        self._files.createNewFile(self._hadoop_path(self / name))

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._hadoop_path(self / name))) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self / name))) as file:
            return file.readAllBytes().decode()


class ManagedFolder(Folder):
    """A uniquely named directory created by this run, and the only kind that it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.create()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        source, target = self / name, self / new_name
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self) -> None:
        """Delete the directory. Failures only warn: they waste space but do not affect results."""
        try:
            if not self._files.delete(self._location, True):
                log.warning("Could not remove %s", self.path)
        except Py4JError as error:
            log.warning("Could not remove %s: %s", self.path, error)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)

"""Directory listings and small-file I/O for local disk, HDFS and object storage."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``. Not used for table data I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly under ``folder``, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        # Concatenate the paths in the JVM to save two Py4J calls per entry.
        statuses = self._system.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return sorted(
            p.rpartition("/")[2] for p in path_seq.mkString("\0").split("\0") if p
        )

    def modified(self, path: str) -> int:
        """Return the modification time of a file or folder in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, stripping any BOM. An empty file returns ``""``."""
        stream = self._system.open(self._path(path))
        try:
            java_io = self._jvm.java.io
            line = java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()
        return (line or "").removeprefix("\ufeff")

    def text(self, path: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in any session."""
        return self._system.makeQualified(self._path(path)).toString()

    def create(self, path: str, line: str) -> None:
        """Atomically create a one-line file. Raise ``FileExistsError`` rather than overwrite."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            self.remove(temp_path)
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        """Recursively delete a path. Only use on paths the caller created in the same run."""
        self._system.delete(self._path(path), True)

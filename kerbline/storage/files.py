"""Helpers for any Hadoop-compatible file system (HDFS, object stores, local paths)."""

from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper scoped to a directory. Entry names are relative to that directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._entry(".").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return an entry's fully qualified URI, for code that does not know the cluster's default file system."""
        return self._system.makeQualified(self._entry(name)).toUri().toString()

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        absolute_path = self._system.makeQualified(self._entry(".")).toUri().getPath()
        return len(PurePosixPath(absolute_path).parents)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self, name: str = ".") -> list[str]:
        """The sorted names inside a subfolder; none if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file; fail if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a new file; fail if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; fail if the target already exists."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(self._entry(name), target):
            raise OSError(
                f"cannot rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in the current run."""
        self._system.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

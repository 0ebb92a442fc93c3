"""Hadoop FileSystem helpers for file operations that Spark's readers do not cover."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists, so a job can fail fast."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists; choose a new output path"
            )

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def create(self, content: bytes = b"") -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must be on the same file system and must not exist."""
        target.require_absent()
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, which must not exist."""
        delete_source = overwrite = False
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._file_system,
            self._path,
            target._file_system,
            target._path,
            delete_source,
            overwrite,
            self._file_system.getConf(),
        )

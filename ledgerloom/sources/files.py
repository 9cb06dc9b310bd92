"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid
from posixpath import basename

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk, resolved as Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, as required by non-Spark readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def escaped_folder(self) -> str:
        """The URL-encoded path of this directory (or this file's parent), as in Spark's file URIs."""
        path = self._fs.makeQualified(self._path)
        directory = path.getParent() if self._fs.isFile(path) else path
        return directory.toUri().getRawPath().rstrip("/") + "/"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List directory entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Concatenate in the JVM: one Py4J call per entry would take minutes for a large listing.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            name for name in map(basename, listing.splitlines()) if not _is_hidden(name)
        )

    def has_files(self) -> bool:
        """Check recursively for a file visible to Spark, stopping at the first match."""
        if not self.exists():
            return False
        root = self._fs.makeQualified(self._path).toString()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            relative_path = files.next().getPath().toString().removeprefix(root)
            if not any(map(_is_hidden, relative_path.split("/"))):
                return True
        return False

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file to this directory atomically by renaming a hidden temporary file."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this path, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A new, randomly named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ledgerloom-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))

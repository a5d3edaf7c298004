"""Directory listing and marker file utilities for Hadoop-compatible file systems."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def any_data_file(self) -> "Location | None":
        """Return one entry that Spark would read, if any, without listing the whole directory."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return self / name
        return None

    def data_files(self) -> list["Location"]:
        """List the entries that Spark would read from this directory, or just this location if it is a file."""
        if self._files.getFileStatus(self._path).isFile():
            return [self]
        return [self / name for name in self.names() if not name.startswith(("_", "."))]

    def first_line(self) -> str | None:
        """Return the first line of a plain or compressed text file, or None if the file is empty."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        codec_streams = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
        )
        scanner = getattr(jvm, "java.util.Scanner")(
            codec_streams.createInputStream(hadoop_conf, self._path), "UTF-8"
        )
        try:
            return scanner.nextLine() if scanner.hasNextLine() else None
        finally:
            scanner.close()

    def content_summary(self) -> str:
        """Return the file count and total size as a string, for detecting new files or appended data."""
        summary = self._files.getContentSummary(self._path)
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes"

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedDirectory(Location):
    """A directory created and owned by the current run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def publish(self, name: str, path: str) -> bool:
        """Atomically move the entry ``name`` to ``path``. Return True on success, or False if ``path`` exists."""
        target = Location(self.spark, path)
        self._files.mkdirs(target._path.getParent())
        # Use FileContext because FileSystem.rename would move the entry into an existing directory instead of failing.
        file_context_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileContext")
        rename_options = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0
        )
        try:
            file_context = file_context_cls.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename((self / name)._path, target._path, rename_options)
        except Py4JJavaError:
            if target.exists():
                return False
            raise
        return True

    def remove(self) -> None:
        self._files.delete(self._path, True)

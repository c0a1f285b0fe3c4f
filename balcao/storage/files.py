"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        jvm = self._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.globStatus(self._child(pattern))
        )
        # Fetch the listing as a string in one Py4J call; iterating over the array would take several calls per entry.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return [
            path.rpartition("/")[2] for path in f",{listing}".split(f",{self.uri}")[1:]
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its URI."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

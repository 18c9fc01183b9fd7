"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system available to the session through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location}/{name}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, as file sources report it."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._open()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str) -> None:
        """Rename this file or folder within its parent. The target must not already exist."""
        fs, path = self._open()
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), name)
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Could not rename {self} to {name}")

    def create(self, text: str = "") -> None:
        """Atomically create a small file. Do nothing if it already exists."""
        fs, path = self._open()
        if fs.exists(path):
            return
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self}")


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder in `parent`, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ledgerloom-{uuid4().hex}")
        fs, path = self._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def fingerprint(spark: SparkSession, locations: list[str]) -> str:
    """Hash the path, size and modification time of all files at `locations`, opening none."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(locations)
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )

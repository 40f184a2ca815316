"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system, which is resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is not a directory."""
        if not self._files.isDirectory(self._hadoop_path):
            return []
        return sorted(
            s.getPath().getName() for s in self._files.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the current process."""
        self._files.delete(self._hadoop_path, True)

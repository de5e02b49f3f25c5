"""File operations not covered by the DataFrame API, for any storage backend configured in Spark."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths. They are concatenated in the JVM to avoid one Py4J call per path."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def qualified(self, path: str) -> str:
        """Return `path` as an absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), False)) as output_stream:
            output_stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)


def numeric_globs_from(min_value: int) -> list[str]:
    """Return non-overlapping glob patterns that together match exactly the numbers >= `min_value`."""
    digits = str(min_value)
    same_length_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return [digits, *same_length_patterns, "?" * len(digits) + "?*"]

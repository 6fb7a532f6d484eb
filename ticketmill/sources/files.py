"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Container, Iterator
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class Location:
    """A file or folder at any path Spark supports: `hdfs://...`, `s3a://...` or a plain path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def pattern(self) -> str:
        """The glob-escaped path, so that Spark's readers don't treat characters such as `[` as wildcards."""
        return escape_wildcards(self.path)

    @property
    def uri(self) -> str:
        return canonical_uri(
            self._file_system.makeQualified(self._hadoop_path).toUri().toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def files(self, passed: Container[str] = ()) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of each file at or under this glob, skipping paths in `passed`."""
        to_scala_seq = self._java("scala.Predef").genericWrapArray
        to_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths
        listings = [self._file_system.globStatus(self._hadoop_path)]
        while listings:
            entries = listings.pop()
            # Py4J calls are slow, so fetch each folder's paths in bulk.
            paths = (
                to_scala_seq(to_paths(entries)).mkString("\0").split("\0")
                if entries
                else []
            )
            for index, path in enumerate(paths):
                if path in passed:
                    continue
                if (entry := entries[index]).isDirectory():
                    listings.append(self._file_system.listStatus(entry.getPath()))
                else:
                    yield path, entry.getLen()

    def size(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def replace_text(self, lines: DataFrame) -> None:
        """Overwrite this file with a single partition of lines. The old content remains until the write completes."""
        staging_folder = ManagedFolder(
            Location(self.spark, unquote(self.uri).rpartition("/")[0]), "_draft"
        )
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        try:
            lines.write.text(staging_folder.path)
            (part_file,) = (
                name for name in staging_folder.names() if name.startswith("part-")
            )
            context.rename(
                (staging_folder / part_file)._hadoop_path, self._hadoop_path, options
            )
        finally:
            staging_folder.remove()


class ManagedFolder(Location):
    """A new, uniquely named folder. These are the only paths this library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)


def escape_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def canonical_uri(uri: str) -> str:
    """Normalize a URI. Spark may report the same file as `file:/x` or `file:///x`, with varying percent-encoding."""
    return quote(unquote(uri).replace(":///", ":/", 1), safe="/:@=")


def uri_pattern(uri: str) -> str:
    """Convert a file URI reported by Spark to a glob-escaped path for Spark's readers."""
    return escape_wildcards(unquote(uri))


def write_parquet(df: DataFrame, folder: Location, **options) -> DataFrame:
    """Write `df` to a new folder as Parquet and return a DataFrame that reads it back."""
    df.write.options(**options).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.pattern)


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` to `df` and return both. Metrics are available after the write, with no extra job."""
    observation = Observation()
    return (
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        observation,
    )

"""File and directory utilities for any storage system that Spark can access."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_searchable(df: DataFrame, key_cols: Sequence[str], path: str) -> None:
    """Write sorted Parquet files with Bloom filters to enable data skipping on the first key column."""
    bloom_options = {
        f"parquet.bloom.filter.enabled#{key_cols[0]}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    df.sortWithinPartitions(*key_cols).write.options(**bloom_options).parquet(path)


class Location:
    """A file or directory path, wrapping the Hadoop ``FileSystem`` operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme and working directory if needed."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden; empty if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        listing = "," + apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        names = listing.split(
            f",{self._fs.makeQualified(self._hadoop_path).toString()}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._hadoop_path)

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, failing if the target already exists."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class NumberedFolder:
    """A directory of entries prefixed with a ten-digit number and a hyphen, sharded into subdirectories of 100.

    Finding the latest entry takes only a few small directory listings, regardless of the number of entries.
    """

    def __init__(self, root: Location):
        self._root = root

    def place(self, name: str) -> Location:
        """Return an entry's location: number 42 is in the root, 142 in ``n1/n01`` and 12,342 in ``n2/n01/n23``."""
        levels = re.findall("..", re.sub("^(00)*", "", name[:8]))
        subdirs = [f"n{part}" for part in (len(levels), *levels)] if levels else []
        return self._root / "/".join([*subdirs, name])

    def newest_first(self) -> Iterator[str]:
        """Yield entry names from newest to oldest, listing subdirectories lazily."""
        for name in reversed(self._root.names()):
            if re.fullmatch("n[0-9]{1,2}", name):
                yield from NumberedFolder(self._root / name).newest_first()
            elif re.match("[0-9]{10}-", name):
                yield name


class TemporaryFolder(Location):
    """A new directory that is deleted by ``remove`` or on application exit. No other location is ever deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)

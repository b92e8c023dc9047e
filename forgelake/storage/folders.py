"""Directory listing and small control file I/O, using Spark's own file systems and credentials."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop file system. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system().makeQualified(self._hadoop_path()).toString()

    @property
    def uri(self) -> str:
        """The qualified path, percent-encoded, for tasks that open it without Hadoop."""
        return (
            self._file_system()
            .makeQualified(self._hadoop_path())
            .toUri()
            .toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        jvm = self.spark._jvm
        escaped_folder = Folder(self.spark, _GLOB_CHARACTERS.sub(r"\\\g<0>", self.path))
        statuses = self._file_system().globStatus(
            (escaped_folder / pattern)._hadoop_path()
        )
        if not statuses:
            return []
        # Join the paths into one string in the JVM to avoid several Py4J calls per file.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        file_system = self._file_system()
        file_system.mkdirs(target._hadoop_path().getParent())
        if not file_system.rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file to a temporary path and rename it to `name` once complete."""
        temp_file = self / f".{uuid4().hex}.draft"
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_json(self, name: str) -> Any:
        stream = self._file_system().open((self / name)._hadoop_path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_table(self, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table in this folder with `df` and read it back."""
        df.write.mode("overwrite").parquet(self.path)
        return self.read_table(df.schema)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted on success and kept for recovery on failure."""
        folder = self / uuid4().hex
        folder.create()
        yield folder
        self._file_system().delete(folder._hadoop_path(), True)

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

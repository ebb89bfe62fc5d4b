"""Output directories on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgercast.session import scratch_root, run_concurrently


@dataclass(frozen=True)
class Folder:
    """A directory of named Parquet tables and small JSON documents.

    A write overwrites only the named entry; the rest of the directory is unchanged.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a uniquely named directory under the shared scratch root."""
        return cls(spark, f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so downstream steps use the stored data."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.location(name))
        return self.read(name, df.schema)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently with :meth:`write`."""
        return run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = self._resolve(name)
        with closing(fs.create(path, True)) as stream:
            stream.write(content)

    def write_document(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def read_document(self, name: str) -> Any | None:
        """Return a parsed JSON document, or None if it is missing or invalid (e.g. after a partial write)."""
        fs, path = self._resolve(name)
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            raw_bytes = stream.readAllBytes()
        try:
            return json.loads(raw_bytes)
        except json.JSONDecodeError:
            return None

    def require_document(self, name: str, description: str) -> Any:
        """Return a parsed JSON document, raising ``FileNotFoundError`` if it is missing, invalid or null."""
        content = self.read_document(name)
        if content is None:
            raise FileNotFoundError(f"There is no {description} in {self.path}.")
        return content

    def exists(self, name: str) -> bool:
        fs, path = self._resolve(name)
        return fs.exists(path)

    def entries(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        fs, path = self._resolve(name)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def stamp(self, name: str) -> list[int]:
        """Return the size in bytes and modification time of a file or subdirectory."""
        fs, path = self._resolve(name)
        return [
            fs.getContentSummary(path).getLength(),
            fs.getFileStatus(path).getModificationTime(),
        ]

    def _resolve(self, name: str) -> tuple[Any, Any]:
        """Return an entry's Hadoop ``FileSystem`` and ``Path``. PySpark exposes them only through the JVM gateway."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self.location(name)
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

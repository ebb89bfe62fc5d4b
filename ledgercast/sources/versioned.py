"""Versioned Parquet tables with atomic commits.

Each commit writes its rows to ``version=N`` and then writes a commit marker. Readers ignore versions without
a marker, so a job that fails mid-write leaves the last committed version readable and can retry the same
version. Readers list and open only the versions that they need.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table

_MARKER_DIR = "_complete"

# Lookups of up to this many keys use an IN filter, so predicate pushdown can skip unrelated Parquet pages.
_MAX_FILTER_KEYS = 256


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``schema`` is a DDL string.

    ``rising`` is an integer SQL expression that tends to increase over time. Commit markers record its maximum
    so that :meth:`recent` can skip versions.
    """

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()
    rising: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none. Versions are consecutive from 0."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(f"{_MARKER_DIR}/{version}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing) - 1

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as the given version and return the stored rows."""
        stored_df = self.folder.write(
            f"version={version}", df, self.partition_by
        ).select(df.columns)
        version_max = (
            self.rising and stored_df.selectExpr(f"max({self.rising})").first()[0]
        )
        running_max = max(
            {version_max, self._marker(version - 1).get("so_far")} - {None},
            default=None,
        )
        self.folder.write_document(
            f"{_MARKER_DIR}/{version}", {"highest": version_max, "so_far": running_max}
        )
        return stored_df

    def between(self, start_version: int, end_version: int) -> DataFrame:
        """Read an inclusive range of versions, with a ``version`` column."""
        return self._read(range(max(start_version, 0), end_version + 1))

    def recent(self, min_value: int | None, version: int) -> DataFrame:
        """Read rows through ``version`` where ``rising >= min_value``; return no rows if ``min_value`` is None."""
        if min_value is None:
            return self._read([]).drop("version")
        versions = []
        while (marker := self._marker(version)).get("so_far") is not None and marker[
            "so_far"
        ] >= min_value:
            if marker["highest"] is not None and marker["highest"] >= min_value:
                versions.append(version)
            version -= 1
        return (
            self._read(versions)
            .filter(F.expr(self.rising) >= min_value)
            .drop("version")
        )

    def read(self) -> DataFrame:
        """Read all committed versions."""
        return self.between(0, self.version()).drop("version")

    def _marker(self, version: int) -> dict:
        return self.folder.read_document(f"{_MARKER_DIR}/{version}") or {}

    def _read(self, versions: Iterable[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        paths = [self.folder.location(f"version={version}") for version in versions]
        if not paths:
            return small_table(self.folder.spark, [], schema)
        df = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts. Keys must not be null.

    An upsert writes only the incoming rows, and readers select the latest row for each key.
    Every ``snapshot_every``-th version is a full snapshot, which bounds the number of versions to read.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16
    partition_by: Sequence[str] = ()

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.folder, self.schema, self.partition_by)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._changes.version()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys present in ``among``."""
        latest_version = self.version()
        snapshot_version = latest_version - latest_version % self.snapshot_every
        df = self._changes.between(snapshot_version, latest_version)
        if among is not None:
            filter_keys = [
                key for (key,) in among.select(self.keys[0]).take(_MAX_FILTER_KEYS + 1)
            ]
            if len(filter_keys) <= _MAX_FILTER_KEYS:
                df = df.filter(F.col(self.keys[0]).isin(filter_keys))
            df = df.join(among, list(self.keys), "left_semi").select(df.columns)
        return (
            self._current(df)
            if snapshot_version < latest_version
            else df.drop("version")
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` as a new version. Existing rows are read only when a snapshot is due."""
        version = self.version() + 1
        if version and version % self.snapshot_every == 0:
            existing_df = self._changes.between(
                version - self.snapshot_every, version - 1
            )
            df = self._current(
                existing_df.unionByName(df.withColumn("version", F.lit(version)))
            )
        self._changes.append(
            df.sortWithinPartitions(*self.partition_by, *self.keys), version
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        return (
            changes_df.withColumn("age", F.row_number().over(newest_first))
            .filter("age = 1")
            .drop("version", "age")
        )


@dataclass(frozen=True)
class AggregatingTable(KeyedTable):
    """A keyed table whose upserts add to a key's row instead of replacing it, so writes need no lookup.

    Rows are aggregated by key on read and at snapshots. Columns are summed unless overridden in ``merges``.
    """

    merges: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def _current(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            self.merges.get(name, F.sum)(name).cast(dtype).alias(name)
            for name, dtype in changes_df.drop("version", *self.keys).dtypes
        ]
        return changes_df.groupBy(*self.keys).agg(*agg_exprs)

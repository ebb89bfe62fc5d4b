"""Readers for input tables stored in a single folder as Parquet or as CSV files with headers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.sources import schemas
from ledgercast.sources.csv_tables import read_csv
from ledgercast.sources.folder import Folder

FORMATS = ("parquet", "csv")
HISTORY_TABLES = ("bank_transactions", "transaction_types", "mcc_groups")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as fitted parameters, without using Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


@dataclass(frozen=True)
class Tables:
    """A folder with one file or subfolder per table, named ``<table>.<format>``.

    Tables are loaded lazily, so the folder only needs to contain those that a job uses.
    ``csv_options`` are passed to Spark's CSV reader, for example ``multiLine`` or ``dateFormat``.
    ``csv_names`` maps CSV header names to schema column names where they differ.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    csv_options: dict[str, str] = field(default_factory=dict)
    csv_names: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"Unknown format {self.format!r}; choose from {FORMATS}.")

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.{self.format}"

    def read(self, table: str) -> DataFrame:
        schema = schemas.SCHEMAS_BY_TABLE[table]
        if self.format == "csv":
            column_aliases = schemas.CSV_ALIASES.get(table, {}) | self.csv_names
            return read_csv(
                self.spark,
                self._location(table),
                schema,
                column_aliases,
                **self.csv_options,
            )
        return self.spark.read.schema(schema).parquet(self._location(table))

    def check_columns(self, table: str) -> None:
        """Validate stored columns against the declared schema; a missing column would otherwise read as all null."""
        if self.format == "csv":
            self.read(table)
            return
        actual_types = dict(self.spark.read.parquet(self._location(table)).dtypes)
        mismatches = [
            f.simpleString()
            for f in schemas.SCHEMAS_BY_TABLE[table]
            if actual_types.get(f.name) != f.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"Table {table} does not match its schema at: {', '.join(mismatches)}"
            )

    def fingerprint(self) -> dict[str, list]:
        """Return the path, size and modification time of the transaction history and its lookup tables."""
        folder = Folder(self.spark, self.path)
        return {
            self._location(table): folder.stamp(f"{table}.{self.format}")
            for table in HISTORY_TABLES
        }

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("bank_transactions")

    @cached_property
    def types(self) -> DataFrame:
        return self.read("transaction_types")

    @cached_property
    def groups(self) -> DataFrame:
        return self.read("mcc_groups")

    @cached_property
    def feed(self) -> DataFrame:
        return self.read("transaction_feed")

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.read("export_lines")

    @cached_property
    def lookup_lines(self) -> DataFrame:
        return self.read("lookup_lines")

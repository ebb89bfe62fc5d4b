"""Reader for well-formed CSV files that resolves columns by name from each file's header."""

import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgercast.session import collect_bounded

_OPTIONS = {"escape": '"', "mode": "FAILFAST"}
_MAX_HEADERS = 1000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read the columns in ``schema`` regardless of their order in each file, ignoring extra columns.

    ``aliases`` maps header names to schema names. A missing column, duplicate column or invalid value fails the job.
    Integers may be formatted as ``4.0``, which is common in exports of columns with nulls. For files that may contain
    malformed lines, use :func:`ledgercast.plans.ingestion.ingest_exports`.
    """
    options, aliases = _OPTIONS | options, aliases or {}
    long_columns = [field.name for field in schema if field.dataType == LongType()]
    read_types = {
        field.name: StringType() if field.name in long_columns else field.dataType
        for field in schema
    }

    def read_file_group(files: list[str]) -> DataFrame:
        header_row = spark.read.options(**options).csv(files[0], header=False).first()
        header = [aliases.get(name, name) for name in header_row]
        if invalid_columns := [
            name for name in schema.names if header.count(name) != 1
        ]:
            raise ValueError(
                f"The header of {files[0]} must name each of these once: {', '.join(invalid_columns)}"
            )
        fields = [
            (
                StructField(name, read_types[name])
                if name in read_types
                else StructField(f"_unused_{index}", StringType())
            )
            for index, name in enumerate(header)
        ]
        df = (
            spark.read.options(**options)
            .csv(files, StructType(fields), header=True)
            .select(schema.names)
        )
        return df.withColumns(
            {
                name: F.regexp_replace(name, r"\.0\z", "").cast("bigint")
                for name in long_columns
            }
        )

    file_groups = _group_files_by_header(spark, path)
    if not file_groups:
        raise ValueError(f"No file in {path} has a header.")
    return reduce(DataFrame.union, map(read_file_group, file_groups))


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group files by header line, reading only the first block of each and skipping empty files."""
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    lines = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = lines.groupBy("file_path").agg(
        F.min_by(F.xxhash64("value"), "place").alias("header")
    )
    groups = collect_bounded(
        headers.groupBy("header").agg(F.collect_list("file_path")),
        _MAX_HEADERS,
        "CSV headers",
    )
    # Spark returns paths as URLs but reads them as glob patterns, so decode and escape them.
    return sorted(
        sorted(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
        for _, files in groups
    )

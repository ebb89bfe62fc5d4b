"""Parse and validate CSV change files for the transaction type and merchant group lookups."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.functions.csv_text import matches_fully
from ledgercast.sources import schemas
from ledgercast.sources.exports import with_fields


@dataclass(frozen=True)
class ChangeFileSpec:
    """A change file's name, its lookup schema, and validation regexes keyed by field name."""

    name: str
    schema: StructType
    forms: Mapping[str, str]


TYPE_CHANGES = ChangeFileSpec("types.csv", schemas.TYPES, {"direction": "In|Out|-"})
GROUP_CHANGES = ChangeFileSpec(
    "groups.csv", schemas.GROUPS, {"mcc_group": "[0-9]{1,18}"}
)


def parse_changes(lines: DataFrame, spec: ChangeFileSpec) -> DataFrame:
    """Parse the change file's lines into ``fields`` and add a rejection ``reason`` to invalid lines, including headers."""
    reason = F.when(~F.size("fields").eqNullSafe(len(spec.schema)), "malformed")
    reason = reason.when(F.array_contains("fields", ""), "empty_field")
    for name, pattern in spec.forms.items():
        reason = reason.when(
            ~matches_fully(F.get("fields", spec.schema.names.index(name)), pattern),
            f"bad_{name}",
        )
    return with_fields(lines.filter(F.col("file_name") == spec.name)).withColumn(
        "reason", reason
    )


def invalid_changes(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("fields")


def latest_changes(parsed: DataFrame, spec: ChangeFileSpec) -> DataFrame:
    """Return the latest valid change for each key, cast to the lookup schema."""
    key_col, *value_cols = spec.schema.names
    typed_cols = [
        F.get("fields", index).try_cast(f.dataType).alias(f.name)
        for index, f in enumerate(spec.schema)
    ]
    return (
        parsed.filter("reason IS NULL")
        .select("line_id", *typed_cols)
        .groupBy(key_col)
        .agg(*[F.max_by(name, "line_id").alias(name) for name in value_cols])
    )


def with_change_status(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add a ``status`` of 'inserted', 'updated' or 'unchanged' by comparing each row with the previous snapshot."""
    key_col, *value_cols = current.columns
    status = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    previous_values = previous.select(key_col, F.struct(*value_cols).alias("earlier"))
    return current.join(previous_values, key_col, "left").select(
        *current.columns, status.alias("status")
    )

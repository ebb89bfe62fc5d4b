"""CSV ingestion jobs for transaction exports and lookup table changes."""

from pyspark.sql import DataFrame

from ledgercast.operators import lookups
from ledgercast.operators.lookups import ChangeFileSpec
from ledgercast.sources import exports
from ledgercast.sources.folder import Folder
from ledgercast.sources.versioned import KeyedTable


def ingest_exports(lines: DataFrame, out: Folder) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``exports`` table with the parsed lines; return the accepted transactions and quarantined rows.

    They are written to the ``status=accepted`` (subpartitioned by month) and ``status=rejected`` partitions.
    """
    # Rebalancing coalesces a small month into one file and splits a large month across several.
    export_df = exports.prepare_for_storage(exports.classify_lines(lines)).hint(
        "rebalance", "period"
    )
    stored = out.write("exports", export_df, partition_by=exports.PARTITION_COLUMNS)
    return exports.accepted(stored), exports.rejected(stored)


def refresh_lookup(
    lines: DataFrame, spec: ChangeFileSpec, initial_df: DataFrame, out: Folder
) -> DataFrame:
    """Upsert a change file into the ``lookup`` table, initialized from ``initial_df``, and return the table.

    Invalid lines are written to ``quarantine``. The upsert is idempotent and never deletes rows.
    """
    lookup = KeyedTable(out / "lookup", spec.schema.toDDL(), spec.schema.names[:1])
    if lookup.version() < 0:
        lookup.upsert(initial_df)
    parsed = lookups.parse_changes(lines, spec)
    out.write("quarantine", lookups.invalid_changes(parsed))
    lookup.upsert(lookups.latest_changes(parsed, spec))
    return lookup.read()

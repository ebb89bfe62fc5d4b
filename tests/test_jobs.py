"""Tests for the output written by the loading, validation and exploration jobs."""

from ledgercast.operators.lookups import GROUP_CHANGES
from ledgercast.plans.ingestion import ingest_exports, refresh_lookup
from ledgercast.queries import loading
from tests.compare import assert_matches_sql, assert_rows


def test_ingestion_partitions_by_month_and_removes_stale_partitions(odd, out):
    _, quarantine_df = ingest_exports(odd.export_lines, out)
    assert {"period=1500-01-01", "period=2016-03-01"} <= set(
        out.entries("exports/status=accepted")
    )
    assert_matches_sql(quarantine_df, loading.CSV_REJECTED_LINES_SQL, odd.path)
    for predicate, expected_counts in [
        ("line_text LIKE ' padded%'", [2, 0]),
        ("line_text = 'junk'", [0, 1]),
    ]:
        assert [
            df.count() for df in ingest_exports(odd.export_lines.filter(predicate), out)
        ] == expected_counts


def test_lookup_refresh_is_idempotent(odd, out):
    first_run = refresh_lookup(
        odd.lookup_lines, GROUP_CHANGES, odd.groups, out
    ).collect()
    assert_rows(
        refresh_lookup(odd.lookup_lines, GROUP_CHANGES, odd.groups, out), first_run
    )
    assert_rows(
        out.read("quarantine").select("line_text", "reason"),
        [
            ("mcc_group,explanation", "bad_mcc_group"),
            ("5,Home, garden", "malformed"),
            ("-6,Toys", "bad_mcc_group"),
        ],
    )

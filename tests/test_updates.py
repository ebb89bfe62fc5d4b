"""Check that stored results stay consistent when batches are late, duplicated, or interrupted by a failure."""

from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgercast.months import HISTORY
from ledgercast.operators import cashflow
from ledgercast.operators.enrichment import usable, with_direction
from ledgercast.operators.lookups import TYPE_CHANGES
from ledgercast.operators.users import user_spine
from ledgercast.plans import incremental
from ledgercast.plans.currency import train_forecaster
from ledgercast.plans.ingestion import refresh_lookup
from ledgercast.queries import loading, updates
from ledgercast.sources.versioned import KeyedTable
from ledgercast.streaming.alerts import OverspendAlerts
from ledgercast.streaming.loading import ExportIngest
from ledgercast.streaming.refresh import ForecastRefresh
from ledgercast.streaming.replay import split_into_batches, replay
from ledgercast.streaming.totals import DailyQuality, MonthlyCashflow
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import make_feed_df, message, transaction, write_tables


@contextmanager
def failing_upserts(after_writing: bool):
    original_upsert = KeyedTable.upsert

    def fail_upsert(table, df):
        if after_writing:
            original_upsert(table, df)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        yield


@contextmanager
def unreadable(folder: str):
    """Temporarily corrupt the existing Parquet files in a folder so that reading any of them fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def process_batch(job, batch) -> None:
    input_path = job.out.location("arrivals")
    batch.write.mode("append").parquet(input_path)
    job.start(job.read_arrivals(batch.sparkSession, input_path)).awaitTermination()


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            MonthlyCashflow, updates.STREAM_MONTHLY_CASHFLOW_SQL, id="cashflow"
        ),
        pytest.param(DailyQuality, updates.STREAM_DAILY_QUALITY_SQL, id="quality"),
        pytest.param(OverspendAlerts, updates.STREAM_OVERSPEND_ALERTS_SQL, id="alerts"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    odd, out, job_type, statement, after_writing
):
    first, second, third = split_into_batches(odd.feed, seed=5)
    process_batch(job_type(out, odd), first)
    with failing_upserts(after_writing):
        process_batch(job_type(out, odd), second)
    process_batch(job_type(out, odd), third)
    assert_matches_sql(job_type(out, odd).result(), statement, odd.path)


def test_late_messages_update_and_retract_alert(spark, ledger, out):
    make_purchase = partial(purchase, spark)
    # The user received 750 from March to July, so the expected monthly income is 150.
    job = OverspendAlerts(out, ledger)
    for batch, expected_alerts in [
        (
            make_purchase(1, 10, 150).union(make_purchase(2, 20, 5)),
            [("u2", 2, date(2016, 8, 20), 155, 150)],
        ),
        (
            make_purchase(3, 5, 1).union(make_purchase(1, 10, 150)),
            [("u2", 1, date(2016, 8, 10), 151, 150)],
        ),
        (make_purchase(4, 25, 30), [("u2", 1, date(2016, 8, 10), 151, 150)]),
        (make_purchase(5, 2, -20), [("u2", 4, date(2016, 8, 25), 166, 150)]),
        (make_purchase(6, 3, -16), []),
    ]:
        process_batch(job, batch)
        assert_rows(job.result(), expected_alerts)


def purchase(spark, message_id: int, day: int, amount: int):
    return make_feed_df(
        spark,
        message(message_id, f"2016-08-{day:02}", "u2", "2016-08-01", "BUY", amount),
    )


def test_recent_payment_batch_prunes_older_day_partitions(spark, ledger, out):
    job = OverspendAlerts(out, ledger)
    process_batch(job, purchase(spark, 1, 3, 100).union(purchase(spark, 2, 9, 45)))
    with unreadable(out.location("payments/version=1/booking_day=2016-08-03")):
        process_batch(job, purchase(spark, 3, 8, 10))
    assert_rows(job.result(), [("u2", 2, date(2016, 8, 9), 155, 150)])


def test_recent_batch_is_merged_without_reading_stored_data(spark, ledger, out):
    totals = incremental.monthly_totals(
        out / "totals", ledger.transactions, ledger.types
    )
    users = incremental.user_list(
        out / "users", user_spine(usable(ledger.transactions)), HISTORY.extended(1)
    )
    for summary in (totals, users):
        summary.apply(purchase(spark, 1, 3, 100))
        with unreadable(out.path):
            summary.apply(purchase(spark, 2, 4, 20))
    assert_rows(
        totals.table.read().filter("n_messages > 0"),
        [("u2", date(2016, 8, 1), 0, 120, -120, 2, 2)],
    )
    assert_rows(
        users.table.read().filter("n_messages = 2").select("user_id", "last_date"),
        [("u2", date(2016, 8, 1))],
    )


def test_forecasts_are_refreshed_without_reading_stored_data(spark, ledger, out):
    train_forecaster(ledger, out / "models", ["net"])
    job = ForecastRefresh(out, ledger, out / "models", HISTORY.following)
    process_batch(job, purchase(spark, 1, 3, 100))
    with unreadable(out.location("forecasts")), unreadable(out.location("history")):
        process_batch(job, purchase(spark, 2, 4, 20))
    assert_rows(
        job.result().filter("last_total <> 0").select("user_id", "last_total"),
        [("u2", -120)],
    )


def test_sub_cent_overspend_triggers_alert(spark, tmp_path, out):
    tables = write_tables(
        spark,
        tmp_path,
        bank_transactions=[transaction("u", "2016-07-01", "PAY", None, 49.99)],
    )
    job = OverspendAlerts(out, tables)
    process_batch(
        job, make_feed_df(spark, message(1, "2016-08-09", "u", "2016-08-09", "BUY", 10))
    )
    assert_rows(job.result(), [("u", 1, date(2016, 8, 9), 10, Decimal("9.998"))])


def test_streaming_export_quarantine_matches_batch_load(odd, out):
    job = ExportIngest(out)
    replay(job, split_into_batches(odd.export_lines, n_batches=2))
    assert_matches_sql(job.quarantine(), loading.CSV_REJECTED_LINES_SQL, odd.path)


def test_failed_merge_leaves_table_readable_and_loses_no_messages(odd, out):
    totals = incremental.monthly_totals(out, odd.transactions, odd.types)
    first, second = split_into_batches(odd.feed, n_batches=2)
    original_rows = totals.table.read().collect()
    with failing_upserts(after_writing=False):
        totals.apply(first)
    assert_rows(totals.table.read(), original_rows)

    reopened = incremental.monthly_totals(
        out, odd.transactions.filter("raise_error('reread') IS NULL"), odd.types
    )
    for batch in (second, first, odd.feed):
        reopened.apply(batch)
    merged_df = incremental.with_origin_status(
        reopened.table.read(), "unchanged", "updated", "inserted"
    )
    assert_matches_sql(merged_df, updates.UPSERT_MONTHLY_CASHFLOW_SQL, odd.path)


def test_scaler_versions_are_independent_of_batching(odd, out):
    incremental.initialize_scaler(out, usable(odd.transactions, HISTORY))
    for batch in split_into_batches(odd.feed):
        versions_df = incremental.update_scaler(out, batch, HISTORY.extended(1))
    assert_matches_sql(versions_df, updates.INCREMENTAL_SCALER_SQL, odd.path)


def test_restatement_matches_full_rebuild_and_is_idempotent(odd, out):
    history_df = usable(odd.transactions, HISTORY)
    totals = incremental.RestatableTotals(out)
    new_types_df = refresh_lookup(odd.lookup_lines, TYPE_CHANGES, odd.types, out)
    totals.build(history_df, odd.types)
    assert totals.restate(history_df, new_types_df).count() > 0
    assert totals.restate(history_df, new_types_df).count() == 0
    rebuilt_df = cashflow.active_months(with_direction(history_df, new_types_df)).drop(
        "net", "n_rows"
    )
    assert_rows(totals.table.read(), rebuilt_df.collect())

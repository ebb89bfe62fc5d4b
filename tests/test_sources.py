from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from ledgercast.session import collect_bounded, scratch_root
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables, small_table
from ledgercast.sources.versioned import AggregatingTable, KeyedTable
from tests.compare import assert_rows

KEY_VALUE_SCHEMA = "key string, value int"
HEADER = "user_id,transaction_date,transaction_type,mcc_group,amount,dataset_transaction,dataset_user"

# Synthetic test data.
CSV_FILES = {
    "bank_transactions": f'{HEADER}\n"a, ""b""",2016-02-01,PAY,4.0,12.5,h,r\n c,,,,,h,r\n',
    "transaction_types": '"type","explanation","direction","agent"\n"PAY","Salary","In","Bank"\n',
    "mcc_groups": '"mcc_group","explanation"\n4,"Home, garden"\n',
}


def write_csv_tables(spark, data_dir: Path, **overrides: str) -> Tables:
    for table, text in (CSV_FILES | overrides).items():
        (data_dir / f"{table}.csv").write_text(text)
    return Tables(spark, str(data_dir), "csv")


def test_reads_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "mcc_groups.csv").mkdir()
    for name, text in {
        "a 1": "code,explanation\n1,Food\n",
        "b[2]": "explanation,mcc_group\nHome,2\n",
        "c": "",
    }.items():
        (tmp_path / "mcc_groups.csv" / name).write_text(text)
    assert_rows(
        Tables(spark, str(tmp_path), "csv", csv_names={"code": "mcc_group"}).groups,
        [(1, "Food"), (2, "Home")],
    )
    with pytest.raises(ValueError, match="mcc_group"):
        Tables(spark, str(tmp_path), "csv").read("mcc_groups")


def test_malformed_csv_value_fails_job(spark, tmp_path):
    tables = write_csv_tables(
        spark, tmp_path, bank_transactions=f"{HEADER}\na,2016-02-01,PAY,4,much,h,r\n"
    )
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="bank_transactions.csv"
    ):
        tables.transactions.collect()


def test_check_columns_reports_schema_mismatch(spark, tmp_path, out):
    with pytest.raises(ValueError, match="explanation"):
        write_csv_tables(spark, tmp_path, mcc_groups="mcc_group\n4\n").check_columns(
            "mcc_groups"
        )
    out.write(
        "mcc_groups.parquet",
        small_table(spark, [("4", "Home")], "mcc_group string, explanation string"),
    )
    with pytest.raises(ValueError, match="mcc_group:bigint"):
        Tables(spark, out.path).check_columns("mcc_groups")


def test_truncated_document_is_treated_as_missing(out):
    out.write_document("state.json", {"finished": True})
    assert out.read_document("state.json") == {"finished": True}
    out.write_bytes("state.json", b'{"finis')
    assert out.read_document("state.json") is None
    assert out.read_document("never written.json") is None


def test_upserts_match_dict_updates_across_snapshots(spark, out):
    table = KeyedTable(out, KEY_VALUE_SCHEMA, ["key"], snapshot_every=3)
    expected = {}
    assert table.read().count() == 0
    for version, keys in enumerate(["ab", "bc", "", "ad", "e", "ea", "", "b"]):
        changes = dict.fromkeys(keys, version)
        table.upsert(small_table(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert_rows(
        table.read(among=small_table(spark, [["b"], ["z"]], "key string")), [("b", 7)]
    )


def test_aggregating_table_sums_values_and_skips_versions_before_latest_snapshot(
    spark, out
):
    table = AggregatingTable(out, KEY_VALUE_SCHEMA, ["key"], snapshot_every=3)
    for keys in ["ab", "bc", "", "ad", "a"]:
        table.upsert(small_table(spark, [(key, 1) for key in keys], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 3), ("b", 2), ("c", 1), ("d", 1)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, out):
    table = KeyedTable(out, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(small_table(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    out.write(
        "version=1", small_table(spark, [("a", 99), ("half", 99)], KEY_VALUE_SCHEMA)
    )
    assert_rows(table.read(), [("a", 1)])
    table.upsert(small_table(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 2)])


def test_scratch_folders_use_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: str(tmp_path))
    assert str(tmp_path) in Folder.scratch(spark, "test").path
    assert Folder.scratch(spark, "test") != Folder.scratch(spark, "test")


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(spark)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")

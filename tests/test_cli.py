import pytest

from ledgercast.cli import main
from ledgercast.sources.exports import rejected
from tests.compare import collect_by_key

# Synthetic test data.
EXPORT_CSV = "user_id,transaction_date\r\nnewcomer,2016-07-04,PAY,,250,h,r\r\nnewcomer,soon,PAY,,1,h,r\r\n"


@pytest.fixture
def run(odd, out):
    def run_command(*arguments: str, source: str = odd.path) -> None:
        main([*arguments, "--input", source, "--output", out.path, "--local", "4"])

    return run_command


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["validate"], "usable"),
        (["encode"], "base"),
        (["train", "--mode", "income", "--rounds", "3", "--trials", "2"], "comparison"),
        (["retrain", "--month", "2016-09", "--with-feed"], "2016-09/forecasts"),
        (["refresh-lookups"], "groups/lookup"),
        (["merge-feed"], "scaler/versions"),
    ],
)
def test_commands_write_output_tables(run, out, arguments, table):
    run(*arguments)
    assert out.read(table).count() > 0


def test_forecast_with_csv_input_and_custom_month(run, ledger, out, capsys):
    for table in ("bank_transactions", "transaction_types", "mcc_groups"):
        ledger.read(table).write.csv(
            out.location(f"csv/{table}.csv"), header=True, escape='"'
        )
    options = "--format csv --modes expense --month 2016-07 --history 4 --rounds 3"
    run("forecast", *options.split(), source=out.location("csv"))
    assert collect_by_key(
        out.read("expense/boosted/predictions"), "user_id"
    ).keys() == {"u1", "u2", "u4"}
    assert "learning_rate" in capsys.readouterr().out


def test_raw_export_files_are_ingested_and_scored(run, out, tmp_path):
    (tmp_path / "branch.csv").write_bytes(EXPORT_CSV.encode())
    run("ingest", source=str(tmp_path / "branch.csv"))
    assert rejected(out.read("exports")).collect() == [
        ("branch.csv", "newcomer,soon,PAY,,1,h,r", "bad_date")
    ]

    run("forecast-totals")
    run(
        "score",
        "--mode",
        "income",
        "--exports",
        str(tmp_path / "branch.csv"),
        "--models",
        out.location("models"),
    )
    assert out.read("forecasts").first()[:3] == ("newcomer", 1, 250)


def test_stream_processes_available_data_and_stops(run, odd, out):
    out.write("arrivals", odd.feed)
    run("stream", "--job", "enrich", "--arrivals", out.location("arrivals"))
    assert (
        out.read("enriched").count() == odd.feed.select("message_id").distinct().count()
    )


def test_unknown_mode_is_rejected(run):
    with pytest.raises(SystemExit):
        run("forecast", "--modes", "profit")

"""Command-line interface with one subcommand per job."""

import argparse
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from ledgercast.models.tuning import RandomSearch
from ledgercast.months import HISTORY, Months
from ledgercast.operators import credit, lookups
from ledgercast.operators.cashflow import MODES
from ledgercast.operators.enrichment import usable, append_feed_messages
from ledgercast.operators.users import SEED, user_spine
from ledgercast.plans import (
    currency,
    deployment,
    exploration,
    incremental,
    ingestion,
    preparation,
    selection,
    study,
)
from ledgercast.plans.forecast import run_forecasts
from ledgercast.plans.training import FORECASTERS, TrainingSettings
from ledgercast.session import cluster_session, local_session
from ledgercast.sources.exports import read_lines
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import FORMATS, Tables
from ledgercast.streaming.alerts import OverspendAlerts
from ledgercast.streaming.loading import ExportIngest, FeedEnrichment
from ledgercast.streaming.refresh import ForecastRefresh
from ledgercast.streaming.totals import DailyQuality, MonthlyCashflow


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _months(args: Namespace) -> Months:
    return Months.before(args.month, args.history)


def _build_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        split_seed=args.seed, search=RandomSearch(args.trials, args.rounds, args.seed)
    )


def _validate(tables: Tables, out: Folder, args: Namespace) -> None:
    """Split transactions into valid and invalid records and count validation errors."""
    preparation.validate_history(tables, out, _months(args)).show()


def _explore(tables: Tables, out: Folder, args: Namespace) -> None:
    """Write the data profiling tables and show the key findings."""
    exploration.explore(tables, out).show(vertical=True, truncate=False)


def _encode(tables: Tables, out: Folder, args: Namespace) -> None:
    """Write the user list, the vocabulary, the scaler and the encoded, standardized transactions."""
    preparation.store_base_dataset(tables, out, _months(args))


def _study(tables: Tables, out: Folder, args: Namespace) -> None:
    """Profile the data and compare eight models on the three feature tables."""
    study.full_study(tables, out, _months(args)).show()


def _train(tables: Tables, out: Folder, args: Namespace) -> None:
    """Train and evaluate the linear and tuned boosted models for one mode in currency units, without forecasting."""
    deployment.train_models(
        tables, out, args.mode, _months(args), _build_settings(args)
    ).show()


def _predict(tables: Tables, out: Folder, args: Namespace) -> None:
    """Forecast in currency units using the two models saved by the train command."""
    deployment.predict(tables, Folder(out.spark, args.models), out, _months(args))


def _forecast(tables: Tables, out: Folder, args: Namespace) -> None:
    """Train, evaluate and forecast on scaled features. Rerun to resume an interrupted job."""
    run_forecasts(tables, out, args.modes, _months(args), _build_settings(args))
    for mode in args.modes:
        for report in [
            f"{mode}/boosted/trials",
            *(f"{mode}/{model}/metrics" for model in FORECASTERS),
        ]:
            print(report)
            out.read(report).show()


def _select(tables: Tables, out: Folder, args: Namespace) -> None:
    """Rank five model families on income, then forecast income and expenses with the top two."""
    selection.select_and_forecast(tables, out, _months(args))
    out.read("income/ranking").orderBy("rank").show()


def _forecast_totals(tables: Tables, out: Folder, args: Namespace) -> None:
    """Forecast unscaled currency totals, save the models for scoring, and write credit decisions."""
    forecasts_df = currency.forecast_totals(
        tables.transactions, tables, out, _months(args)
    )
    out.write("credit_decisions", credit.decide_from_forecasts(forecasts_df))


def _retrain(tables: Tables, out: Folder, args: Namespace) -> None:
    """Retrain for a month and upsert its forecasts, preserving those of earlier months."""
    transactions = (
        append_feed_messages(tables.transactions, tables.feed)
        if args.with_feed
        else tables.transactions
    )
    currency.retrain(transactions, tables, out, args.month, args.history)


def _score(tables: Tables, out: Folder, args: Namespace) -> None:
    """Score the customers in raw CSV exports using saved models. Only the lookup tables are read from --input."""
    lines_df = read_lines(out.spark, args.exports)
    models_dir = Folder(out.spark, args.models)
    currency.score_exports(lines_df, tables, models_dir, out, args.mode, _months(args))


def _ingest(tables: Tables, out: Folder, args: Namespace) -> None:
    """Load the raw CSV exports in --input into a table partitioned by month, and quarantine invalid lines."""
    ingestion.ingest_exports(read_lines(out.spark, args.input), out)


def _refresh_lookups(tables: Tables, out: Folder, args: Namespace) -> None:
    """Apply change files to the stored copies of the type and group lookup tables."""
    ingestion.refresh_lookup(
        tables.lookup_lines, lookups.TYPE_CHANGES, tables.types, out / "types"
    )
    ingestion.refresh_lookup(
        tables.lookup_lines, lookups.GROUP_CHANGES, tables.groups, out / "groups"
    )


def _merge_feed(tables: Tables, out: Folder, args: Namespace) -> None:
    """Merge unprocessed feed messages into the stored monthly totals, user list and amount scaler."""
    history_df = usable(tables.transactions, _months(args))
    extended_months = _months(args).extended(1)
    incremental.monthly_totals(out / "totals", tables.transactions, tables.types).apply(
        tables.feed
    )
    incremental.user_list(out / "users", user_spine(history_df), extended_months).apply(
        tables.feed
    )
    incremental.initialize_scaler(out / "scaler", history_df)
    incremental.update_scaler(out / "scaler", tables.feed, extended_months)


_STREAMING_JOBS = {
    "ingest": lambda tables, out, args: ExportIngest(out),
    "enrich": lambda tables, out, args: FeedEnrichment(out, tables),
    "cashflow": lambda tables, out, args: MonthlyCashflow(out, tables),
    "quality": lambda tables, out, args: DailyQuality(out, tables),
    "alerts": lambda tables, out, args: OverspendAlerts(out, tables, _months(args)),
    "forecasts": lambda tables, out, args: ForecastRefresh(
        out, tables, Folder(out.spark, args.models), _months(args).following
    ),
}


def _stream(tables: Tables, out: Folder, args: Namespace) -> None:
    """Run a streaming job on the Parquet files arriving in a landing directory."""
    job = _STREAMING_JOBS[args.job](tables, out, args)
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(job.read_arrivals(out.spark, args.arrivals), **trigger).awaitTermination()


_OPTIONS = {
    "--input": {"required": True, "help": "folder with the input tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the input tables",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("HEADER", "COLUMN"),
        "help": "read the CSV column HEADER as COLUMN; may be repeated",
    },
    "--date-format": {
        "default": "yyyy-MM-dd",
        "help": "pattern of the dates in CSV tables, such as dd.MM.yyyy",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--local": {
        "type": int,
        "metavar": "CORES",
        "help": "run on this machine instead of under spark-submit",
    },
    "--month": {
        "type": _parse_month,
        "default": HISTORY.following.first,
        "help": "the month to forecast, as YYYY-MM",
    },
    "--history": {
        "type": int,
        "default": HISTORY.length,
        "help": "number of months before it to use",
    },
    "--mode": {"choices": MODES, "required": True},
    "--modes": {"choices": MODES, "nargs": "+", "default": MODES},
    "--trials": {
        "type": int,
        "default": RandomSearch.n_trials,
        "help": "boosting settings to try",
    },
    "--rounds": {
        "type": int,
        "default": RandomSearch.rounds,
        "help": "trees per boosted model",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "seed of the split and of the search",
    },
    "--with-feed": {
        "action": "store_true",
        "help": "add the feed's messages to the history",
    },
    "--exports": {"required": True, "help": "file or folder of raw CSV exports"},
    "--models": {
        "default": "models",
        "help": "train's output, or the 'models' folder of forecast-totals",
    },
    "--job": {"choices": list(_STREAMING_JOBS), "required": True},
    "--arrivals": {
        "required": True,
        "help": "folder in which the stream's files arrive",
    },
    "--every": {
        "help": "keep running with this interval, such as '1 minute'; otherwise stop when caught up"
    },
}
_COMMON_OPTIONS = (
    "--input",
    "--output",
    "--format",
    "--rename",
    "--date-format",
    "--multi-line",
    "--local",
)
_PERIOD_OPTIONS = ("--month", "--history")
_TUNING_OPTIONS = ("--trials", "--rounds", "--seed")

_COMMANDS = {
    "validate": (_validate, *_PERIOD_OPTIONS),
    "explore": (_explore,),
    "encode": (_encode, *_PERIOD_OPTIONS),
    "study": (_study, *_PERIOD_OPTIONS),
    "train": (_train, "--mode", *_PERIOD_OPTIONS, *_TUNING_OPTIONS),
    "predict": (_predict, "--models", *_PERIOD_OPTIONS),
    "forecast": (_forecast, "--modes", *_PERIOD_OPTIONS, *_TUNING_OPTIONS),
    "select": (_select, *_PERIOD_OPTIONS),
    "forecast-totals": (_forecast_totals, *_PERIOD_OPTIONS),
    "retrain": (_retrain, "--with-feed", *_PERIOD_OPTIONS),
    "score": (_score, "--exports", "--models", "--mode", *_PERIOD_OPTIONS),
    "ingest": (_ingest,),
    "refresh-lookups": (_refresh_lookups,),
    "merge-feed": (_merge_feed, *_PERIOD_OPTIONS),
    "stream": (_stream, "--job", "--arrivals", "--every", "--models", *_PERIOD_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgercast", description="Forecast customers' cash flow on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*_COMMON_OPTIONS, *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = local_session(args.local) if args.local else cluster_session()
    csv_options = {"dateFormat": args.date_format, "multiLine": str(args.multi_line)}
    args.run(
        Tables(spark, args.input, args.format, csv_options, dict(args.rename)),
        Folder(spark, args.output),
        args,
    )

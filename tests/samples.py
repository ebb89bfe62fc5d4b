"""Small input tables for tests. All customers, payments and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgercast.models.boosting import BoostingSettings
from ledgercast.models.forest import ForestSettings
from ledgercast.models.neural import NeuralSettings
from ledgercast.models.tuning import RandomSearch
from ledgercast.plans.training import TrainingSettings
from ledgercast.sources import schemas
from ledgercast.sources.tables import Tables, small_table

# Short training runs for testing job steps; accuracy is tested with the default settings.
FAST_SETTINGS = TrainingSettings(
    forest=ForestSettings(n_trees=10),
    boosting=BoostingSettings(rounds=20, learning_rate=0.1),
    search=RandomSearch(rounds=20),
    neural=NeuralSettings(epochs=5),
)

TYPES = [
    ("REJ", "Rejected", "-", "Card"),
    ("PAY", "Salary", "In", "Bank"),
    ("DEP", 'Cash, "over the counter"', "In", "Partner"),
    ("REF", "Refund", "In", "Card"),
    ("BUY", "Purchase", "Out", "Card"),
    ("ATM", "Withdrawal", "Out", "Card"),
    ("SND", "transfer", "Out", "Bank"),
    ("RCV", "transfer", "In", "Bank"),
    ("FEE", "Gebühr", "Out", "Issuer"),
    ("NIL", "Only in the feed", "Out", "Other"),
]
GROUPS = [
    (1, "Food"),
    (4, "Retail/(Clothes)"),
    (5, "Home, garden"),
    (6, "Kid's \\ toys"),
    (7, "Ｗide"),
    (8, "𝒜rt"),
]


def transaction(user_id, day, type_code, mcc_group, amount) -> tuple:
    transaction_date = date.fromisoformat(day) if isinstance(day, str) else day
    decimal_amount = (
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    )
    return (
        user_id,
        transaction_date,
        type_code,
        mcc_group,
        decimal_amount,
        "history",
        None if user_id is None else "retail",
    )


def message(message_id, booked_at, user_id, day, type_code, amount) -> tuple:
    return (
        message_id,
        datetime.fromisoformat(booked_at),
        *transaction(user_id, day, type_code, None, amount)[:5],
    )


# The feature tests use values calculated by hand from these rows. The amounts have mean 100 and variance 7925.
LEDGER = [
    transaction("u2", "2016-02-03", "PAY", None, 100),
    transaction("u2", "2016-04-03", "PAY", None, 300),
    transaction("u2", "2016-05-03", "PAY", None, 200),
    transaction("u2", "2016-05-10", "BUY", 5, 250),
    transaction("u2", "2016-06-03", "PAY", None, 60),
    transaction("u2", "2016-06-10", "BUY", 4, 120),
    transaction("u2", "2016-06-20", "DEP", None, 40),
    transaction("u2", "2016-07-03", "PAY", None, 150),
    transaction("u1", "2016-03-15", "ATM", 18, 50),
    transaction("u1", "2016-07-15", "SND", None, 30),
    transaction("u3", "2016-02-29", "REJ", 1, 10),
    transaction("u4", "2016-04-01", "NEW", None, 20),
    transaction("u5", "2016-07-01", "PAY", None, 35),
    transaction("u5", "2016-07-31", "FEE", None, 35),
]

_EDGE_CASE_USERS = [
    "",
    " ann",
    "ann",
    "ANN",
    "ann ",
    "joint, bo",
    'say "hi"',
    "süd",
    "two\nlines",
    "Ｚ",
    "𝒵",
    "x" * 300,
]

_EDGE_CASE_LINES = [
    "user_id,transaction_date,transaction_type,mcc_group,amount,dataset_transaction,dataset_user",
    '"user_id","short header"',
    'user_id,"unsound',
    "",
    " ",
    ",,,,,,",
    '"",2016-03-01,PAY,,1,h,r',
    '"a ""b"", c","2016-03-01","PAY","4.0","12.5","",""',
    " padded ,2016-02-29, PAY,-1.0,-0.05,h,r",
    "u,1500-01-01,PAY,999999999999999999,9999999999999999.99,h,r",
    "u,2016-02-30,PAY,,1,h,r",
    "u,17.06.2016,PAY,x,y,h,r",
    "u,2016-3-1,PAY,,1,h,r",
    "u,2016-03-01 ,PAY,,1,h,r",
    'u,"2016-03-01\n",PAY,,1,h,r',
    "u,2016-03-01,PAY,4.5,y,h,r",
    "u,2016-03-01,PAY,1234567890123456789,1,h,r",
    "u,2016-03-01,PAY,٤,1,h,r",
    'u,2016-03-01,PAY,4,"12,50",h,r',
    "u,2016-03-01,PAY,4,NaN,h,r",
    "u,2016-03-01,PAY,4,1.234,h,r",
    "u,2016-03-01,PAY,4,+1,h,r",
    "u,2016-03-01,PAY,4,12,50,h,r",
    "u,2016-03-01,PAY",
    'u,2016-03-01,P"AY,4,1,h,r',
    '"u"x,2016-03-01,PAY,4,1,h,r',
    '"' + '""' * 5000 + '",2016-03-01,PAY,4,1,h,r',
    "export paused; " * 300,
]

_LOOKUP_LINES = [
    ("types.csv", '"type_code","explanation","direction","agent"'),
    ("types.csv", "NEW,First try,Out,Bank"),
    ("types.csv", '"NEW","Instant, ""any"" bank","In","Bank"'),
    ("types.csv", "REF,Refund,-,Card"),
    ("types.csv", "REJ,Rejected,Out,Card"),
    ("types.csv", "BUY,Card purchase,Out,Card"),
    ("types.csv", "PAY,Salary,In,Bank"),
    ("types.csv", "FEE,Fee,out,Issuer"),
    ("types.csv", "ATM,,In,Card"),
    ("types.csv", ""),
    ("groups.csv", "mcc_group,explanation"),
    ("groups.csv", '18,"Crèches, ""0-3"""'),
    ("groups.csv", "04,Clothes"),
    ("groups.csv", "1,Food"),
    ("groups.csv", "5,Home, garden"),
    ("groups.csv", "-6,Toys"),
    ("other.csv", "7,Not a lookup"),
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties and edge-case text, skewed so one account has a third of the rows."""
    rng = random.Random(7)
    users = [*_EDGE_CASE_USERS, *(f"u{i}" for i in range(120)), None]
    type_codes = [row[0] for row in TYPES[:-1]] * 4 + ["NEW", "pay", " PAY", "", None]
    edge_case_dates = [
        None,
        date(1970, 1, 1),
        date(2016, 1, 31),
        date(2016, 8, 1),
        date(2016, 9, 1),
        date(2061, 3, 5),
    ]

    def generate_transaction(
        start_date: date, n_days: int, type_codes: list, users: list
    ) -> tuple:
        day = (
            start_date + timedelta(rng.randrange(n_days))
            if rng.random() < 0.95
            else rng.choice(edge_case_dates)
        )
        amount = rng.choice(
            [rng.randrange(1, 90_000) / 100] * 12
            + [None, 0, -75.5, 100, 100.01, 20, 20]
        )
        user_id = "pool" if rng.random() < 1 / 3 else rng.choice(users)
        return transaction(
            user_id,
            day,
            rng.choice(type_codes),
            rng.choice([None, None, 1, 4, 5, 6, 7, 8, 0, -1]),
            amount,
        )

    history = [
        generate_transaction(date(2016, 2, 1), 182, type_codes, users)
        for _ in range(2400)
    ]
    history += (
        history[:40] + history[:5] + [transaction(None, None, None, None, None)] * 2
    )
    history += [
        transaction("february only", "2016-02-01", "PAY", None, 5),
        transaction("unknown only", "2016-07-31", "NEW", 99, 5),
        transaction("null amount only", "2016-05-05", "BUY", 1, None),
        transaction("outside only", "2016-08-01", "PAY", None, 5),
    ]

    feed = []
    for message_id in rng.sample(range(10_000), 600):
        booked_at = datetime(2016, 8, 1) + timedelta(hours=12 * rng.randrange(70))
        start_date = (
            date(2016, 8, 1)
            if rng.random() < 0.85
            else date(2016, rng.randrange(2, 8), 1)
        )
        feed.append(
            (
                message_id,
                booked_at,
                *generate_transaction(
                    start_date, 31, [*type_codes, "NIL"], [*users[:90], "new", None]
                )[:5],
            )
        )
    feed += feed[:60] + feed[:10]

    lines = list(_EDGE_CASE_LINES) * 2
    for _ in range(200):
        row = generate_transaction(
            date(2016, 2, 1),
            182,
            [*type_codes, "NIL"],
            [f"export{i}" for i in range(15)],
        )
        lines.append(",".join("" if value is None else str(value) for value in row))
    export_lines = [(f"branch{rng.randrange(3)}.csv", line) for line in lines] + [
        ("nothing loads.csv", "junk")
    ]

    tables = {
        "bank_transactions": history,
        "transaction_feed": feed,
        "export_lines": [(i, *line) for i, line in enumerate(export_lines)],
        "lookup_lines": [(i, *line) for i, line in enumerate(_LOOKUP_LINES)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[tuple]
) -> Tables:
    """Write the input tables as Parquet. Omitted tables are empty, except the lookups, which have default rows."""
    rows_by_table = {"transaction_types": TYPES, "mcc_groups": GROUPS} | rows_by_table
    data_dir.mkdir(exist_ok=True)
    for table, schema in schemas.SCHEMAS_BY_TABLE.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{table}.parquet",
        )
    return Tables(spark, str(data_dir))


def make_feed_df(spark: SparkSession, *messages: tuple) -> DataFrame:
    return small_table(spark, messages, schemas.FEED.toDDL())


def make_training_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, n_partitions: int = 3
) -> DataFrame:
    """Build a training DataFrame whose user IDs sort in the row order of the feature matrix."""
    user_ids = [f"u{i:06}" for i in range(len(labels))]
    table = pa.table(
        {
            "user_id": user_ids,
            "features": features.astype(float).tolist(),
            "label": labels.astype(float),
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def collect_predictions(model, features_df: DataFrame) -> np.ndarray:
    return np.array(
        [
            row.prediction
            for row in model.predict(features_df).orderBy("user_id").collect()
        ]
    )


def make_nonlinear_data(n_users: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate five features and a label that depends nonlinearly on two of them."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_users, 5)).astype(np.float32)
    return features, np.abs(features[:, 0]) + (features[:, 1] > 0) + rng.normal(
        0, 0.1, n_users
    )

"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil
from functools import partial

import pytest

from ledgercast import queries
from ledgercast.session import run_concurrently
from tests import samples
from tests.compare import assert_matches_sql

MODULES = [
    importlib.import_module(f"{queries.__name__}.{m.name}")
    for m in pkgutil.iter_modules(queries.__path__)
]
SQL_AGREEMENT_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def uniform(spark, tmp_path_factory):
    """Write tables with one user and one repeated payment, so every column is constant and there are no expenses."""
    return samples.write_tables(
        spark,
        tmp_path_factory.mktemp("uniform"),
        bank_transactions=[samples.transaction("only", "2016-06-30", "PAY", None, 0.1)]
        * 3,
        transaction_feed=[
            samples.message(1, "2016-08-02", "only", "2016-08-02", "PAY", 0.1)
        ],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return samples.write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(("query", "statement"), SQL_AGREEMENT_CASES)
def test_query_matches_reference_sql(
    spark, small, odd, uniform, empty, query, statement
):
    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), statement, data_dir)
        except Exception as exc:
            exc.add_note(f"Tables: {data_dir}")
            raise

    run_concurrently(
        spark,
        *[
            partial(check_dataset, tables.path)
            for tables in (small, odd, uniform, empty)
        ],
    )

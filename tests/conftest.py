import os
from pathlib import Path

import pytest

from ledgercast.session import local_session
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # AQE would otherwise coalesce small inputs into one partition and hide partition-dependent behavior.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    return samples.write_tables(
        spark, tmp_path_factory.mktemp("odd"), **samples.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def ledger(spark, tmp_path_factory) -> Tables:
    return samples.write_tables(
        spark, tmp_path_factory.mktemp("ledger"), bank_transactions=samples.LEDGER
    )


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))

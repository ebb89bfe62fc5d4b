import numpy as np
import pytest

from ledgercast.queries import common_sql as sql
from ledgercast.queries import estimates
from tests.compare import collect_by_key, connect_duckdb


@pytest.fixture(scope="module", params=["medium", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param).path


def exact(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.execute(f"WITH {sql.JULY} {statement}").fetchall()


def test_approx_quartiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = exact(
        data_dir,
        """SELECT direction, coalesce(strftime(period, '%Y-%m'), 'all'), list(amount) FROM history
           WHERE direction IN ('In', 'Out') AND amount IS NOT NULL GROUP BY direction, ROLLUP (period)""",
    )
    actual = collect_by_key(
        estimates.approx_amount_quartiles(spark, data_dir),
        "direction",
        "month",
        "percent",
    )
    assert len(actual) == 3 * len(groups)
    for direction, month, amounts in groups:
        for percent in (25, 50, 75):
            row, rank, tolerance = (
                actual[direction, month, percent],
                len(amounts) * percent / 100,
                1 + len(amounts) / 1000,
            )
            assert row.n == len(amounts)
            assert sum(amount < row.estimate for amount in amounts) <= rank + tolerance
            assert sum(amount <= row.estimate for amount in amounts) >= rank - tolerance


def test_approx_active_users_are_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    groups = exact(
        data_dir,
        """SELECT coalesce(strftime(period, '%Y-%m'), 'all'), coalesce(mcc_explanation, 'all'), count(*),
                  count(DISTINCT user_id)
           FROM history GROUP BY CUBE (period, mcc_explanation)""",
    )
    levels = [["month_category", "month"], ["category", "total"]]
    actual = collect_by_key(
        estimates.approx_active_users(spark, data_dir),
        "level",
        "month",
        "mcc_explanation",
    )
    assert {key: row[3:] for key, row in actual.items()} == {
        (levels[month == "all"][label == "all"], month, label): (
            n_rows,
            pytest.approx(n_users, rel=0.05, abs=2),
        )
        for month, label, n_rows, n_users in groups
    }


def test_approx_heavy_users_match_exact_heavy_hitters(spark, data_dir):
    counts = exact(
        data_dir,
        "SELECT user_id, count(*), sum(count(*)) OVER () FROM history GROUP BY user_id",
    )
    heavy_hitters = [row for row in counts if row[1] * 1000 >= row[2]]
    assert sorted(estimates.approx_heavy_users(spark, data_dir).collect()) == sorted(
        heavy_hitters
    )


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    ranked = exact(
        data_dir,
        "SELECT user_id, mode, recent_average, cume_dist() OVER (PARTITION BY mode ORDER BY recent_average) FROM july",
    )
    actual = collect_by_key(
        estimates.approx_cashflow_percentiles(spark, data_dir), "user_id", "mode"
    )
    assert {key: row[2:] for key, row in actual.items()} == {
        (user, mode): (average, pytest.approx(cume_dist, abs=0.01))
        for user, mode, average, cume_dist in ranked
    }
    cdf_points = sorted(
        {(row.avg, row.percentile) for row in actual.values() if row.mode == "net"}
    )
    assert len(cdf_points) == len(dict(cdf_points))
    assert np.all(np.diff([percentile for _, percentile in cdf_points]) >= 0)

from datetime import date

import pytest

from ledgercast.months import Months


def test_month_range_spans_year_boundary():
    months = Months.before(date(2017, 2, 14), 3)
    assert months.periods == [date(2016, 11, 1), date(2016, 12, 1), date(2017, 1, 1)]
    assert months.following.periods == [date(2017, 2, 1)]
    assert months.without_first().periods == months.periods[1:]
    assert months.without_last().periods == months.periods[:-1]


@pytest.mark.parametrize(
    ("first", "length"), [(date(2016, 2, 2), 6), (date(2016, 2, 1), 0)]
)
def test_rejects_partial_month_or_empty_range(first, length):
    with pytest.raises(ValueError):
        Months(first, length)

"""Calendar month ranges, used as the time axis of every feature table."""

from dataclasses import dataclass
from datetime import date


def add_months(period: date, n_months: int) -> date:
    """Return the first day of the month that is ``n_months`` after the month of ``period``."""
    year, month = divmod(period.year * 12 + period.month - 1 + n_months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Months:
    """A range of ``length`` consecutive months. Each month is identified by its first day, called its *period*."""

    first: date
    length: int

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.length < 1:
            raise ValueError(
                f"Months start on the first of a month and are not empty: {self}"
            )

    @classmethod
    def before(cls, period: date, length: int) -> "Months":
        """Return the ``length`` months immediately preceding ``period``."""
        return cls(add_months(period, -length), length)

    @property
    def periods(self) -> list[date]:
        return [add_months(self.first, offset) for offset in range(self.length)]

    @property
    def last(self) -> date:
        return add_months(self.first, self.length - 1)

    @property
    def following(self) -> "Months":
        """The month immediately after this range."""
        return Months(add_months(self.first, self.length), 1)

    def each(self) -> list["Months"]:
        return [Months(period, 1) for period in self.periods]

    def extended(self, n_months: int) -> "Months":
        return Months(self.first, self.length + n_months)

    def latest(self, length: int) -> "Months":
        """Return the ``length`` months ending with the last month of this range."""
        return Months.before(self.following.first, length)

    def without_last(self) -> "Months":
        """Drop the last month, leaving the feature window for training with that month as the target."""
        return self.extended(-1)

    def without_first(self) -> "Months":
        """Drop the first month, leaving the feature window for forecasting the month after this range."""
        return self.latest(self.length - 1)

    def condition(self) -> str:
        """Return a SQL predicate on ``transaction_date`` that can be pushed down to file scans."""
        return f"transaction_date >= DATE'{self.first}' AND transaction_date < DATE'{self.following.first}'"


HISTORY = Months(date(2016, 2, 1), 6)

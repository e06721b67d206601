"""Decades, reporting periods and the valid year range for a store."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """The earliest valid year and the reporting periods bounded by ``edges``.

    Each period includes its upper bound. The first period also includes its lower bound.
    """

    earliest_year: int = 2000
    edges: Sequence[int] = (2000, 2010, 2015, 2020, 2025)
    labels: Sequence[str] = ("2000s", "2010-2015", "2015-2020", "2020s")

    def __post_init__(self):
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"period edges must ascend: {list(self.edges)}")
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "there must be at least one period, and one edge more than labels"
            )


STANDARD_CALENDAR = Calendar()


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def period_of(year: Column, calendar: Calendar = STANDARD_CALENDAR) -> Column:
    """Return the label of the period containing the year, or null if it is out of range."""
    lower_bound, *upper_bounds = calendar.edges
    return F.coalesce(
        *[
            F.when(year.between(lower_bound, upper), label)
            for upper, label in zip(upper_bounds, calendar.labels)
        ]
    )

"""Latest values, year-over-year changes and decade averages.

All functions expect rows that are unique per series and year, so the number of years bounds the
size of a series and window partitions stay small. ``by`` lists the columns that identify a
series; pass ``RUN_SERIES_KEY`` to process each run separately.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.calendar import decade_of
from macropanel.functions.numbers import is_number, percent_change
from macropanel.operators.picking import keep_last
from macropanel.schemas import SERIES_KEY


def series_window(by: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending year."""
    return Window.partitionBy(*by).orderBy("year")


def year_if_not_null(column: str) -> Column:
    """Return the row's year if ``column`` is not null, otherwise null."""
    return F.when(F.col(column).isNotNull(), F.col("year"))


def get_latest_rows(rows: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the full row for the latest year of each series, including any nulls."""
    return keep_last(rows, by, "year")


def get_latest_values(rows: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the latest non-null value of each column per series."""
    latest_values = [
        F.max_by(name, year_if_not_null(name)).alias(name)
        for name in rows.columns
        if name not in by
    ]
    return rows.groupBy(*by).agg(*latest_values)


def with_changes(rows: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``base_year``, ``base`` and ``yoy_change`` using the previous non-null value, even across gaps.

    The change is a percentage. It is null for the first value of a series and when the base is zero.
    """
    preceding_window = series_window(by).rowsBetween(Window.unboundedPreceding, -1)
    base_columns = {"base_year": year_if_not_null("value"), "base": F.col("value")}
    with_base = rows.withColumns(
        {
            name: F.last(expr, ignorenulls=True).over(preceding_window)
            for name, expr in base_columns.items()
        }
    )
    return with_base.withColumn(
        "yoy_change", percent_change(F.col("value"), F.col("base"))
    )


def yearly_changes(
    rows: DataFrame,
    by: Sequence[str] = SERIES_KEY,
    on_zero_base: Literal["drop", "inf"] = "drop",
) -> DataFrame:
    """Return the rows with a defined change. With ``"inf"``, a change from zero to nonzero is infinite."""
    changes = with_changes(rows, by)
    if on_zero_base == "inf":
        zero_base_change = F.when(F.col("base") == 0, F.signum("value") * math.inf)
        changes = changes.withColumn(
            "yoy_change", F.coalesce("yoy_change", zero_base_change)
        )
    return changes.filter(is_number(F.col("yoy_change")))


def count_zero_bases(changes: DataFrame) -> DataFrame:
    """Count, per run, the rows from :func:`with_changes` whose change is undefined due to a zero base."""
    return changes.groupBy("run_at").agg(
        F.count_if(F.col("base") == 0).alias("zero_bases")
    )


def decade_averages(rows: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the value count and unrounded mean per series and decade, including partial decades."""
    return rows.groupBy(*by, decade_of(F.col("year")).alias("decade")).agg(
        F.count("value").cast("int").alias("years"),
        F.try_divide(F.sum("value").cast("double"), F.count("value")).alias("value"),
    )


def previous_year_value(column: str, by: Sequence[str] = SERIES_KEY) -> Column:
    """Return the column's value in the previous calendar year, or null if that year is missing."""
    window = series_window(by)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def next_year_value(column: str, by: Sequence[str] = SERIES_KEY) -> Column:
    """Return the column's value in the next calendar year, or null if that year is missing."""
    window = series_window(by)
    return F.when(
        F.lead("year").over(window) == F.col("year") + 1, F.lead(column).over(window)
    )


def interpolate_from_neighbours(column: str) -> Column:
    """Linearly interpolate between the previous and next non-null values, ignoring the row's own value.

    At either end of the series, fall back to the only available neighbour.
    """
    point = F.when(
        F.col(column).isNotNull(), F.struct("year", F.col(column).alias("value"))
    )
    preceding_window = Window.partitionBy(*SERIES_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.last(point, ignorenulls=True).over(preceding_window.orderBy("year"))
    after = F.last(point, ignorenulls=True).over(
        preceding_window.orderBy(F.desc("year"))
    )
    weight = (F.col("year") - before["year"]) / (after["year"] - before["year"])
    return F.coalesce(
        before["value"] + weight * (after["value"] - before["value"]),
        before["value"],
        after["value"],
    )

"""Clean and deduplicate extracted observations to one rounded value per run and key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.calendar import (
    STANDARD_CALENDAR,
    Calendar,
    decade_of,
    period_of,
)
from macropanel.functions.numbers import is_number, round_cents
from macropanel.operators.groups import split_by_group_size
from macropanel.operators.lookup import broadcast_if_small
from macropanel.operators.picking import keep_first
from macropanel.schemas import RUN_PANEL_KEY, SERIES_KEY


def drop_null_values(rows: DataFrame) -> DataFrame:
    """Drop rows whose value is null. Zero and NaN are kept."""
    return rows.filter(F.col("value").isNotNull())


def drop_missing(rows: DataFrame) -> DataFrame:
    """Drop rows whose value is null or NaN."""
    return rows.filter(is_number(F.col("value")))


def round_values(rows: DataFrame) -> DataFrame:
    return rows.withColumn("value", round_cents(F.col("value")))


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first non-null observation per run and key, ordered by ``seq``."""
    return keep_first(drop_null_values(observations), RUN_PANEL_KEY, "seq")


def with_cleaning_flags(observations: DataFrame) -> DataFrame:
    """Drop null values and exact duplicates, and add the columns used for cleaning and run metrics.

    ``is_first`` marks the earliest row per run and key, and ``deliveries`` sums to the number of
    distinct rows. Rows are repartitioned by series, so downstream per-series operations reuse the
    same shuffle and sort. Skewed series are first reduced to the earliest row per run and key.
    """
    rows, skewed_rows = split_by_group_size(drop_null_values(observations), SERIES_KEY)
    rows = rows.withColumn("deliveries", F.lit(1))
    if skewed_rows is not None:
        rows = rows.unionByName(
            keep_first(
                skewed_rows, RUN_PANEL_KEY, "seq", deliveries=F.count_distinct("seq")
            )
        )
    return (
        rows.repartition(*SERIES_KEY)
        .withColumn(
            "previous",
            F.lag("seq").over(Window.partitionBy(*RUN_PANEL_KEY).orderBy("seq")),
        )
        .withColumn("is_first", F.col("previous").isNull())
        .filter(F.col("is_first") | (F.col("previous") != F.col("seq")))
        .drop("previous")
    )


def passes_cleaning() -> Column:
    """Return a predicate matching the flagged rows that cleaning keeps.

    Nulls are dropped before deduplication and NaNs after it: a leading null is superseded by a
    later value, but a leading NaN removes its key from the run.
    """
    return F.col("is_first") & is_number(F.col("value"))


def clean_observations(flagged_rows: DataFrame) -> DataFrame:
    """Keep the flagged rows that pass cleaning and round their values to two decimal places."""
    return round_values(
        flagged_rows.filter(passes_cleaning()).drop("is_first", "deliveries")
    )


def with_calendar(rows: DataFrame, calendar: Calendar = STANDARD_CALENDAR) -> DataFrame:
    """Add the ``decade`` and ``period`` of each row's year."""
    return rows.withColumns(
        {
            "decade": decade_of(F.col("year")),
            "period": period_of(F.col("year"), calendar),
        }
    )


def with_continent(rows: DataFrame, continents: DataFrame) -> DataFrame:
    """Add ``continent`` with a left join. Unmatched countries get null."""
    joined = rows.join(
        broadcast_if_small(continents).select("country_code", "continent"),
        "country_code",
        "left",
    )
    return joined.select(*rows.columns, "continent")


def add_dimension_columns(
    rows: DataFrame, continents: DataFrame, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Add ``decade``, ``period`` and ``continent``."""
    return with_continent(with_calendar(rows, calendar), continents)

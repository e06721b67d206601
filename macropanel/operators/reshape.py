"""Filter the long-format panel and pivot it to wide format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.schemas import COUNTRY_YEAR_KEY


def slice_panel(
    panel: DataFrame,
    *,
    countries: Iterable[str] | None = None,
    indicators: Iterable[str] | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return rows matching all the given filters. Spark pushes each predicate down to the scan."""
    if countries is not None:
        panel = panel.filter(F.col("country_code").isin(list(countries)))
    if indicators is not None:
        panel = panel.filter(F.col("indicator_code").isin(list(indicators)))
    if first_year is not None:
        panel = panel.filter(F.col("year") >= first_year)
    if last_year is not None:
        panel = panel.filter(F.col("year") <= last_year)
    return panel


def filter_indicator_values(panel: DataFrame, *indicators: str) -> DataFrame:
    """Return rows with a non-null value for the given indicators."""
    return slice_panel(panel, indicators=indicators).filter(F.col("value").isNotNull())


def value_if_indicator(indicator: str) -> Column:
    """Return ``value`` for rows matching the indicator and null otherwise, for use in conditional aggregates."""
    return F.when(F.col("indicator_code") == indicator, F.col("value"))


def pivot_indicators(panel: DataFrame, indicators: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per country and year, with a column for each entry of ``{column name: indicator code}``."""
    return (
        slice_panel(panel, indicators=indicators.values())
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            *[
                F.max(value_if_indicator(code)).alias(name)
                for name, code in indicators.items()
            ]
        )
    )


def max_year_subquery(panel: DataFrame) -> Column:
    """Return the table's maximum year as a scalar subquery."""
    return panel.agg(F.max("year")).scalar()

"""The country summary: indicator count and latest GDP, population and growth.

The summary needs only the latest row of each series. Selecting those rows first reduces skew by
distributing a large country across its series, and replaces a distinct count with a plain count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.catalog import GDP, GROWTH, POPULATION
from macropanel.functions.numbers import stored_percent
from macropanel.operators.reshape import value_if_indicator
from macropanel.operators.series import get_latest_rows
from macropanel.schemas import PANEL_KEY, SERIES_KEY

LATEST_ROW_COLUMNS = [*PANEL_KEY, "country_name", "value"]
HEADLINE_INDICATORS = {"gdp": GDP, "population": POPULATION, "growth": GROWTH}
MEASURES = ["total_indicators", "latest_gdp", "latest_population", "avg_gdp_growth"]


def get_latest_rows_per_name(panel: DataFrame) -> DataFrame:
    """Return the latest row per series and country name, even if its value is null.

    Grouping by name leaves only numeric columns to aggregate, so Spark uses a hash aggregate instead of a sort.
    """
    return get_latest_rows(
        panel.select(*LATEST_ROW_COLUMNS), [*SERIES_KEY, "country_name"]
    )


def aggregate_headline_metrics(
    latest_rows: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the series count (``indicators``), ``gdp``, ``population`` and ``growth`` per country."""
    headline_aggs = [
        F.max(value_if_indicator(code)).alias(name)
        for name, code in HEADLINE_INDICATORS.items()
    ]
    return latest_rows.groupBy("country_code").agg(
        F.count("*").alias("indicators"), *headline_aggs, *extra_aggs
    )


def rounded_population() -> Column:
    return F.round("population").cast("bigint").alias("latest_population")


def country_summary(panel: DataFrame) -> DataFrame:
    """Return one row per country code, using the latest year's name so that a rename can't split a country.

    ``avg_gdp_growth`` holds the latest growth value, matching the stored table's definition.
    """
    return aggregate_headline_metrics(
        get_latest_rows(get_latest_rows_per_name(panel)), _latest_country_name()
    ).select(*_summary_columns())


def build_summary_timeline(latest_rows: DataFrame) -> DataFrame:
    """Compute point-in-time summaries of an incrementally loaded table in a single pass.

    ``latest_rows`` holds the latest row per series from the stored table (null ``run_at``) and from
    each run merged into it. ``summarised_at`` is the timestamp of the first summary to include a row.
    The result has one row per country and timestamp with new input, with that timestamp as ``run_at``.
    All rows of a country use the name from its first summary.
    """
    # A later run overwrites a key's value, but keeps the name that the key was inserted with.
    per_series = latest_rows.groupBy(*SERIES_KEY, "summarised_at").agg(
        F.max("year").alias("year"),
        F.max(F.struct("year", "run_at", "value")).alias("value"),
        F.min_by("country_name", F.struct(F.bitwise_not("year"), "run_at")).alias(
            "country_name"
        ),
    )
    is_new = (
        F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("summarised_at"))
        == 1
    )
    country_updates = (
        per_series.withColumn("is_new", is_new)
        .groupBy("country_code", "summarised_at")
        .agg(
            F.count_if("is_new").alias("indicators"),
            *[
                F.max(value_if_indicator(code)).alias(name)
                for name, code in HEADLINE_INDICATORS.items()
            ],
            _latest_country_name(),
        )
    )
    cumulative_window = Window.partitionBy("country_code").orderBy("summarised_at")
    cumulative_metrics = country_updates.withColumns(
        {
            "country_name": F.first("country_name").over(cumulative_window),
            "indicators": F.sum("indicators").over(cumulative_window),
            **{
                name: F.max(name).over(cumulative_window)["value"]
                for name in HEADLINE_INDICATORS
            },
        }
    )
    return cumulative_metrics.select(
        F.col("summarised_at").alias("run_at"), *_summary_columns()
    )


def _latest_country_name() -> Column:
    return F.max(F.struct("year", "country_name"))["country_name"].alias("country_name")


def _summary_columns() -> list[Column | str]:
    return [
        "country_code",
        "country_name",
        F.col("indicators").cast("int").alias("total_indicators"),
        F.col("gdp").alias("latest_gdp"),
        rounded_population(),
        stored_percent(F.col("growth")).alias("avg_gdp_growth"),
    ]

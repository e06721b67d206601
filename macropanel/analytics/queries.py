"""Entry points that run each report on the panel stored in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.analytics import correlations, economies, mirrors, rankings, trends
from macropanel.catalog import GDP
from macropanel.operators import reshape, series, summary
from macropanel.sources.tables import read_continents, read_indicators, read_panel


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's indicator count and latest GDP, population and growth."""
    return summary.country_summary(read_panel(spark, data_dir))


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GDP of IND and CHN, latest year first."""
    return economies.compare_countries(
        read_panel(spark, data_dir), GDP, {"gdp_ind": "IND", "gdp_chn": "CHN"}
    )


def top_growth(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 31)
) -> DataFrame:
    """Return the top three countries by mean growth, starting ten years before ``as_of``."""
    return economies.get_fastest_growing_countries(read_panel(spark, data_dir), as_of)


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports minus imports as a percentage of GDP for the panel's latest year."""
    return economies.trade_balance(read_panel(spark, data_dir))


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade balance and openness per country and year, including the balance in dollars."""
    return economies.trade_history(read_panel(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each series, flagging whether it is from the panel's latest year."""
    panel = read_panel(spark, data_dir)
    return series.get_latest_rows(panel).withColumn(
        "is_current", F.col("year") == reshape.max_year_subquery(panel)
    )


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the eight main indicators into columns, with one row per country and year."""
    return reshape.pivot_indicators(
        read_panel(spark, data_dir), economies.MAIN_INDICATORS
    )


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean growth, inflation and unemployment per country and reporting period."""
    return economies.period_profile(read_panel(spark, data_dir))


def per_capita_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each value per 1,000 residents, using the latest population available as of its year."""
    return economies.normalise_per_thousand_residents(read_panel(spark, data_dir))


def continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GDP, population and GDP-weighted growth by year, per continent and overall."""
    return economies.continent_rollup(
        read_panel(spark, data_dir), read_continents(spark, data_dir)
    )


def recession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's periods of negative GDP growth and their severity."""
    return economies.find_recession_spells(read_panel(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing years in each series with forward-filled and interpolated values."""
    return trends.fill_gaps(read_panel(spark, data_dir))


def compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' compound annual growth rate between its first and last values."""
    return trends.compound_growth(read_panel(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year rolling mean and standard deviation of each series."""
    return trends.compute_rolling_stats(read_panel(spark, data_dir))


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each series to 2010 = 100 so that countries of different sizes can be compared."""
    return trends.rebased_index(read_panel(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series three years ahead from its linear trend."""
    return trends.forecast_linear_trend(read_panel(spark, data_dir))


def country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries per indicator and year, with the year-over-year change in rank."""
    return rankings.rank_countries(read_panel(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three countries with the largest absolute percent change per indicator and year."""
    return rankings.top_movers(read_panel(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles across countries per indicator and year."""
    return rankings.value_distribution(read_panel(spark, data_dir))


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted Gini coefficient of GDP per capita across countries, per year."""
    return rankings.income_inequality(read_panel(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of tracked indicators."""
    return correlations.compute_indicator_correlations(
        read_panel(spark, data_dir), read_indicators(spark, data_dir)
    )


def mirrored_indicator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indicators that publish the same data under different codes."""
    return mirrors.find_duplicate_indicator_groups(read_panel(spark, data_dir))

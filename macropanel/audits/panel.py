"""Data quality checks for the stored panel: gaps, stale and frozen series, outliers and inconsistent labels."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.catalog import GDP, GDP_PER_HEAD, POPULATION, TRACKED_YEARS
from macropanel.functions.numbers import percent_change, ratio
from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import pivot_indicators
from macropanel.schemas import COUNTRY_YEAR_KEY, PANEL_KEY, SERIES_KEY
from macropanel.scratch import checkpoint_rows
from macropanel.sources.selection import request_grid


def catalog_coverage(
    panel: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    years: tuple[int, int] = TRACKED_YEARS,
) -> DataFrame:
    """Report year coverage and missing years for each catalog country and indicator."""
    stored_years = (
        drop_null_values(panel)
        .filter(F.col("year").between(*years))
        .transform(
            lookup, indicators.select("indicator_code"), ["indicator_code"], "left_semi"
        )
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set("year").alias("years"))
    )
    present_years = F.coalesce("years", F.array().cast("array<int>"))
    return (
        request_grid(countries, indicators, years)
        .join(stored_years, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            F.size(present_years).alias("years_present"),
            F.array_min(present_years).alias("first_year"),
            F.array_max(present_years).alias("last_year"),
            F.array_except(
                F.sequence(F.lit(years[0]), F.lit(years[1])), present_years
            ).alias("missing_years"),
        )
    )


def stale_series(panel: DataFrame, min_years_behind: int = 2) -> DataFrame:
    """Find series that lag the indicator's latest year across all countries by at least ``min_years_behind``."""
    series_latest = checkpoint_rows(
        drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("year").alias("latest_year"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )
    indicator_latest = series_latest.groupBy("indicator_code").agg(
        F.max("latest_year").alias("indicator_year")
    )
    return (
        lookup(
            series_latest,
            checkpoint_rows(indicator_latest),
            ["indicator_code"],
            "inner",
        )
        .withColumn("years_behind", F.col("indicator_year") - F.col("latest_year"))
        .filter(F.col("years_behind") >= min_years_behind)
        .select(
            *SERIES_KEY,
            "latest_year",
            "indicator_year",
            "years_behind",
            "last_extracted_at",
        )
    )


def label_variants(panel: DataFrame) -> DataFrame:
    """List the name variants of each country or indicator code stored under multiple names."""
    labels = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_code").alias("code"),
            F.col(f"{kind}_name").alias("name"),
        )
        for kind in ("country", "indicator")
    ]
    name_stats = checkpoint_rows(
        panel.select(F.inline(F.array(*labels)), "year")
        .groupBy("kind", "code", "name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    multi_name_codes = (
        name_stats.groupBy("kind", "code").count().filter(F.col("count") > 1)
    )
    return lookup(
        name_stats, checkpoint_rows(multi_name_codes), ["kind", "code"], "left_semi"
    )


def find_per_capita_mismatches(
    panel: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find country-years where reported GDP per capita differs from GDP / population beyond the relative tolerance."""
    pivoted = pivot_indicators(
        panel, {"gdp": GDP, "population": POPULATION, "reported": GDP_PER_HEAD}
    )
    gdp = F.col("gdp")
    population = F.col("population")
    reported = F.col("reported")
    # Compare as decimals so the boundary is exact. A product that overflows far exceeds any GDP, so it is a mismatch.
    within_tolerance = F.try_multiply(reported, population).between(
        gdp * F.lit(1 - tolerance), gdp * F.lit(1 + tolerance)
    )
    implied = ratio(gdp, population)
    return pivoted.filter(
        (gdp > 0)
        & (population > 0)
        & reported.isNotNull()
        & ~within_tolerance.eqNullSafe(True)
    ).select(
        *COUNTRY_YEAR_KEY,
        "reported",
        implied.alias("implied"),
        percent_change(reported, implied).alias("gap_pct"),
    )


def find_series_outliers(
    panel: DataFrame, min_values: int = 8, threshold: int = 10
) -> DataFrame:
    """Find values more than ``threshold`` median absolute deviations (MAD) from their series' median.

    A series has one value per year, so it is small enough to sort as an array. Detection uses decimal arithmetic.
    """
    median, mad = F.col("series_median"), F.col("mad")
    return (
        drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "value")).alias("points"))
        .filter(F.size("points") >= min_values)
        .withColumn("sorted", F.sort_array("points.value"))
        .withColumn("series_median", _median_of_sorted(F.col("sorted")))
        .withColumn(
            "distances",
            F.sort_array(F.transform("sorted", lambda value: F.abs(value - median))),
        )
        .withColumn("mad", _median_of_sorted(F.col("distances")))
        .select(
            *SERIES_KEY,
            median,
            mad,
            F.inline(
                F.filter(
                    "points",
                    lambda point: (mad > 0)
                    & (F.abs(point["value"] - median) > threshold * mad),
                )
            ),
        )
        .select(
            *PANEL_KEY,
            "value",
            median.cast("double"),
            mad.cast("double"),
            ratio(F.col("value") - median, mad).alias("score"),
        )
    )


def frozen_series(panel: DataFrame, min_years: int = 5) -> DataFrame:
    """Find runs of at least ``min_years`` consecutive years in which a series repeats the same non-zero value."""
    # Gaps and islands: for equal values sorted by year, year minus row number is constant only across consecutive years.
    island_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("value", "year")
    )
    return (
        panel.filter(F.col("value") != 0)
        .withColumn("stretch", island_id)
        .groupBy(*SERIES_KEY, "value", "stretch")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.count("*").alias("years"),
        )
        .filter(F.col("years") >= min_years)
        .select(
            *SERIES_KEY, "start_year", "end_year", F.col("years").cast("int"), "value"
        )
    )


def _median_of_sorted(sorted_array: Column) -> Column:
    """Return the exact median of a sorted array of decimals."""
    size = F.size(sorted_array)
    return (
        F.get(sorted_array, F.shiftright(size - 1, 1))
        + F.get(sorted_array, F.shiftright(size, 1))
    ) * F.lit(Decimal("0.5"))

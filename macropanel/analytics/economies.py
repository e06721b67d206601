"""Reports on the main indicators: GDP, growth, population and trade."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel import catalog
from macropanel.catalog import (
    EXPORTS,
    GDP,
    GROWTH,
    IMPORTS,
    INFLATION,
    POPULATION,
    UNEMPLOYMENT,
)
from macropanel.functions.numbers import ratio
from macropanel.operators.cleaning import with_continent
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import (
    max_year_subquery,
    slice_panel,
    value_if_indicator,
    filter_indicator_values,
    pivot_indicators,
)
from macropanel.operators.series import series_window, next_year_value
from macropanel.schemas import COUNTRY_YEAR_KEY
from macropanel.scratch import checkpoint_rows

MAIN_INDICATORS = {
    "gdp": GDP,
    "gdp_per_head": catalog.GDP_PER_HEAD,
    "growth": GROWTH,
    "population": POPULATION,
    "inflation": INFLATION,
    "unemployment": UNEMPLOYMENT,
    "exports_pct": EXPORTS,
    "imports_pct": IMPORTS,
}


def compare_countries(
    panel: DataFrame, indicator: str, countries: Mapping[str, str]
) -> DataFrame:
    """Pivot an indicator by country, latest year first. ``countries`` maps output column names to country codes."""
    country = F.col("country_code")
    value = F.col("value")
    country_columns = [
        F.max(F.when(country == code, value)).alias(name)
        for name, code in countries.items()
    ]
    indicator_rows = slice_panel(
        panel, countries=countries.values(), indicators=[indicator]
    )
    return indicator_rows.groupBy("year").agg(*country_columns).orderBy(F.desc("year"))


def mean_growth(
    panel: DataFrame, as_of: date | None = None, years: int = 10
) -> DataFrame:
    """Compute mean growth per stored country name, starting ``years`` years before ``as_of`` (default: today)."""
    growth_rows = slice_panel(
        panel, indicators=[GROWTH], first_year=(as_of or date.today()).year - years
    )
    return growth_rows.groupBy("country_name").agg(
        F.avg("value").alias("avg_gdp_growth")
    )


def get_fastest_growing_countries(
    panel: DataFrame, as_of: date | None = None, years: int = 10, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` countries by :func:`mean_growth`, breaking ties by name."""
    return (
        mean_growth(panel, as_of, years)
        .orderBy(F.desc_nulls_last("avg_gdp_growth"), "country_name")
        .limit(top_n)
    )


def join_exports_and_imports(panel: DataFrame) -> DataFrame:
    """Inner join export and import shares of GDP on country and year."""
    exports = slice_panel(panel, indicators=[EXPORTS])
    imports = slice_panel(panel, indicators=[IMPORTS])
    return exports.select(
        *COUNTRY_YEAR_KEY, "country_name", F.col("value").alias("exports_pct_gdp")
    ).join(
        imports.select(*COUNTRY_YEAR_KEY, F.col("value").alias("imports_pct_gdp")),
        COUNTRY_YEAR_KEY,
    )


def trade_balance(panel: DataFrame) -> DataFrame:
    """Compute exports minus imports as a percentage of GDP, largest surplus first.

    Uses the latest year in the whole panel, so the result is empty if that year has no trade data yet.
    """
    return (
        join_exports_and_imports(
            panel.filter(F.col("year") == max_year_subquery(panel))
        )
        .drop("year")
        .withColumn(
            "trade_balance", F.col("exports_pct_gdp") - F.col("imports_pct_gdp")
        )
        .orderBy(F.desc_nulls_last("trade_balance"))
    )


def trade_history(panel: DataFrame) -> DataFrame:
    """Compute trade balance and openness per country and year, plus the dollar balance and its running total."""
    exports = F.col("exports")
    imports = F.col("imports")
    return (
        pivot_indicators(panel, {"exports": EXPORTS, "imports": IMPORTS, "gdp": GDP})
        .dropna(subset=["exports", "imports"])
        .withColumns(
            {"balance_pct": exports - imports, "openness_pct": exports + imports}
        )
        .withColumn(
            "balance_dollars",
            F.col("balance_pct").cast("double") / 100 * F.col("gdp").cast("double"),
        )
        .withColumn(
            "running_dollars",
            F.sum("balance_dollars").over(series_window(["country_code"])),
        )
        .drop("exports", "imports", "gdp")
    )


def period_profile(panel: DataFrame) -> DataFrame:
    """Compute mean growth, inflation and unemployment per country and stored period.

    Older loads wrote the string 'nan' for years outside all periods; it is treated as null.
    """
    metric_codes = {
        "avg_growth": GROWTH,
        "avg_inflation": INFLATION,
        "avg_unemployment": UNEMPLOYMENT,
    }
    return (
        panel.groupBy(
            "country_code",
            F.nullif("period", F.lit("nan")).alias("period"),
            "indicator_code",
        )
        .agg(
            F.avg(
                F.when(
                    F.col("indicator_code").isin(*metric_codes.values()), F.col("value")
                )
            ).alias("value")
        )
        .groupBy("country_code", "period")
        .agg(
            F.count("*").cast("int").alias("indicator_count"),
            *[
                F.max(value_if_indicator(code)).alias(name)
                for name, code in metric_codes.items()
            ],
        )
    )


def continent_rollup(panel: DataFrame, continents: DataFrame) -> DataFrame:
    """Aggregate GDP, population and GDP-weighted growth by year, per continent and overall."""
    gdp = F.col("gdp").cast("double")
    growth = F.col("growth").cast("double")
    country_years = pivot_indicators(
        panel, {"gdp": GDP, "population": POPULATION, "growth": GROWTH}
    ).filter((F.col("gdp") > 0) & (F.col("population") > 0))
    totals = (
        with_continent(country_years, continents)
        .groupingSets([["year", "continent"], ["year"]], "year", "continent")
        .agg(
            F.when(F.grouping("continent") == 1, "all")
            .otherwise("continent")
            .alias("level"),
            F.count("*").cast("int").alias("country_count"),
            F.sum("gdp").cast("decimal(38,2)").alias("total_gdp"),
            F.sum("population").cast("decimal(38,2)").alias("total_population"),
            ratio(F.sum(gdp * growth), F.sum(F.when(growth.isNotNull(), gdp))).alias(
                "weighted_growth"
            ),
        )
    )
    gdp_share = ratio(
        F.col("total_gdp"), F.max("total_gdp").over(Window.partitionBy("year"))
    )
    return totals.withColumn("gdp_share", gdp_share).select(
        "year",
        "level",
        "continent",
        "country_count",
        "total_gdp",
        "total_population",
        "gdp_share",
        "weighted_growth",
    )


def find_recession_spells(panel: DataFrame) -> DataFrame:
    """Find runs of consecutive negative-growth years per country, with their severity and the next year's growth."""
    country_key = ["country_code"]
    return (
        filter_indicator_values(panel, GROWTH)
        .withColumn("next_growth", next_year_value("value", country_key))
        .filter(F.col("value") < 0)
        .withColumn(
            "spell", F.col("year") - F.row_number().over(series_window(country_key))
        )
        .groupBy("country_code", "spell")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.min("value").alias("worst_growth"),
            ((F.product(1 + F.col("value").cast("double") / 100) - 1) * 100).alias(
                "total_change_pct"
            ),
            F.max_by("next_growth", "year").alias("next_growth"),
        )
        .drop("spell")
    )


def normalise_per_thousand_residents(panel: DataFrame) -> DataFrame:
    """Express each value per 1,000 residents, using the latest population available as of its year.

    Population is forward-filled in a lookup table with one row per country and year, then joined
    to the values. This avoids sorting a large country's rows or shuffling them into one partition.
    """
    is_population = F.col("indicator_code") == POPULATION
    census = F.when(
        F.col("population").isNotNull(),
        F.struct(F.col("year").alias("population_year"), "population"),
    )
    population_lookup = checkpoint_rows(
        panel.groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.max(F.when(is_population & (F.col("value") > 0), F.col("value"))).alias(
                "population"
            )
        )
        .select(
            *COUNTRY_YEAR_KEY,
            F.last(census, ignorenulls=True)
            .over(series_window(["country_code"]))
            .alias("census"),
        )
        .select(*COUNTRY_YEAR_KEY, "census.*")
    )
    return lookup(
        panel.filter(~is_population & F.col("value").isNotNull()),
        population_lookup,
        COUNTRY_YEAR_KEY,
    ).select(
        "country_code",
        "indicator_code",
        "year",
        "population_year",
        ratio(1000 * F.col("value").cast("double"), F.col("population")).alias(
            "per_1000"
        ),
    )

"""Cross-country rankings and distributions, computed without sorting all countries in a single task."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.catalog import GDP_PER_HEAD, POPULATION
from macropanel.functions.numbers import ratio
from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.ordering import top_n_per_group, with_running_totals
from macropanel.operators.reshape import pivot_indicators
from macropanel.operators.series import previous_year_value, yearly_changes
from macropanel.schemas import PANEL_KEY
from macropanel.scratch import checkpoint_rows

RANK_PARTITION_COLUMNS = ["indicator_code", "year"]
QUARTILES = {"p25": Decimal("0.25"), "p50": Decimal("0.5"), "p75": Decimal("0.75")}


def rank_countries(panel: DataFrame) -> DataFrame:
    """Rank countries by descending value per indicator and year, with the year-over-year change in rank."""
    values = drop_null_values(panel).select(
        *PANEL_KEY, "value", (-F.col("value")).alias("descending")
    )
    return (
        with_running_totals(
            values, RANK_PARTITION_COLUMNS, ["descending"], {"peers": F.lit(1)}
        )
        .select(
            *PANEL_KEY,
            "value",
            (F.col("peers_before") + 1).cast("int").alias("value_rank"),
            F.col("peers_total").cast("int").alias("peer_count"),
        )
        .withColumn(
            "places_gained", previous_year_value("value_rank") - F.col("value_rank")
        )
    )


def top_movers(panel: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` countries by absolute percent change per indicator and year."""
    changes = yearly_changes(drop_null_values(panel)).withColumn(
        "size", F.round(F.abs("yoy_change"), 6)
    )
    movers = top_n_per_group(
        changes, RANK_PARTITION_COLUMNS, [F.desc("size"), "country_code"], top_n
    )
    return movers.select(*RANK_PARTITION_COLUMNS, "place", "country_code", "yoy_change")


def value_distribution(panel: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles across countries per indicator and year."""
    values = drop_null_values(panel).select(*RANK_PARTITION_COLUMNS, "value")
    return (
        with_running_totals(
            values, RANK_PARTITION_COLUMNS, ["value"], {"values": F.lit(1)}
        )
        .groupBy(*RANK_PARTITION_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("country_count"),
            F.min("value").alias("min_value"),
            *[
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").alias("max_value"),
        )
    )


def income_inequality(panel: DataFrame) -> DataFrame:
    """Compute the population-weighted Gini coefficient of GDP per capita across countries, per year.

    In the sum of pairwise income differences, each income is added once per person with a lower income
    and subtracted once per person with a higher one. Running totals give these counts without a self-join.
    """
    income = F.col("income")
    population = F.col("people")
    income_levels = checkpoint_rows(
        pivot_indicators(panel, {"income": GDP_PER_HEAD, "people": POPULATION})
        .filter((income > 0) & (population > 0))
        .groupBy("year", "income")
        .agg(F.sum(population).alias("people"), F.count("*").alias("countries"))
    )
    pop_below = F.col("people_before")
    pop_above = F.col("people_total") - pop_below - population
    group_income = population.cast("double") * income.cast("double")
    return (
        with_running_totals(income_levels, ["year"], ["income"], {"people": population})
        .groupBy("year")
        .agg(
            F.sum("countries").cast("int").alias("country_count"),
            ratio(F.sum(group_income), F.sum(population)).alias("mean_income"),
            ratio(
                F.sum(
                    group_income * ratio(pop_below - pop_above, F.col("people_total"))
                ),
                F.sum(group_income),
            ).alias("gini"),
        )
    )


def _interpolate_quantile(probability: Decimal) -> Column:
    """Interpolate between the two sorted values around position ``probability * (n - 1)``."""
    numerator, denominator = probability.as_integer_ratio()
    # The value at sorted index k is the largest value with at most k values before it.
    scaled_offset = (
        F.col("values_before") * denominator - (F.col("values_total") - 1) * numerator
    )
    lower_value = F.max(F.when(scaled_offset <= 0, F.col("value")))
    upper_value = F.max(F.when(scaled_offset < denominator, F.col("value")))
    remainder = ((F.count("*") - 1) * numerator % denominator).cast("int")
    return ratio(
        lower_value * (denominator - remainder) + upper_value * remainder,
        F.lit(denominator),
    )

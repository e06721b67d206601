"""Imputation of missing values from the series itself and from other countries' values in the same year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.catalog import EXPORTS, GROWTH, IMPORTS, TRACKED_YEARS, UNEMPLOYMENT
from macropanel.functions.numbers import ratio
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import filter_indicator_values
from macropanel.operators.series import interpolate_from_neighbours
from macropanel.schemas import PANEL_KEY, SERIES_KEY
from macropanel.scratch import checkpoint_rows

IMPUTED_INDICATORS = (GROWTH, UNEMPLOYMENT, EXPORTS, IMPORTS)
# Pseudo-count of countries with zero deviation, which shrinks the year effect of sparsely reported years.
PRIOR_COUNTRIES = 5
# Summation order is nondeterministic; rounding hides the floating-point noise.
ROUNDING_DIGITS = 8


def impute(observed_df: DataFrame, years: tuple[int, int] = TRACKED_YEARS) -> DataFrame:
    """Return an ``estimate`` for each year in the ``years`` range that is missing from a series in ``observed_df``.

    The estimate is the sum of the series' level, the year effect common to all countries, and a fraction
    of the neighbouring years' deviation from the level. That fraction is fitted per indicator by
    leave-one-out prediction of the observed values.
    """
    value = F.col("value")
    window = Window.partitionBy(*SERIES_KEY)
    observed_df = observed_df.select(*PANEL_KEY, value.cast("double"))
    year_effects = checkpoint_rows(
        observed_df.withColumn("offset", value - F.avg(value).over(window))
        .groupBy("indicator_code", "year")
        .agg((F.sum("offset") / (F.count("*") + PRIOR_COUNTRIES)).alias("shock"))
    )
    missing = F.array_except(
        F.sequence(F.lit(years[0]), F.lit(years[1])), F.collect_list("year")
    )
    gaps = (
        observed_df.groupBy(*SERIES_KEY)
        .agg(missing.alias("years"))
        .select(*SERIES_KEY, F.explode("years").alias("year"))
    )

    adjusted = F.col("own")
    n_other_years = F.count(adjusted).over(window) - adjusted.isNotNull().cast("int")
    components = checkpoint_rows(
        lookup(
            observed_df.unionByName(gaps, allowMissingColumns=True),
            year_effects,
            ["indicator_code", "year"],
        )
        .fillna(0, ["shock"])
        .withColumn("own", value - F.col("shock"))
        .withColumn(
            "level",
            ratio(
                F.sum(adjusted).over(window) - F.coalesce(adjusted, F.lit(0)),
                n_other_years,
            ),
        )
        .withColumn("swing", interpolate_from_neighbours("own") - F.col("level"))
    )
    deviation = F.col("swing")
    coefficients = checkpoint_rows(
        components.filter(adjusted.isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.coalesce(
                ratio(
                    F.sum(deviation * (adjusted - F.col("level"))),
                    F.sum(deviation * deviation),
                ),
                F.lit(1),
            ).alias("share")
        )
    )
    estimate = F.col("level") + F.col("shock") + F.col("share") * deviation
    return lookup(
        components.filter(adjusted.isNull()), coefficients, ["indicator_code"]
    ).select(*PANEL_KEY, F.round(estimate, ROUNDING_DIGITS).alias("estimate"))


def impute_with_holdout(
    panel: DataFrame, indicators: Sequence[str] = IMPUTED_INDICATORS
) -> DataFrame:
    """Impute the missing values and a 10% holdout set, whose ``actual`` values allow accuracy to be measured."""
    values = filter_indicator_values(panel, *indicators).select(*PANEL_KEY, "value")
    holdout_df = values.filter(_is_held_out()).withColumnRenamed("value", "actual")
    return (
        impute(values.filter(~_is_held_out()))
        .join(holdout_df, PANEL_KEY, "left")
        .select(*PANEL_KEY, "actual", "estimate")
    )


def _is_held_out() -> Column:
    """Flag every tenth year of each country, offset by the sum of the code points in its country code."""
    offset = F.aggregate(
        F.split("country_code", ""), F.lit(0), lambda acc, char: acc + F.ascii(char)
    )
    return (F.col("year") + offset) % 10 == 0

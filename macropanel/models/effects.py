"""Two-way (country and year) fixed effects, fitted by exact least squares even on an unbalanced panel."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.catalog import GROWTH, INFLATION, UNEMPLOYMENT
from macropanel.operators.reshape import filter_indicator_values
from macropanel.schemas import PANEL_KEY, SERIES_KEY
from macropanel.scratch import checkpoint_rows


def fit_country_year_effects(
    panel: DataFrame, indicators: Sequence[str] = (GROWTH, INFLATION, UNEMPLOYMENT)
) -> DataFrame:
    """Decompose each value into ``fitted`` (country effect plus year effect) and ``residual``.

    Given the year effects, a country effect is just a mean. Substituting it into the normal equations leaves
    one equation per year, regardless of the number of countries; Spark aggregates them in a single pass.
    """
    window = Window.partitionBy(*SERIES_KEY)
    rows = checkpoint_rows(
        filter_indicator_values(panel, *indicators).select(
            *PANEL_KEY, F.col("value").cast("double")
        )
    )
    fitted = F.col("shock") + F.avg(F.col("value") - F.col("shock")).over(window)
    return (
        rows.withColumn("shock", _solve_year_effects(rows))
        .withColumn("fitted", fitted)
        .select(
            *PANEL_KEY, "fitted", (F.col("value") - F.col("fitted")).alias("residual")
        )
    )


def _solve_year_effects(rows: DataFrame) -> Column:
    """Solve for the year effects and return them as an expression of a row's indicator and year."""
    years = sorted(rows.agg(F.collect_set("year")).first()[0])
    window = Window.partitionBy(*SERIES_KEY)
    # The weight of each year in the mean of the row's series, summed over rows.
    year_weights = [
        F.sum(F.array_contains("years", year).cast("int") / F.size("years"))
        for year in years
    ]
    equations = (
        rows.withColumns(
            {
                "years": F.collect_list("year").over(window),
                "mean": F.avg("value").over(window),
            }
        )
        .groupBy("indicator_code", "year")
        .agg(
            F.count("*").alias("values"),
            F.sum(F.col("value") - F.col("mean")).alias("excess"),
            F.array(*year_weights).alias("pulls"),
        )
        .collect()
    )
    year_effect = F.lit(0.0)
    for indicator, indicator_equations in groupby(
        sorted(equations), key=lambda equation: equation.indicator_code
    ):
        matrix = np.zeros((len(years), len(years)))
        rhs = np.zeros(len(years))
        for equation in indicator_equations:
            year_index = years.index(equation.year)
            matrix[year_index] -= equation.pulls
            matrix[year_index, year_index] += equation["values"]
            rhs[year_index] = equation.excess
        # Year effects are identified only up to a constant per connected set of years; all solutions give the same fit.
        solution = np.linalg.lstsq(matrix, rhs, rcond=1e-11)[0]
        effects_by_year = F.map_from_arrays(F.lit(years), F.lit(solution.tolist()))
        year_effect = F.when(
            F.col("indicator_code") == indicator, effects_by_year[F.col("year")]
        ).otherwise(year_effect)
    return year_effect

"""Decomposition of GDP into trend and output gap using the Hodrick-Prescott filter."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.catalog import GDP
from macropanel.operators.reshape import filter_indicator_values
from macropanel.operators.series import series_window


def compute_output_gap(
    panel: DataFrame, smoothing: float = 100.0, min_years: int = 5
) -> DataFrame:
    """Compute trend GDP and the output gap in percent for each segment of consecutive years with positive GDP.

    Each segment has one value per year and is collected into a single array.
    """

    @F.pandas_udf("array<double>")
    def extract_cycles(segments: pd.Series) -> pd.Series:
        return _detrend(segments, smoothing)

    segments = (
        filter_indicator_values(panel, GDP)
        .where(F.col("value") > 0)
        .withColumn(
            "stretch",
            F.col("year") - F.row_number().over(series_window(["country_code"])),
        )
        .groupBy("country_code", "stretch")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("year", F.log("value").alias("log_gdp")))
            ).alias("point")
        )
        .where(F.size("point") >= min_years)
        .withColumn("cycle", extract_cycles("point.log_gdp"))
    )
    return segments.select(
        "country_code", F.inline(F.arrays_zip("point", "cycle"))
    ).select(
        "country_code",
        "point.year",
        F.exp(F.col("point.log_gdp") - F.col("cycle")).alias("trend_gdp"),
        (100 * F.col("cycle")).alias("gap_pct"),
    )


def _detrend(segments: pd.Series, smoothing: float) -> pd.Series:
    """Subtract the trend from each array. Arrays of equal length share a matrix, so they are solved together."""
    cycles = {}
    for length, batch in segments.groupby(segments.map(len)):
        second_diff = np.diff(np.eye(length), 2, axis=0)
        penalty = smoothing * second_diff.T @ second_diff
        solution = np.linalg.solve(
            np.eye(length) + penalty, penalty @ np.stack(batch.tolist(), axis=1)
        )
        cycles.update(zip(batch.index, solution.T.tolist()))
    return pd.Series(cycles, dtype=object).reindex(segments.index)

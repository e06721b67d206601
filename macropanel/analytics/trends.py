"""Time series analytics. Each series has one row per year, so window partitions are small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import ratio
from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.series import series_window
from macropanel.schemas import PANEL_KEY, SERIES_KEY


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Fill missing years between each series' first and last values by forward fill and linear interpolation."""
    observations = drop_null_values(panel).select(
        *SERIES_KEY,
        F.col("year").alias("known_year"),
        "value",
        F.lead("year").over(series_window()).alias("next_year"),
        F.lead("value").over(series_window()).alias("next_value"),
    )
    year = F.col("year")
    known_year = F.col("known_year")
    next_year = F.col("next_year")
    weighted_sum = F.col("value") * (next_year - year) + F.col("next_value") * (
        year - known_year
    )
    interpolated = ratio(weighted_sum, next_year - known_year)
    return observations.withColumn(
        "year", F.explode(F.sequence(known_year, F.coalesce(next_year - 1, known_year)))
    ).select(
        *PANEL_KEY,
        (year == known_year).alias("observed"),
        F.col("value").alias("carried"),
        F.when(year == known_year, F.col("value").cast("double"))
        .otherwise(interpolated)
        .alias("interpolated"),
    )


def compound_growth(panel: DataFrame) -> DataFrame:
    """Compute the CAGR between each series' first and last values; null unless both are positive."""
    first_value = F.col("first_value")
    last_value = F.col("last_value")
    year_span = F.col("last_year") - F.col("first_year")
    cagr_pct = (
        F.pow(ratio(last_value, first_value), ratio(F.lit(1), year_span)) - 1
    ) * 100
    return (
        drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("value", "year").alias("first_value"),
            F.max_by("value", "year").alias("last_value"),
        )
        .filter(year_span > 0)
        .withColumn("cagr_pct", F.when((first_value > 0) & (last_value > 0), cagr_pct))
    )


def compute_rolling_stats(panel: DataFrame, years: int = 5) -> DataFrame:
    """Compute the rolling mean and sample standard deviation over calendar years. Gaps reduce the sample size."""
    window = series_window().rangeBetween(1 - years, 0)
    # Subtract the current value before casting to double to preserve cent-level differences in values in the trillions.
    deltas = [
        F.when(
            F.lag("year", offset).over(series_window()) > F.col("year") - years,
            (F.lag("value", offset).over(series_window()) - F.col("value")).cast(
                "double"
            ),
        ).otherwise(0.0)
        for offset in range(1, years)
    ]
    window_stats = drop_null_values(panel).select(
        *PANEL_KEY,
        F.count("*").over(window).cast("int").alias("window_values"),
        F.avg("value").over(window).alias("moving_mean"),
        *[delta.alias(f"distance_{i}") for i, delta in enumerate(deltas)],
    )
    delta_columns = [f"distance_{i}" for i in range(len(deltas))]
    n = F.col("window_values")
    total = sum((F.col(name) for name in delta_columns), F.lit(0.0))
    sum_squares = sum((F.col(name) * F.col(name) for name in delta_columns), F.lit(0.0))
    return window_stats.withColumn(
        "moving_stddev", F.sqrt(ratio(sum_squares - total * total / n, n - 1))
    ).drop(*delta_columns)


def rebased_index(panel: DataFrame, base_year: int = 2010) -> DataFrame:
    """Rebase each series to 100 in ``base_year``. Series without a positive base value are dropped."""
    base_value = F.max(F.when(F.col("year") == base_year, F.col("value"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    return (
        drop_null_values(panel)
        .withColumn("base", base_value)
        .filter(F.col("base") > 0)
        .select(
            *PANEL_KEY,
            (100 * ratio(F.col("value"), F.col("base"))).alias("index_value"),
        )
    )


def forecast_linear_trend(
    panel: DataFrame, horizon: int = 3, min_points: int = 5
) -> DataFrame:
    """Fit a least-squares line to each series and extrapolate ``horizon`` years beyond its last value.

    The sums are exact decimals, so the fit doesn't depend on row order and a constant series has slope 0.
    """
    year = F.col("year").cast("bigint")
    regression_sums = (
        drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("points"),
            F.max("year").alias("last_year"),
            F.sum(year).alias("x"),
            F.sum(year * year).alias("xx"),
            F.sum("value").alias("y"),
            F.sum(F.col("year") * F.col("value")).alias("xy"),
        )
    )
    n = F.col("points")
    sum_x = F.col("x")
    sum_y = F.col("y")
    forecast = ratio(sum_y, n) + F.col("slope") * ratio(n * year - sum_x, n)
    return (
        regression_sums.filter(n >= min_points)
        .withColumn(
            "slope",
            ratio(n * F.col("xy") - sum_x * sum_y, n * F.col("xx") - sum_x * sum_x),
        )
        .withColumn(
            "year",
            F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)),
        )
        .select(*PANEL_KEY, "points", "slope", forecast.alias("forecast"))
    )

"""Individual steps run on the tables in a data directory, listed in pipeline order."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.analytics import economies
from macropanel.catalog import GROWTH, TRACKED_YEARS
from macropanel.functions.rules import is_invalid
from macropanel.operators import cleaning, quality, reshape, series
from macropanel.schemas import PANEL_KEY, PAGE_REQUEST_KEY, SERIES_KEY
from macropanel.scratch import resolve_output_dir
from macropanel.sources import responses
from macropanel.sources.response_files import raw_records
from macropanel.sources.tables import (
    read_continents,
    read_countries,
    read_indicators,
    read_observations,
    read_panel,
    read_responses,
)


def scan_fault_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response with its failure type, if any, and its record count."""
    outcomes = responses.outcomes(read_responses(spark, data_dir))
    return outcomes.select(
        "response_id", *PAGE_REQUEST_KEY, "failure", "records"
    ).distinct()


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all successful responses, including records with null values."""
    return raw_records(responses.deduplicate_responses(read_responses(spark, data_dir)))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every parseable record into an observation, regardless of other errors in its run."""
    return responses.select_observations(
        responses.explode_entries(
            responses.deduplicate_responses(read_responses(spark, data_dir))
        )
    )


def skip_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a null value; zero and NaN are kept."""
    return cleaning.drop_null_values(
        _read_deliveries(spark, data_dir, *PANEL_KEY, "value")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by run and key, keeping the first observation to arrive with a non-null value."""
    return cleaning.deduplicate_observations(read_observations(spark, data_dir)).select(
        "seq", "run_at", *PANEL_KEY, "value"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop NaN values from the deduplicated observations."""
    return cleaning.drop_missing(dedup_keep_first(spark, data_dir))


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the cleaned values to two decimal places."""
    return cleaning.round_values(drop_missing(spark, data_dir))


def derive_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the decade of each observation."""
    return cleaning.with_calendar(_read_deliveries(spark, data_dir, "year")).drop(
        "period"
    )


def bucket_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation to a reporting period."""
    return cleaning.with_calendar(_read_deliveries(spark, data_dir, "year")).drop(
        "decade"
    )


def enrich_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the continent of each observation; null for unmapped country codes."""
    return cleaning.with_continent(
        _read_deliveries(spark, data_dir, "country_code"),
        read_continents(spark, data_dir),
    )


def quality_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null country codes and null years among each run's cleaned rows."""
    return _count_violations(spark, data_dir).select(
        "run_at", "null_country", "null_year"
    )


def quality_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's cleaned rows dated before the minimum accepted year."""
    return _count_violations(spark, data_dir).select("run_at", "early_year")


def empty_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that extracted no values and therefore must not be loaded."""
    return (
        read_observations(spark, data_dir)
        .groupBy("run_at")
        .agg((F.count("value") == 0).alias("is_empty"))
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's extracted, duplicate and retained row counts, and the rule it violates, if any."""
    observations = read_observations(spark, data_dir)
    metrics = quality.compute_run_metrics(
        observations, cleaning.with_cleaning_flags(observations)
    )
    return metrics.select("run_at", "extracted", "duplicates", "kept", "broken_rule")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that satisfy the storage constraints, cast to the storage types."""
    return quality.conforming_rows(
        cleaning.drop_missing(read_observations(spark, data_dir))
    ).distinct()


def filter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored panel to the main indicators and tracked years."""
    first_year, last_year = TRACKED_YEARS
    main_indicators = economies.MAIN_INDICATORS.values()
    return reshape.slice_panel(
        read_panel(spark, data_dir),
        indicators=main_indicators,
        first_year=first_year,
        last_year=last_year,
    )


def filter_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored panel to its latest year."""
    panel = read_panel(spark, data_dir)
    return panel.filter(F.col("year") == reshape.max_year_subquery(panel))


def align_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exports and imports for every country and year that has both."""
    return economies.join_exports_and_imports(read_panel(spark, data_dir))


def count_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct indicators stored for each country."""
    indicator_count = F.count_distinct("indicator_code").alias("indicators")
    return read_panel(spark, data_dir).groupBy("country_code").agg(indicator_count)


def conditional_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean growth over all stored years; null if it has no growth data."""
    mean_growth = F.avg(reshape.value_if_indicator(GROWTH)).alias("mean_growth")
    return read_panel(spark, data_dir).groupBy("country_code").agg(mean_growth)


def group_average(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 31)
) -> DataFrame:
    """Compute mean growth over the last ten years per country name, the full input to the growth ranking."""
    return economies.mean_growth(read_panel(spark, data_dir), as_of)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored value's percent change from the previous available year; a change from zero is infinite."""
    changes = series.yearly_changes(
        cleaning.drop_null_values(read_panel(spark, data_dir)), on_zero_base="inf"
    )
    return changes.select(*PANEL_KEY, "value", "base_year", "yoy_change")


def _read_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_observations(spark, data_dir).select("seq", *columns).distinct()


def _count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = read_observations(spark, data_dir)
    return quality.compute_run_metrics(
        observations, cleaning.with_cleaning_flags(observations.filter(is_invalid()))
    )

"""Data quality audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.audits import extracts, panel, profiles, requests
from macropanel.schemas import PANEL_KEY
from macropanel.scratch import resolve_output_dir
from macropanel.sinks.store import Store
from macropanel.sources.responses import explode_entries, outcomes
from macropanel.sources.tables import (
    read_countries,
    read_indicators,
    read_observations,
    read_panel,
    read_responses,
)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed requests with the failure reason and whether the page was recovered in the same run."""
    return requests.failed_requests(_read_request_outcomes(spark, data_dir))


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages still missing from each run."""
    return requests.retry_plan(_read_request_outcomes(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of three or more consecutive failed requests within a run."""
    return requests.find_outage_episodes(_read_request_outcomes(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a run, with the retained value and whether the duplicates conflict."""
    return extracts.duplicate_conflicts(read_observations(spark, data_dir))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted country codes missing from the catalog and suggest a match by name."""
    return extracts.unknown_codes(
        read_observations(spark, data_dir), read_countries(spark, data_dir)
    )


def withdrawn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that the service now reports as missing. Loads never delete these."""
    return extracts.withdrawn_values(
        explode_entries(read_responses(spark, data_dir)), read_panel(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored and missing years for each tracked country and indicator."""
    return panel.catalog_coverage(
        read_panel(spark, data_dir),
        read_countries(spark, data_dir),
        read_indicators(spark, data_dir),
    )


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that lag other countries' data for the same indicator by two or more years."""
    return panel.stale_series(read_panel(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes stored under multiple names, which get split in reports that group by name."""
    return panel.label_variants(read_panel(spark, data_dir))


def per_capita_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported GDP per capita that differs from GDP divided by population by more than 5%."""
    return panel.find_per_capita_mismatches(read_panel(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as values reported in the wrong unit."""
    return panel.find_series_outliers(read_panel(spark, data_dir))


def frozen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values repeated for five or more years, a sign of forward-filled data."""
    return panel.frozen_series(read_panel(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries, indicators and series in the extracts for each year."""
    return profiles.estimate_coverage_by_year(read_observations(spark, data_dir))


def approx_key_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each run's keys and use the sketches to estimate growth in key cardinality."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    profiles.update_key_sketches(store, read_observations(spark, data_dir))
    return profiles.estimate_key_growth(store.read(profiles.KEY_SKETCHES))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each indicator's raw values."""
    return profiles.estimate_value_quantiles(read_observations(spark, data_dir))


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request latency percentiles per run and overall, for tuning timeouts."""
    return profiles.estimate_latency_percentiles(read_responses(spark, data_dir))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample a tenth of each indicator's series, in full, for spot checks against the source."""
    return profiles.sample_series(
        read_panel(spark, data_dir).select(*PANEL_KEY, "value")
    )


def _read_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(read_responses(spark, data_dir))

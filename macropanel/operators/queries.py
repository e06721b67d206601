"""Entry points that run the transform stage on the tables in a data directory.

Output tables are written under ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_number
from macropanel.functions.rules import fits_storage
from macropanel.operators import cleaning, quality, series
from macropanel.schemas import (
    OBSERVATIONS,
    RUN_PANEL_KEY,
    RUN_SERIES_KEY,
    STORED_VALUE_TYPE,
    ZERO_BASES,
    Table,
)
from macropanel.scratch import resolve_output_dir, staged
from macropanel.sinks.store import Store
from macropanel.sources.tables import read_continents, read_observations

CLEANING_RUNS = Table(
    "cleaning_runs",
    ["run_at"],
    {
        "run_at": "timestamp",
        "extracted": "bigint",
        "duplicates": "bigint",
        "kept": "bigint",
        "broken_rule": "string",
    },
)
CONFORMING_ROWS = Table(
    "conforming_rows", ["seq"], {**OBSERVATIONS.columns, "value": STORED_VALUE_TYPE}
)
NONCONFORMING_ROWS = Table("misfit_rows", ["seq"], OBSERVATIONS.columns)


def clean_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, round and add dimension columns to valid runs, and store metrics for every run."""
    observations = read_observations(spark, data_dir)
    flagged_rows = staged(cleaning.with_cleaning_flags(observations))
    store = Store(spark, resolve_output_dir(spark, output_dir))
    store.replace(
        {CLEANING_RUNS: quality.compute_run_metrics(observations, flagged_rows)}
    )
    rejected_runs = store.read(CLEANING_RUNS).filter(F.col("broken_rule").isNotNull())
    return cleaning.add_dimension_columns(
        quality.exclude_runs(cleaning.clean_observations(flagged_rows), rejected_runs),
        read_continents(spark, data_dir),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every quality rule in every run."""
    return quality.quality_report(read_observations(spark, data_dir))


def storage_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that fit the storage types, quarantine the rest, and return their field-level violations."""
    rows = cleaning.drop_missing(read_observations(spark, data_dir))
    store = Store(spark, resolve_output_dir(spark, output_dir))
    store.replace(
        {
            CONFORMING_ROWS: quality.conforming_rows(rows).distinct(),
            NONCONFORMING_ROWS: rows.filter(~fits_storage()).distinct(),
        }
    )
    return quality.find_storage_violations(store.read(NONCONFORMING_ROWS))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and names of every series in each valid run."""
    rows = _read_valid_series_rows(spark, data_dir).select(
        *RUN_SERIES_KEY,
        "country_name",
        "indicator_name",
        "year",
        "value",
        "extracted_at"
    )
    return cleaning.add_dimension_columns(
        series.get_latest_values(rows, RUN_SERIES_KEY), read_continents(spark, data_dir)
    )


def yoy_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute percent changes from the previous available year per valid run. Count and drop zero-base rows."""
    rows = _read_valid_series_rows(spark, data_dir).select(*RUN_PANEL_KEY, "value")
    changes = staged(series.with_changes(rows, RUN_SERIES_KEY))
    Store(spark, resolve_output_dir(spark, output_dir)).replace(
        {ZERO_BASES: series.count_zero_bases(changes)}
    )
    return changes.filter(is_number(F.col("yoy_change"))).drop("base")


def decade_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every series per decade in each valid run."""
    return series.decade_averages(
        _read_valid_series_rows(spark, data_dir), RUN_SERIES_KEY
    )


def _read_valid_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_valid_runs(read_observations(spark, data_dir)).filter(
        F.col("indicator_code").isNotNull()
    )

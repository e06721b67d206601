"""Export the tables in a data directory to databases, the Spark catalog and spreadsheets."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.catalog import GROWTH, INFLATION, TRACKED_COUNTRIES, TRACKED_YEARS
from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.reshape import slice_panel
from macropanel.operators.series import get_latest_rows
from macropanel.schemas import LATEST, MAIN, SERIES_KEY
from macropanel.scratch import checkpoint_rows, resolve_output_dir
from macropanel.sinks.catalog_table import save_as_table
from macropanel.sinks.spreadsheet import export_series, read_export
from macropanel.sinks.store import Store
from macropanel.sources.tables import (
    read_continents,
    read_countries,
    read_indicators,
    read_panel,
    read_responses,
)


def export_series_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = TRACKED_YEARS,
) -> DataFrame:
    """Export the panel as CSV with one row per series and one column per year, then read it back."""
    export_dir = resolve_output_dir(spark, output_dir)
    export_series(read_panel(spark, data_dir), export_dir, years)
    return read_export(spark, export_dir, years)


def stored_table_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "panel_snapshot",
    countries: Sequence[str] = tuple(code for code, _, _ in TRACKED_COUNTRIES),
    indicators: Sequence[str] = (GROWTH, INFLATION),
    first_year: int = 2010,
) -> DataFrame:
    """Save the full panel as a Spark catalog table and return it filtered by country, indicator and year."""
    table = save_as_table(
        read_panel(spark, data_dir),
        replace(MAIN, name=name),
        resolve_output_dir(spark, output_dir),
        cluster_by=["indicator_code", "country_code", "year"],
    )
    return slice_panel(
        table, countries=countries, indicators=indicators, first_year=first_year
    )

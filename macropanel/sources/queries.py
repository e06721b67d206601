"""Fetch and extraction queries over the tables in a data directory.

Jobs write their tables under ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from macropanel.catalog import TRACKED_YEARS
from macropanel.files import generate_unique_path
from macropanel.schemas import PANEL_KEY
from macropanel.scratch import resolve_output_dir
from macropanel.sinks.store import Store
from macropanel.sources import response_files, responses
from macropanel.sources.tables import (
    read_countries,
    read_indicators,
    read_observations,
    read_responses,
)

SERVICE_URL_CONF = "spark.macropanel.serviceUrl"
# A reserved domain that never resolves.
_PLACEHOLDER_SERVICE_URL = "https://statistics.invalid"


def extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each extraction run: failed requests, lost series, record counts, and whether it can be loaded."""
    return responses.extract_report(_read_entries(spark, data_dir))


def ingest_response_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write response bodies to text files and parse them into raw records. Malformed bodies are quarantined."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    landing_dir = generate_unique_path(f"{store.root}/bodies", "version")
    response_files.write_response_bodies(read_responses(spark, data_dir), landing_dir)
    bodies = response_files.read_bodies(spark, landing_dir)
    parsed = responses.materialize_parsed_responses(bodies)
    store.replace(
        {response_files.UNREADABLE_BODIES: response_files.unreadable_bodies(parsed)}
    )
    return response_files.raw_records(parsed)


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.explode_entries(
        responses.deduplicate_responses(read_responses(spark, data_dir))
    )

"""Run the streaming jobs by replaying the tables in a data directory.

Tables and checkpoints are written under ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.schemas import PANEL_KEY, MAIN, OBSERVATIONS, RESPONSES
from macropanel.scratch import resolve_output_dir
from macropanel.sinks.store import Store
from macropanel.sources.tables import read_continents, read_panel
from macropanel.streaming import extract, monitoring, series
from macropanel.streaming.landing import replay
from macropanel.streaming.refresh import refresh
from macropanel.streaming.sinks import append_rows, read_appended


def stream_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the main and derived tables as responses arrive, and return the final main table."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    continents = read_continents(spark, data_dir)
    panel = read_panel(spark, data_dir)
    replay(
        spark,
        data_dir,
        RESPONSES,
        store.root,
        lambda stream: refresh(stream, store, continents, panel),
    )
    return store.read(MAIN).select(*PANEL_KEY, "country_name", "value", "extracted_at")


def stream_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming responses into an append-only table, writing each record exactly once."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    replay(
        spark,
        data_dir,
        RESPONSES,
        store.root,
        lambda stream: extract.extract_stream(stream, store),
    )
    return store.read(extract.EXTRACTED).select(
        "response_id", "pos", "run_at", *PANEL_KEY, "value"
    )


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value of each series. Backfills of earlier years never overwrite it."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    replay(
        spark,
        data_dir,
        OBSERVATIONS,
        store.root,
        lambda stream: series.maintain_latest(stream, store),
    )
    return series.read_latest(store)


def stream_yoy_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update year-over-year changes as revisions and late data arrive."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    replay(
        spark,
        data_dir,
        OBSERVATIONS,
        store.root,
        lambda stream: series.maintain_changes(stream, store),
    )
    return series.read_changes(store)


def stream_country_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the country summary as observations stream into the stored panel."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    panel = read_panel(spark, data_dir)
    replay(
        spark,
        data_dir,
        OBSERVATIONS,
        store.root,
        lambda stream: series.maintain_summary(stream, panel, store),
    )
    return store.read(series.LIVE_SUMMARY)


def stream_request_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report failures and latency in ten-minute windows. A failure rate above 50% is flagged as an outage."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    replay(
        spark,
        data_dir,
        RESPONSES,
        store.root,
        lambda stream: monitoring.monitor_requests(stream, store),
    )
    return monitoring.read_request_health(store)


def stream_retry_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match failed requests with the retries that succeeded within an hour."""
    root = resolve_output_dir(spark, output_dir)
    table = monitoring.RETRY_MATCHES
    replay(
        spark,
        data_dir,
        RESPONSES,
        root,
        lambda stream: append_rows(monitoring.retry_matches(stream), root, table),
    )
    return read_appended(spark, root, table)


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming value that differs from the stored value by more than 5%."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    panel = read_panel(spark, data_dir)
    replay(
        spark,
        data_dir,
        OBSERVATIONS,
        store.root,
        lambda stream: monitoring.write_revision_alerts(stream, panel, store),
    )
    return store.read(monitoring.REVISION_ALERTS)

"""Live monitoring of requests and revisions."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import round_cents, stored_decimal
from macropanel.operators.copies import deduplicate_stream_by_id
from macropanel.operators.scope import build_scope_filter
from macropanel.plans.deliveries import ledger_of, unseen
from macropanel.schemas import (
    PANEL_KEY,
    KEY_COLUMNS,
    PAGE_REQUEST_KEY,
    SERIES_COLUMNS,
    STORED_VALUE_TYPE,
    VALUE_LIMIT,
    Table,
)
from macropanel.scratch import staged
from macropanel.sinks.store import Transaction, Snapshot, Store
from macropanel.sources.responses import has_failed, outcomes
from macropanel.streaming.sinks import merge_batches

REQUEST_TOTALS = Table(
    "request_totals",
    ["window_start"],
    {
        "window_start": "timestamp",
        "responses": "bigint",
        "failed": "bigint",
        "total_ms": "bigint",
        "max_ms": "int",
    },
)
RETRY_MATCHES = Table(
    "retry_matches",
    ["failed_id", "retry_id"],
    {
        "failed_id": "bigint",
        "retry_id": "bigint",
        **SERIES_COLUMNS,
        "wait_seconds": "double",
    },
)
REVISION_ALERTS = Table(
    "revision_alerts",
    [],
    {
        "seq": "bigint",
        "run_at": "timestamp",
        **KEY_COLUMNS,
        "stored_value": STORED_VALUE_TYPE,
        "new_value": STORED_VALUE_TYPE,
    },
)
BASELINE_VALUES = Table(
    "watched_values", PANEL_KEY, {**KEY_COLUMNS, "value": STORED_VALUE_TYPE}
)


def monitor_requests(
    responses: DataFrame, store: Store, window_duration: str = "10 minutes"
) -> None:
    """Incrementally aggregate response totals over tumbling windows of request time."""

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        increments = batch.select(
            "window_start",
            F.lit(1),
            has_failed().cast("int"),
            "elapsed_ms",
            "elapsed_ms",
        )
        partial_totals = txn.read(
            REQUEST_TOTALS, build_scope_filter(batch, ["window_start"])
        ).union(increments)
        sums = [F.sum(name).alias(name) for name in ("responses", "failed", "total_ms")]
        txn.update(
            {
                REQUEST_TOTALS: partial_totals.groupBy("window_start").agg(
                    *sums, F.max("max_ms").alias("max_ms")
                )
            }
        )

    store.create(REQUEST_TOTALS)
    windowed = responses.withColumn(
        "window_start", F.window("fetched_at", window_duration)["start"]
    )
    merge_batches(
        _get_distinct_attempts(windowed, "window_start", "elapsed_ms"),
        store,
        "requests",
        merge_batch,
    )


def read_request_health(store: Snapshot) -> DataFrame:
    """Return response and failure counts, latency and an outage flag for each window from :func:`monitor_requests`."""
    response_count = F.col("responses")
    failure_count = F.col("failed")
    return store.read(REQUEST_TOTALS).select(
        "window_start",
        response_count,
        failure_count,
        (F.col("total_ms") / response_count).alias("mean_ms"),
        "max_ms",
        (2 * failure_count > response_count).alias("outage"),
    )


def retry_matches(
    responses: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Join failed requests to successful retries of the same page in the same run within ``max_delay``.

    Either side may arrive first. The join key includes a time bucket of width ``max_delay``, which
    reduces skew from frequently requested pages and limits comparisons to attempts close in time.
    """
    max_delay_micros = max_delay // timedelta(microseconds=1)
    attempts = (
        _get_distinct_attempts(responses, *PAGE_REQUEST_KEY, "fetched_at")
        .withColumn("micros", F.unix_micros("fetched_at"))
        .withColumn("slot", F.col("micros") - F.pmod("micros", F.lit(max_delay_micros)))
    )
    failures = attempts.filter(has_failed()).select(
        *PAGE_REQUEST_KEY,
        F.explode(F.array("slot", F.col("slot") + max_delay_micros)).alias("slot"),
        F.col("response_id").alias("failed_id"),
        F.col("micros").alias("failed_micros"),
    )
    retries = attempts.filter(~has_failed()).select(
        *PAGE_REQUEST_KEY, "slot", F.col("response_id").alias("retry_id"), "micros"
    )
    delay_micros = F.col("micros") - F.col("failed_micros")
    return (
        failures.join(retries, [*PAGE_REQUEST_KEY, "slot"])
        .filter(delay_micros.between(1, max_delay_micros))
        .withColumn("wait_seconds", delay_micros / 1e6)
        .select(*RETRY_MATCHES.columns)
    )


def find_large_revisions(
    observations: DataFrame, panel: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return observations that differ from the stored value by more than the relative tolerance, including duplicates."""
    incoming = observations.filter(F.abs("value") < VALUE_LIMIT).select(
        "seq",
        "run_at",
        *PANEL_KEY,
        stored_decimal(round_cents(F.col("value"))).alias("new_value"),
    )
    return (
        incoming.join(
            panel.select(*PANEL_KEY, F.col("value").alias("stored_value")), PANEL_KEY
        )
        .filter(
            F.abs(F.col("new_value") - F.col("stored_value"))
            > F.abs("stored_value") * F.lit(tolerance)
        )
        .select(*REVISION_ALERTS.columns)
    )


def write_revision_alerts(
    observations: DataFrame, panel: DataFrame, store: Store
) -> None:
    """Append one alert per large revision in each micro-batch, ignoring duplicate deliveries.

    The panel's values are copied once, sorted by key, so each batch reads only the baseline for its own series.
    """
    ledger = ledger_of("seq")

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        revisions = staged(
            find_large_revisions(
                batch, txn.read(BASELINE_VALUES, build_scope_filter(batch))
            ).distinct()
        )
        alerts, new_ids = unseen(revisions, txn, ledger)
        txn.update({REVISION_ALERTS: alerts, ledger: new_ids})

    store.create(BASELINE_VALUES, REVISION_ALERTS, ledger)
    if store.is_empty(BASELINE_VALUES):
        store.replace(
            {
                BASELINE_VALUES: panel.dropna(subset="value").repartitionByRange(
                    *PANEL_KEY
                )
            }
        )
    merge_batches(
        observations.select("seq", "run_at", *PANEL_KEY, "value"),
        store,
        "alerts",
        merge_batch,
    )


def _get_distinct_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate responses by ID, computing outcomes first to avoid shuffling the bodies."""
    return deduplicate_stream_by_id(
        outcomes(responses).select("response_id", "failure", *columns), "response_id"
    )

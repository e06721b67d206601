"""Incrementally maintain latest values, yearly changes and the country summary from a stream of observations.

Rows are validated individually. Duplicate keys are resolved by latest run, then by earliest
arrival. This ordering is stored in each row's ``precedence``, so every merge takes a maximum and
is idempotent and independent of delivery order. Each batch writes only the affected series.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import round_cents, stored_decimal
from macropanel.functions.rules import is_usable
from macropanel.operators.picking import keep_last
from macropanel.operators.scope import build_scope_filter
from macropanel.operators.series import get_latest_rows, with_changes
from macropanel.operators.summary import aggregate_headline_metrics, rounded_population
from macropanel.schemas import (
    PANEL_KEY,
    KEY_COLUMNS,
    SERIES_KEY,
    STORED_VALUE_TYPE,
    YEARLY_CHANGES,
    Table,
)
from macropanel.scratch import staged
from macropanel.sinks.store import Transaction, Snapshot, Store, repartition_by_series
from macropanel.streaming.sinks import merge_batches

_RANKED_VALUE_COLUMNS = {
    **KEY_COLUMNS,
    "value": STORED_VALUE_TYPE,
    "precedence": "struct<run_at: timestamp, earliness: bigint>",
}
LIVE_CHANGES = Table(
    "live_changes",
    PANEL_KEY,
    {**_RANKED_VALUE_COLUMNS, "base_year": "int", "yoy_change": "double"},
)
LIVE_LATEST = Table("live_latest_values", SERIES_KEY, _RANKED_VALUE_COLUMNS)
LATEST_SERIES_ROWS = Table("winning_heads", SERIES_KEY, _RANKED_VALUE_COLUMNS)
LIVE_SUMMARY = Table(
    "live_country_summary",
    ["country_code"],
    {
        "country_code": "string",
        "total_indicators": "int",
        "latest_gdp": STORED_VALUE_TYPE,
        "latest_population": "bigint",
        "latest_growth": STORED_VALUE_TYPE,
    },
)


def maintain_latest(observations: DataFrame, store: Store) -> None:
    """Maintain the highest-precedence row of each series' latest year. Backfills of earlier years do not affect it."""
    store.create(LIVE_LATEST)
    merge_batches(
        _select_ranked_values(observations),
        store,
        "latest",
        partial(_upsert_latest_rows, LIVE_LATEST),
    )


def read_latest(store: Snapshot) -> DataFrame:
    """Read the latest values written by :func:`maintain_latest`."""
    return store.read(LIVE_LATEST).select(
        *SERIES_KEY,
        F.col("year").alias("latest_year"),
        F.col("value").alias("latest_value"),
        "precedence.run_at",
    )


def maintain_changes(observations: DataFrame, store: Store) -> None:
    """Maintain year-over-year changes. A revised or late-arriving year also updates the following change.

    The table stores the highest-precedence row of every key, since a key with no change yet may get one later.
    """

    def merge_batch(draft: Transaction, batch: DataFrame) -> None:
        existing_df = draft.read(LIVE_CHANGES, build_scope_filter(batch)).select(
            *batch.columns
        )
        candidates_df = repartition_by_series(
            keep_last(batch, PANEL_KEY, "precedence").union(existing_df)
        )
        draft.update(
            {
                LIVE_CHANGES: with_changes(
                    keep_last(candidates_df, PANEL_KEY, "precedence")
                )
            }
        )

    store.create(LIVE_CHANGES)
    merge_batches(_select_ranked_values(observations), store, "changes", merge_batch)


def read_changes(store: Snapshot) -> DataFrame:
    """Read the year-over-year changes written by :func:`maintain_changes`."""
    return (
        store.read(LIVE_CHANGES)
        .filter(F.col("yoy_change").isNotNull())
        .select(*YEARLY_CHANGES.columns)
    )


def maintain_summary(observations: DataFrame, panel: DataFrame, store: Store) -> None:
    """Maintain the country summary of ``panel`` with streamed updates applied, storing only one row of state per series."""

    def merge_batch(draft: Transaction, batch: DataFrame) -> None:
        _upsert_latest_rows(LATEST_SERIES_ROWS, draft, batch)
        summary_df = aggregate_headline_metrics(
            draft.read(LATEST_SERIES_ROWS, build_scope_filter(batch, ["country_code"]))
        ).select(
            "country_code",
            F.col("indicators").alias("total_indicators"),
            F.col("gdp").alias("latest_gdp"),
            rounded_population(),
            F.col("growth").alias("latest_growth"),
        )
        draft.update({LIVE_SUMMARY: summary_df})

    store.create(LATEST_SERIES_ROWS, LIVE_SUMMARY)
    if store.is_empty(LATEST_SERIES_ROWS):
        with store.commit() as draft:
            # Panel rows have null precedence, so they rank below any streamed row for the same year.
            merge_batch(
                draft, staged(get_latest_rows(panel.select(*PANEL_KEY, "value")))
            )
    merge_batches(_select_ranked_values(observations), store, "summary", merge_batch)


def _upsert_latest_rows(table: Table, draft: Transaction, batch: DataFrame) -> None:
    candidates_df = draft.read(table, build_scope_filter(batch)).unionByName(
        batch, allowMissingColumns=True
    )
    draft.update(
        {table: keep_last(candidates_df, SERIES_KEY, F.struct("year", "precedence"))}
    )


def _select_ranked_values(observations: DataFrame) -> DataFrame:
    return observations.filter(is_usable()).select(
        *PANEL_KEY,
        stored_decimal(round_cents(F.col("value"))).alias("value"),
        F.struct("run_at", F.bitwise_not("seq").alias("earliness")).alias("precedence"),
    )

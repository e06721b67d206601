"""Streaming load that incrementally updates the main table and its derived tables as responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.calendar import STANDARD_CALENDAR, Calendar
from macropanel.functions.numbers import is_number, round_cents, stored_decimal
from macropanel.functions.rules import fits_storage, check_quality_rules
from macropanel.operators.cleaning import add_dimension_columns
from macropanel.operators.groups import split_by_group_size
from macropanel.operators.scope import build_scope_filter
from macropanel.plans.derive import DERIVED_TABLES, update_derived, write_derived
from macropanel.schemas import PANEL_KEY, MAIN, SERIES_KEY, Table
from macropanel.sinks.store import Transaction, Store
from macropanel.streaming.extract import (
    QUARANTINE,
    is_quarantined,
    select_quarantined_rows,
    classify_records,
)
from macropanel.streaming.sinks import merge_batches

# The main table plus two lineage columns that are hidden from other readers. They identify the source
# records of a row's value and of its labels, and are null if those did not come from the stream.
_LINEAGE_TYPE = "struct<run_at: timestamp, response_id: bigint, pos: int>"
MAIN_WITH_LINEAGE = Table(
    MAIN.name,
    PANEL_KEY,
    {**MAIN.columns, "value_origin": _LINEAGE_TYPE, "label_origin": _LINEAGE_TYPE},
)
_VALUE_COLUMNS = ["value_origin", "value", "extracted_at"]
_LABEL_COLUMNS = [
    "label_origin",
    "country_name",
    "indicator_name",
    "decade",
    "period",
    "continent",
    "loaded_at",
]


def refresh(
    responses: DataFrame,
    store: Store,
    continents: DataFrame,
    start_from: DataFrame | None = None,
    calendar: Calendar = STANDARD_CALENDAR,
) -> None:
    """Parse new responses and merge them into all of the store's tables, with one commit per micro-batch.

    A stream never sees a complete run, so records are validated individually and invalid ones are quarantined.
    A key's value comes from the first record of its latest run, and a new key's labels from the
    first record of its earliest run, as if the runs had been loaded in order. Each batch writes only
    the affected series. ``start_from`` is an existing panel used to bootstrap an empty store.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        valid_df = batch.filter(~is_quarantined())
        series_filter = build_scope_filter(valid_df, exact=False)
        candidates_df = txn.read_beside(
            MAIN_WITH_LINEAGE, _build_upsert_candidates(valid_df), series_filter
        )
        txn.update(
            {
                MAIN_WITH_LINEAGE: _resolve_key_conflicts(candidates_df),
                QUARANTINE: select_quarantined_rows(batch),
            }
        )
        update_derived(txn, txn.written(MAIN), series_filter, count=txn.rows_written)

    store.create(MAIN, QUARANTINE, *DERIVED_TABLES)
    if start_from is not None and store.is_empty(MAIN):
        with store.commit() as txn:
            txn.write({MAIN: start_from})
            write_derived(txn, start_from)
    merge_batches(
        add_dimension_columns(
            _validate_records(responses, calendar), continents, calendar
        ),
        store,
        "refresh",
        merge_batch,
    )


def _validate_records(responses: DataFrame, calendar: Calendar) -> DataFrame:
    """Return valid records with their stored value, and quarantined rows with their ``reason``."""
    violations = [
        F.when(violated, rule)
        for rule, violated in check_quality_rules(calendar).items()
    ]
    return (
        classify_records(responses)
        .filter(is_quarantined() | is_number(F.col("value")))
        .withColumn(
            "reason",
            F.coalesce("reason", *violations, F.when(~fits_storage(), "unstorable")),
        )
        .withColumn("stored_value", stored_decimal(round_cents(F.col("value"))))
    )


def _to_main_rows(records: DataFrame) -> DataFrame:
    lineage = F.struct("run_at", "response_id", "pos")
    return records.withColumns(
        {
            "value": F.col("stored_value"),
            "loaded_at": F.col("run_at"),
            "value_origin": lineage,
            "label_origin": lineage,
        }
    )


def _build_upsert_candidates(records: DataFrame) -> DataFrame:
    """The records as main rows. A crowded series is reduced to one row per key, so that one task can take it."""
    regular_df, skewed_df = split_by_group_size(
        _to_main_rows(records).select(*MAIN_WITH_LINEAGE.columns), SERIES_KEY
    )
    return (
        regular_df
        if skewed_df is None
        else regular_df.unionByName(_resolve_key_conflicts(skewed_df))
    )


def _resolve_key_conflicts(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate by key. Null lineage sorts first, so on conflict a row that predates the stream keeps only its labels."""
    value_precedence = F.struct(
        "value_origin.run_at",
        F.bitwise_not("value_origin.response_id"),
        F.bitwise_not("value_origin.pos"),
    )
    resolved_df = candidates_df.groupBy(*PANEL_KEY).agg(
        F.max_by(F.struct(*_VALUE_COLUMNS), value_precedence).alias("newest"),
        F.min_by(F.struct(*_LABEL_COLUMNS), F.struct("label_origin")).alias("oldest"),
    )
    return resolved_df.select(*PANEL_KEY, "newest.*", "oldest.*")

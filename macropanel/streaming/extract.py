"""Flatten responses as they arrive. Invalid responses and records are quarantined individually; no run is rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.plans.deliveries import ledger_of, unseen
from macropanel.schemas import KEY_COLUMNS, NAMED_KEY_COLUMNS, Table
from macropanel.sinks.store import Transaction, Store
from macropanel.sources.responses import (
    explode_entries,
    has_failed,
    observation_columns,
)
from macropanel.streaming.sinks import merge_batches

_LINEAGE_COLUMNS = {"response_id": "bigint", "pos": "int", "run_at": "timestamp"}
EXTRACTED = Table(
    "extracted_records",
    [],
    {
        **_LINEAGE_COLUMNS,
        **NAMED_KEY_COLUMNS,
        "value": "double",
        "extracted_at": "timestamp",
    },
)
# A failed response has one row, with a null ``pos``.
QUARANTINE = Table(
    "quarantine",
    ["response_id", "pos"],
    {**_LINEAGE_COLUMNS, **KEY_COLUMNS, "value": "double", "reason": "string"},
)


def classify_records(responses: DataFrame) -> DataFrame:
    """Return one row per record with a value and per failed response. ``reason`` is set only for invalid rows."""
    return (
        explode_entries(responses)
        .filter(has_failed() | F.col("record.has_value"))
        .select(
            *observation_columns(),
            F.coalesce("failure", "record.fault").alias("reason")
        )
    )


def is_quarantined() -> Column:
    return F.col("reason").isNotNull()


def select_quarantined_rows(classified: DataFrame) -> DataFrame:
    """Return the distinct invalid rows."""
    return classified.filter(is_quarantined()).select(*QUARANTINE.columns).distinct()


def extract_stream(responses: DataFrame, store: Store) -> None:
    """Append valid records exactly once and quarantine invalid ones in the same commit. Bodies are never shuffled."""
    ledger = ledger_of("response_id")

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        new_rows, new_ids = unseen(batch, txn, ledger)
        valid_records = (
            new_rows.filter(~is_quarantined()).select(*EXTRACTED.columns).distinct()
        )
        txn.update(
            {
                EXTRACTED: valid_records,
                QUARANTINE: select_quarantined_rows(new_rows),
                ledger: new_ids,
            }
        )

    store.create(EXTRACTED, QUARANTINE, ledger)
    merge_batches(classify_records(responses), store, "extract", merge_batch)

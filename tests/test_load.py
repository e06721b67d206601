import math

import pytest

from macropanel.analytics.economies import trade_balance
from macropanel.catalog import default_continents
from macropanel.plans import queries
from macropanel.plans.backlog import prepare_backlog
from macropanel.plans.labels import repair_labels
from macropanel.schemas import (
    PANEL_KEY,
    RUN_SERIES_KEY,
)
from macropanel.sinks.store import Store
from macropanel.sources.tables import (
    read_continents,
    read_countries,
    read_indicators,
    read_observations,
    read_panel,
)
from tests.builders import (
    collect_sorted,
)

COUNT_COLUMNS = ["status", "extracted", "duplicates", "kept", "inserted", "matched"]


def read(store, table, *columns):
    return collect_sorted(Store(store.spark, store.root).read(table), *columns)


def test_condensed_backlog_has_one_row_per_run_and_series_and_preserves_heads(
    spark, awkward_dir
):
    backlog = prepare_backlog(read_observations(spark, awkward_dir))
    main_df = read_panel(spark, awkward_dir)
    condensed = backlog.condensed()
    assert collect_sorted(condensed.latest()) == collect_sorted(backlog.latest()) != []
    assert collect_sorted(condensed.heads(main_df)) == collect_sorted(
        backlog.heads(main_df)
    )
    expected_keys = collect_sorted(
        backlog.new_keys().dropna().select(*RUN_SERIES_KEY).distinct()
    )
    assert (
        collect_sorted(condensed.new_keys().dropna(), *RUN_SERIES_KEY) == expected_keys
    )


def test_repair_labels_preserves_values_and_is_idempotent(spark, awkward_dir):
    catalogs = [
        read_catalog(spark, awkward_dir)
        for read_catalog in (read_countries, read_indicators, read_continents)
    ]
    original_df = read_panel(spark, awkward_dir)
    repaired_df = repair_labels(original_df, *catalogs).drop("changed_fields")
    preserved_columns = [*PANEL_KEY, "value", "extracted_at", "loaded_at"]
    assert collect_sorted(repaired_df, *preserved_columns) == collect_sorted(
        original_df, *preserved_columns
    )
    assert repair_labels(repaired_df, *catalogs).filter("changed_fields > 0").isEmpty()

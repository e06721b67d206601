"""Tests for merging batches whose series keys are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from macropanel.catalog import default_continents
from macropanel.operators import groups
from macropanel.operators.lookup import MAX_BROADCAST_BYTES_CONF
from macropanel.operators.scope import build_scope_filter
from macropanel.schemas import MAIN, RESPONSES, SERIES_KEY, SUMMARY, YEARLY_CHANGES
from macropanel.sinks.store import TOMBSTONE_COLUMN, Transaction
from macropanel.streaming.landing import read_landing
from macropanel.streaming.refresh import refresh
from tests.builders import (
    body,
    cents,
    with_arrival_metadata,
    write_landing_file,
    panel,
    record,
    response,
    collect_sorted,
    stored,
    stored_series,
)


@pytest.fixture(autouse=True)
def no_unmeasured_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_batch_shuffles_stored_rows_once_and_writes_only_affected_series(
    spark, store, tmp_path, configure, monkeypatch, shuffles
):
    configure(MAX_BROADCAST_BYTES_CONF, "0")
    original_update = Transaction.update
    write_stats = {}

    def spy_update(txn, contents):
        original_update(txn, contents)
        write_stats.update(
            {
                table.name: (shuffles(df), txn.written(table).count())
                for table, df in contents.items()
            }
        )

    monkeypatch.setattr(Transaction, "update", spy_update)
    initial_df = panel(
        spark,
        *stored_series(2019, [1, 2, 4]),
        *stored_series(2019, [1, 3], country="USA")
    )
    response_rows = with_arrival_metadata(
        RESPONSES, [response(body(record(2019, 0), record(2021, 3)))]
    )
    write_landing_file(tmp_path / "landing", RESPONSES, response_rows)
    refresh(
        read_landing(spark, str(tmp_path / "landing"), RESPONSES),
        store,
        default_continents(spark),
        initial_df,
    )

    assert (write_stats[MAIN.name], write_stats[YEARLY_CHANGES.name]) == (
        (1, 3),
        (1, 2),
    )
    changes = collect_sorted(
        store.read(YEARLY_CHANGES), "country_code", "year", "yoy_change"
    )
    assert changes == [("IND", 2021, 50.0), ("USA", 2020, 200.0)]
    assert collect_sorted(store.read(SUMMARY), "country_code", "latest_gdp") == [
        ("IND", cents(3)),
        ("USA", cents(3)),
    ]


def test_yearly_changes_reflect_revisions_with_nulls_zeros_duplicates_and_empty_batches(
    spark, store, tmp_path
):
    initial_df = panel(
        spark,
        *stored_series(2017, [None, 0, 2, None, 4]),
        stored(2021, 4),
        stored(None, 1)
    )
    revisions = [
        [record(2019, 0), record(2016, 5)],
        [],
        [record(2018, 10), record(2020, 8)],
    ]
    response_rows = with_arrival_metadata(
        RESPONSES,
        [response(body(*records), run) for run, records in enumerate(revisions)],
    )
    changes_with_zeros = [(2016, 400.0), (2018, -100.0)]
    expected = [
        changes_with_zeros,
        changes_with_zeros,
        [(2016, 400.0), (2018, 100.0), (2019, -100.0), (2021, -50.0)],
    ]
    for response_row, changes in zip(response_rows, expected):
        write_landing_file(
            tmp_path / "landing", RESPONSES, [response_row, response_row]
        )
        refresh(
            read_landing(spark, str(tmp_path / "landing"), RESPONSES),
            store,
            default_continents(spark),
            initial_df,
        )
        assert (
            collect_sorted(store.read(YEARLY_CHANGES), "year", "yoy_change") == changes
        )


def test_read_after_multiple_updates_uses_one_shuffle(spark, store, shuffles):
    store.replace(
        {MAIN: panel(spark, *stored_series(2019, [1, 1, 1, 1]), stored(None, 1))}
    )
    for updates in (
        stored_series(2020, [2, 2, 2]),
        [*stored_series(2021, [None, 3]), stored(None, 3)],
    ):
        with store.commit() as txn:
            txn.update(
                {
                    MAIN: panel(spark, *updates).withColumn(
                        TOMBSTONE_COLUMN, F.col("year") == 2022
                    )
                }
            )
    df = store.read(MAIN)
    assert shuffles(df) == 1 and df.columns == list(MAIN.columns)
    assert collect_sorted(df, "year", "value") == [
        (None, 3),
        (2019, 1),
        (2020, 2),
        (2021, None),
    ]


def test_approximate_scope_filter_keeps_affected_series_with_few_false_positives_and_no_shuffle(
    spark, configure, shuffles
):
    configure(MAX_BROADCAST_BYTES_CONF, "4096")
    df = (
        spark.range(2000)
        .selectExpr("id", "string(nullif(id % 50, 0))", "string(id div 50)")
        .toDF("id", *SERIES_KEY)
    )
    batch_df = df.filter("id % 20 = 0")
    filtered_df = build_scope_filter(batch_df, exact=False)(df)
    assert shuffles(filtered_df) == 0
    assert (
        set(collect_sorted(batch_df)) <= set(collect_sorted(filtered_df))
        and filtered_df.count() < 300
    )
    assert collect_sorted(build_scope_filter(batch_df)(df)) == collect_sorted(batch_df)


def test_partition_count_scales_with_row_count(spark):
    assert (
        groups.repartition_by_group(
            spark.range(100), ["id"], 30 * groups.ROWS_PER_TASK
        ).rdd.getNumPartitions()
        == 30
    )

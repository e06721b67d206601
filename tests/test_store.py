from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macropanel import scratch
from macropanel.operators.scope import build_scope_filter
from macropanel.schemas import LATEST, MAIN
from macropanel.sinks.catalog_table import register_views, save_as_table
from macropanel.sinks.store import MAX_FOLDERS, TOMBSTONE_COLUMN, Store
from tests.builders import cents, panel, collect_sorted, stored

MAIN_COPY = replace(MAIN, name="copy")


def make_multi_country_panel(spark, value):
    return panel(spark, *[stored(2020, value, f"C{i}") for i in range(20)])


def get_data_dirs(store):
    return {
        str(Path(urlsplit(file).path).parent) for file in store.read(MAIN).inputFiles()
    }


def reopen_store(store):
    return Store(store.spark, store.root)


def test_creating_existing_table_preserves_rows(spark, store):
    store.create(MAIN)
    assert store.read(MAIN).dtypes == list(MAIN.columns.items())
    store.replace({MAIN: panel(spark, stored(2020, 1))})
    reopen_store(store).create(MAIN, LATEST)
    assert [reopen_store(store).read(table).count() for table in (MAIN, LATEST)] == [
        1,
        0,
    ]


def test_missing_table_or_column_type_mismatch_raises(store):
    store.create(MAIN)
    with pytest.raises(LookupError):
        store.read(LATEST)
    with pytest.raises(ValueError, match="value"):
        store.create(replace(MAIN, columns={**MAIN.columns, "value": "double"}))


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    old_df = panel(spark, stored(2020, 1))
    new_df = panel(spark, stored(2020, 2))
    store.replace({MAIN: old_df, MAIN_COPY: old_df})
    with pytest.raises(PySparkException, match="disk full"):
        store.replace(
            {
                MAIN: new_df,
                MAIN_COPY: new_df.withColumn("value", F.raise_error("disk full")),
            }
        )
    for reader in (store, reopen_store(store)):
        assert (
            collect_sorted(reader.read(MAIN))
            == collect_sorted(reader.read(MAIN_COPY))
            == collect_sorted(old_df)
        )


def test_write_is_visible_to_readers_only_after_commit(spark, store):
    store.replace({MAIN: panel(spark, stored(2020, 1))})
    snapshot_df = store.read(MAIN)
    with store.commit() as txn:
        txn.write({MAIN: panel(spark, stored(2020, 2))})
        assert collect_sorted(txn.read(MAIN), "value") == [(cents(2),)]
        assert collect_sorted(reopen_store(store).read(MAIN), "value") == [(cents(1),)]
    assert collect_sorted(reopen_store(store).read(MAIN), "value") == [(cents(2),)]
    assert collect_sorted(snapshot_df, "value") == [(cents(1),)]


def test_second_concurrent_writer_fails(store):
    concurrent_writer = reopen_store(store)
    store.create(MAIN)
    with pytest.raises(FileExistsError):
        concurrent_writer.create(LATEST)


def test_update_writes_only_changed_rows_and_compaction_leaves_old_dirs_unused(
    spark, store
):
    store.replace({MAIN: make_multi_country_panel(spark, 1)})
    updates_df = panel(
        spark, stored(2020, None, "C3"), stored(2020, 2, "C4"), stored(2020, 3, "NEW")
    )
    with store.commit() as txn:
        txn.update(
            {
                MAIN: updates_df.withColumn(
                    TOMBSTONE_COLUMN, F.col("country_code") == "C4"
                )
            }
        )
        assert txn.rows_written == 3
    rows_before = collect_sorted(store.read(MAIN))
    dirs_before = get_data_dirs(store)
    assert len(rows_before) == 20
    assert collect_sorted(
        store.read(MAIN, build_scope_filter(updates_df)), "country_code", "value"
    ) == [("C3", None), ("NEW", 3)]

    store.compact()
    assert (
        collect_sorted(reopen_store(store).read(MAIN)) == rows_before
        and set(store.unused_folders()) == dirs_before
    )


def test_small_updates_are_compacted_without_rewriting_table_or_dropping_extra_columns(
    spark, store
):
    store.replace({MAIN: make_multi_country_panel(spark, 1)})
    extended_table, (base_dir,) = replace(
        MAIN, columns={**MAIN.columns, "origin": "int"}
    ), get_data_dirs(store)
    for i in range(MAX_FOLDERS):
        updates_df = panel(spark, stored(2020, 2, f"C{min(i, 2)}"))
        with store.commit() as txn:
            txn.update(
                {
                    extended_table: updates_df.withColumns(
                        {"origin": F.lit(i), TOMBSTONE_COLUMN: F.lit(i == 0)}
                    )
                }
            )
    assert base_dir in get_data_dirs(store) and len(get_data_dirs(store)) == 2
    assert store.read(MAIN).count() == 19
    updated_df = store.read(extended_table).filter("value = 2")
    assert collect_sorted(updated_df, "country_code", "origin") == [
        ("C1", 1),
        ("C2", MAX_FOLDERS - 1),
    ]


def test_registered_views_are_queryable_by_table_name(spark, store):
    store.replace({MAIN_COPY: make_multi_country_panel(spark, 2)})
    register_views(reopen_store(store))
    assert collect_sorted(spark.sql("SELECT sum(value) FROM copy")) == [(cents(40),)]


def test_save_as_table_overwrites_existing_rows(spark, tmp_path):
    table = replace(MAIN, name="saved_twice")
    for value in (1, 2):
        save_as_table(
            make_multi_country_panel(spark, value),
            table,
            str(tmp_path),
            ["country_code"],
        )
        assert collect_sorted(spark.sql("SELECT * FROM saved_twice")) == collect_sorted(
            make_multi_country_panel(spark, value)
        )
    assert spark.table("saved_twice").dtypes == list(MAIN.columns.items())


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        urlsplit(file).path.startswith(shared_dir)
        for file in scratch.staged(spark.range(9)).inputFiles()
    )
    assert scratch.resolve_output_dir(spark).startswith(shared_dir)


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.macropanel.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.get_shared_dir(spark)

"""Tests for the streaming jobs. Each job call simulates a restart, recovering state only from disk."""

import pyarrow.parquet as pq
import pytest

from macropanel.catalog import POPULATION, default_continents
from macropanel.schemas import (
    LATEST,
    MAIN,
    OBSERVATIONS,
    RESPONSES,
    SUMMARY,
    YEARLY_CHANGES,
)
from macropanel.sinks.store import Store
from macropanel.streaming import monitoring, series
from macropanel.streaming.extract import EXTRACTED, QUARANTINE, extract_stream
from macropanel.streaming.landing import read_landing, replay
from macropanel.streaming.refresh import refresh
from macropanel.streaming.sinks import (
    append_rows,
    merge_batches,
    list_merged_journal_dirs,
    read_appended,
)
from tests.builders import (
    body,
    cents,
    day,
    with_arrival_metadata,
    write_landing_file,
    observation,
    panel,
    record,
    response,
    responses,
    collect_sorted,
    stored,
)

MINUTE_IN_DAYS = 1 / 1440


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that lands each list of rows as a separate micro-batch and returns a stream of all landed files."""

    def land_batches(table, *batches):
        for rows in batches:
            write_landing_file(tmp_path / "landing", table, rows)
        return read_landing(spark, str(tmp_path / "landing"), table, files_per_batch=1)

    return land_batches


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_three_batches_with_one_restart(
    spark, tmp_path, folder, files
):
    rows = with_arrival_metadata(OBSERVATIONS, [observation(2020, 1.0)] * 12)
    for file_index in range(files):
        write_landing_file(
            tmp_path / f"{OBSERVATIONS.name}.parquet",
            OBSERVATIONS,
            rows[file_index::files],
        )
    streams, batches = [], []

    def run_job(stream_df):
        streams.append(stream_df)
        merge_batches(
            stream_df,
            Store(spark, folder),
            "replay",
            lambda _, batch_df: batches.append(collect_sorted(batch_df, "seq")),
        )

    replay(spark, str(tmp_path), OBSERVATIONS, folder, run_job)
    assert (len(streams), len(batches)) == (2, 3)
    assert len(list_merged_journal_dirs(Store(spark, folder))) == 3
    assert sorted(seq for batch in batches for (seq,) in batch) == list(range(1, 13))


def test_failed_batch_is_merged_exactly_once_after_restart(spark, folder, deliver):
    stream_df = deliver(
        OBSERVATIONS,
        *[
            [row]
            for row in with_arrival_metadata(OBSERVATIONS, [observation(2020, 1.0)] * 3)
        ],
    )
    Store(spark, folder).create(OBSERVATIONS)

    def append_batch(txn, batch_df):
        txn.write({OBSERVATIONS: txn.read(OBSERVATIONS).union(batch_df)})

    def append_and_fail_on_second_batch(txn, batch_df):
        append_batch(txn, batch_df)
        if txn.read(OBSERVATIONS).count() == 2:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        merge_batches(
            stream_df, Store(spark, folder), "copy", append_and_fail_on_second_batch
        )
    assert Store(spark, folder).read(OBSERVATIONS).count() == 1
    assert not spark.streams.active

    merge_batches(stream_df, Store(spark, folder), "copy", append_batch)
    assert collect_sorted(Store(spark, folder).read(OBSERVATIONS), "seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_refresh_uses_latest_run_value_and_earliest_run_name_regardless_of_arrival_order(
    spark, folder, deliver
):
    def make_country_body(country_name, *year_values):
        return body(
            *[
                record(year, value, country={"value": country_name})
                for year, value in year_values
            ]
        )

    old, new, duplicate, failed = with_arrival_metadata(
        RESPONSES,
        [
            response(make_country_body("Old", (2020, 2), (2021, 3), (1999, 1)), run=1),
            response(
                make_country_body("New", (2021, "NaN"), (2021, 5), ("2022Q1", 1)), run=2
            ),
            response(make_country_body("Repeat", (2021, 7)), run=2),
            response(None, run=2, status=502),
        ],
    )
    initial_df = panel(
        spark, stored(2020, 1, country_name="Stored"), stored(2019, 9, "USA")
    )
    for batches in ([[duplicate, failed], [new]], [[old, new, duplicate, failed]]):
        refresh(
            deliver(RESPONSES, *batches),
            Store(spark, folder),
            default_continents(spark),
            initial_df,
        )

    store = Store(spark, folder)
    assert collect_sorted(
        store.read(MAIN),
        "year",
        "value",
        "country_name",
        "continent",
        "period",
        "loaded_at",
    ) == [
        (2019, cents(9), "Land USA", None, None, day(-200)),
        (2020, cents(2), "Stored", None, None, day(-200)),
        (2021, cents(5), "Old", "Asia", "2020s", day(1)),
    ]
    assert collect_sorted(store.read(QUARANTINE), "response_id", "reason") == [
        (1, "early_year"),
        (2, "bad_date"),
        (4, "http"),
    ]
    assert collect_sorted(store.read(YEARLY_CHANGES), "year", "yoy_change") == [
        (2021, 150.0)
    ]
    expected_latest = [("IND", cents(5)), ("USA", cents(9))]
    assert (
        collect_sorted(store.read(LATEST), "country_code", "latest_value")
        == expected_latest
    )
    assert (
        collect_sorted(store.read(SUMMARY), "country_code", "latest_gdp")
        == expected_latest
    )


def test_extract_deduplicates_responses_across_restarts(spark, folder, deliver):
    rows = with_arrival_metadata(
        RESPONSES,
        [response(body(record(2020, 1), record(2021, "n/a"))), response("<html>")],
    )
    extract_stream(deliver(RESPONSES, rows[:1] * 2), Store(spark, folder))
    extract_stream(deliver(RESPONSES, rows), Store(spark, folder))
    assert collect_sorted(
        Store(spark, folder).read(EXTRACTED), "response_id", "pos", "value"
    ) == [(1, 0, 1.0)]
    assert collect_sorted(
        Store(spark, folder).read(QUARANTINE), "response_id", "reason"
    ) == [(1, "bad_value"), (2, "body")]


def test_backfill_and_late_older_run_do_not_overwrite_latest_value(
    spark, folder, deliver
):
    late, latest, duplicate, backfill, invalid = with_arrival_metadata(
        OBSERVATIONS,
        [
            observation(2023, 1.0, run=1),
            observation(2023, 2.0, run=2),
            observation(2023, 3.0, run=2),
            observation(2015, 4.0, run=3),
            observation(2024, 1e18, run=3),
        ],
    )
    for rows in ([duplicate, backfill], [latest, invalid], [late, duplicate]):
        series.maintain_latest(deliver(OBSERVATIONS, rows), Store(spark, folder))
    latest_df = series.read_latest(Store(spark, folder))
    assert collect_sorted(latest_df, "latest_year", "latest_value", "run_at") == [
        (2023, cents(2), day(2))
    ]


def test_late_or_revised_year_recomputes_next_yoy_change(spark, folder, deliver):
    def ingest_and_collect_changes(*rows):
        store = Store(spark, folder)
        series.maintain_changes(
            deliver(OBSERVATIONS, with_arrival_metadata(OBSERVATIONS, rows)), store
        )
        return collect_sorted(
            series.read_changes(store), "year", "base_year", "yoy_change"
        )

    assert ingest_and_collect_changes(
        observation(2020, 100.0, seq=1), observation(2022, 400.0, seq=2)
    ) == [(2022, 2020, 300.0)]
    assert ingest_and_collect_changes(observation(2021, 200.0, seq=3)) == [
        (2021, 2020, 100.0),
        (2022, 2021, 100.0),
    ]
    assert ingest_and_collect_changes(observation(2021, 0.004, seq=4, run=2)) == [
        (2021, 2020, -100.0)
    ]


def test_summary_is_updated_after_each_batch(spark, folder, deliver):
    initial_df = panel(spark, stored(2021, None), stored(2020, 5))

    def ingest_and_collect_summary(*rows):
        store = Store(spark, folder)
        series.maintain_summary(
            deliver(OBSERVATIONS, with_arrival_metadata(OBSERVATIONS, rows)),
            initial_df,
            store,
        )
        return collect_sorted(
            store.read(series.LIVE_SUMMARY),
            "total_indicators",
            "latest_gdp",
            "latest_population",
        )

    assert ingest_and_collect_summary(
        observation(2020, 6.0), observation(2020, 2.5, indicator=POPULATION)
    ) == [(2, None, 3)]
    assert ingest_and_collect_summary(observation(2021, 7.0, seq=3)) == [
        (2, cents(7), 3)
    ]


def test_very_late_response_is_counted_in_its_event_time_window(spark, folder, deliver):
    first, late, on_boundary, much_later = with_arrival_metadata(
        RESPONSES,
        [
            response("[]", fetched_at=day(0), elapsed_ms=100),
            response(None, fetched_at=day(9 * MINUTE_IN_DAYS), elapsed_ms=301),
            response(None, fetched_at=day(10 * MINUTE_IN_DAYS)),
            response("[]", fetched_at=day(90)),
        ],
    )
    for rows in ([first, on_boundary, much_later], [late, first]):
        monitoring.monitor_requests(deliver(RESPONSES, rows), Store(spark, folder))
    assert collect_sorted(monitoring.read_request_health(Store(spark, folder))) == [
        (day(0), 2, 1, 200.5, 301, False),
        (day(10 * MINUTE_IN_DAYS), 1, 1, 100.0, 100, True),
        (day(90), 1, 0, 100.0, 100, False),
    ]


def test_retry_within_one_hour_matches_failure_despite_out_of_order_arrival(
    spark, folder, deliver
):
    failure, *successes = with_arrival_metadata(
        RESPONSES,
        [
            response(None, fetched_at=day(50 * MINUTE_IN_DAYS)),
            *[
                response("[]", fetched_at=day(minute * MINUTE_IN_DAYS))
                for minute in (49, 50, 50.125, 110, 110.001)
            ],
            response("[]", fetched_at=day(55 * MINUTE_IN_DAYS), page=2),
        ],
    )
    table = monitoring.RETRY_MATCHES
    for rows in (successes, [failure, failure, *successes]):
        append_rows(monitoring.retry_matches(deliver(RESPONSES, rows)), folder, table)
    assert collect_sorted(
        read_appended(spark, folder, table), "retry_id", "wait_seconds"
    ) == [(4, 7.5), (5, 3600.0)]


def test_revision_alert_requires_change_above_five_percent_and_is_emitted_once(
    spark, folder, deliver
):
    baseline_df = panel(spark, stored(2020, 100), stored(2021, 0), stored(2022, None))
    year_values = [
        (2020, 105.004),
        (2020, 105.01),
        (2021, 0.004),
        (2021, -0.01),
        (2022, 9.0),
        (2023, 9.0),
        (2020, 1e18),
    ]
    rows = with_arrival_metadata(
        OBSERVATIONS, [observation(year, value) for year, value in year_values]
    )
    for _ in range(2):
        monitoring.write_revision_alerts(
            deliver(OBSERVATIONS, rows), baseline_df, Store(spark, folder)
        )
    alerts_df = Store(spark, folder).read(monitoring.REVISION_ALERTS)
    assert collect_sorted(alerts_df, "seq", "new_value") == [
        (2, cents(105.01)),
        (4, cents(-0.01)),
    ]


@pytest.mark.parametrize("name", ["refresh", "changes", "summary", "latest"])
def test_single_series_batch_writes_few_rows_regardless_of_store_size(
    spark, tmp_path, folder, deliver, name
):
    def list_table_files():
        return set(tmp_path.glob("output/*/version-*/*.parquet"))

    def ingest_and_count_written_rows(series_keys, run):
        files_before = list_table_files()
        store = Store(spark, folder)
        if name == "refresh":
            response_row = response(
                body(*[record(2019 + run, run, *key) for key in series_keys]),
                run,
                response_id=run,
            )
            refresh(
                deliver(RESPONSES, with_arrival_metadata(RESPONSES, [response_row])),
                store,
                default_continents(spark),
            )
        else:
            rows = with_arrival_metadata(
                OBSERVATIONS,
                [observation(2019 + run, run, run, *key) for key in series_keys],
            )
            extra_args = [panel(spark)] if name == "summary" else []
            getattr(series, f"maintain_{name}")(
                deliver(OBSERVATIONS, rows), *extra_args, store
            )
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_table_files() - files_before
        )

    all_series_keys = [
        (f"C{country}", f"I{indicator}")
        for country in range(20)
        for indicator in range(20)
    ]
    assert ingest_and_count_written_rows(all_series_keys, run=1) >= 400
    assert 1 <= ingest_and_count_written_rows(all_series_keys[:1], run=2) <= 5


def test_results_are_readable_while_batches_are_pending(spark, folder, deliver):
    observed_counts = []

    class SpyStore(Store):
        def commit(self):
            reader = Store(spark, folder)
            if reader.has(monitoring.REQUEST_TOTALS):
                observed_counts.extend(
                    collect_sorted(monitoring.read_request_health(reader), "responses")
                )
            return super().commit()

    batches = [[row] for row in with_arrival_metadata(RESPONSES, [response("[]")] * 2)]
    monitoring.monitor_requests(deliver(RESPONSES, *batches), SpyStore(spark, folder))
    assert (1,) in observed_counts

"""Tests that compare approximate aggregates with exact results and check sampling properties."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.audits import profiles, queries
from macropanel.operators.groups import MAX_GROUP_ROWS_CONF
from macropanel.schemas import PANEL_KEY, SERIES_KEY
from macropanel.sources.tables import read_observations, read_panel, read_responses
from tests.builders import (
    day,
    collect_tuples,
    observation,
    observations,
    panel,
    collect_sorted,
    stored,
)


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def group_rows(rows):
    groups = defaultdict(list)
    for group, *rest in rows:
        groups[group].append(tuple(rest))
    return groups


def group_usable_keys(spark, data_dir, group_column):
    rows = collect_tuples(
        read_observations(spark, data_dir),
        F.col(group_column).alias("group"),
        *PANEL_KEY,
        "value",
    )
    return group_rows(
        row[:-1] for row in rows if None not in row and not math.isnan(row[-1])
    )


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def assert_quantiles(result, groups, quantiles, rank_error):
    assert {row[0]: row[1] for row in result} == {
        group: len(values) for group, values in groups.items()
    }
    for group, _, *estimates in result:
        values = np.ravel(groups[group])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= quantile + rank_error
                and np.mean(values <= estimate) >= quantile - rank_error
            )


def test_coverage_is_within_five_percent(spark, data_dir):
    assert collect_sorted(queries.approx_coverage(spark, data_dir)) == [
        (
            year,
            len(keys),
            approx_distinct_count(key[0] for key in keys),
            approx_distinct_count(key[1] for key in keys),
            approx_distinct_count(key[:2] for key in keys),
        )
        for year, keys in sorted(group_usable_keys(spark, data_dir, "year").items())
    ]


def test_key_growth_is_within_five_percent(spark, data_dir):
    expected, seen_keys = [], set()
    for run_at, keys in sorted(group_usable_keys(spark, data_dir, "run_at").items()):
        seen_keys.update(keys)
        expected.append(
            (run_at, approx_distinct_count(keys), approx_distinct_count(seen_keys))
        )
    assert collect_sorted(queries.approx_key_growth(spark, data_dir)) == expected


def test_key_sketches_update_incrementally(spark, store):
    profiles.update_key_sketches(
        store, observations(spark, observation(2020, 1.0), observation(2021, 1.0))
    )
    new_rows = [
        observation(year, 1.0, run)
        for run, year in [(1, 2021), (1, 2022), (2, 2022), (2, 2023)]
    ]
    profiles.update_key_sketches(store, observations(spark, *new_rows))
    assert collect_sorted(
        profiles.estimate_key_growth(store.read(profiles.KEY_SKETCHES))
    ) == [(day(1), 3, 3), (day(2), 2, 4)]


def test_value_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = collect_tuples(read_observations(spark, data_dir), "indicator_code", "value")
    finite_values = group_rows(
        row for row in rows if None not in row and math.isfinite(row[1])
    )
    assert_quantiles(
        collect_tuples(queries.approx_value_quantiles(spark, data_dir)),
        finite_values,
        (0.05, 0.5, 0.95),
        0.01,
    )


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    distinct_responses = set(
        collect_tuples(
            read_responses(spark, data_dir), "response_id", "run_at", "elapsed_ms"
        )
    )
    latencies = group_rows(
        (group, elapsed)
        for _, run_at, elapsed in distinct_responses
        for group in (run_at, None)
    )
    assert_quantiles(
        collect_tuples(queries.approx_request_latency(spark, data_dir)),
        latencies,
        (0.5, 0.95, 0.99),
        0.002,
    )


def test_sample_keeps_all_rows_for_ten_percent_of_series_per_indicator(spark, data_dir):
    rows = collect_sorted(read_panel(spark, data_dir), *PANEL_KEY, "value")
    sample = collect_sorted(queries.sample_series(spark, data_dir))
    sampled_keys = {row[:2] for row in sample}
    series_counts = Counter(indicator for _, indicator in {row[:2] for row in rows})
    assert Counter(indicator for _, indicator in sampled_keys) == {
        code: -(-count // 10) for code, count in series_counts.items()
    }
    assert sample == [row for row in rows if row[:2] in sampled_keys]


def test_sample_is_unbiased_and_deterministic_per_seed(spark, configure):
    df = panel(
        spark,
        *[stored(2020, 1, f"C{c}", f"I{i}") for c in range(10) for i in range(500)],
    )
    sample = collect_sorted(profiles.sample_series(df), *SERIES_KEY)
    country_counts = Counter(country for country, _ in sample)
    assert len(country_counts) == 10 and all(
        25 <= count <= 75 for count in country_counts.values()
    )
    assert collect_sorted(profiles.sample_series(df, seed=2), *SERIES_KEY) != sample
    configure(MAX_GROUP_ROWS_CONF, "0")
    assert (
        collect_sorted(profiles.sample_series(df.repartition(3)), *SERIES_KEY) == sample
    )

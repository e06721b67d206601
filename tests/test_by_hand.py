"""Test reports against hand-computed results on small synthetic inputs, covering nulls, ties and boundary values."""

import math
from decimal import Decimal

import pytest
from pytest import approx

from macropanel.catalog import (
    EXPORTS,
    GDP,
    GDP_PER_HEAD,
    GROWTH,
    IMPORTS,
    INFLATION,
    POPULATION,
)
from macropanel.registry import named_queries
from macropanel.schemas import (
    CONTINENTS,
    COUNTRIES,
    INDICATORS,
    OBSERVATIONS,
    RESPONSES,
    STORED_PANEL,
)
from tests.builders import (
    body,
    day,
    with_arrival_metadata,
    observation,
    record,
    response,
    collect_sorted,
    stored,
    stored_series,
    write_data_dir,
)

QUERIES = named_queries()
NAN = approx(math.nan, nan_ok=True)


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables, duplicating each observation and response, and returns a query runner."""

    def write_inputs(panel=(), observations=(), responses=()):
        catalog = [("IND", "Twin", 9), ("USA", "Twin", 4), ("CHN", "Single", 1)]
        tables = {
            STORED_PANEL: list(panel),
            OBSERVATIONS: 2 * with_arrival_metadata(OBSERVATIONS, observations),
            RESPONSES: 2 * with_arrival_metadata(RESPONSES, responses),
            COUNTRIES: [dict(zip(COUNTRIES.columns, row)) for row in catalog],
            INDICATORS: [
                {"indicator_code": GDP, "indicator_name": "GDP", "catalog_pos": 1}
            ],
            CONTINENTS: [
                {"country_code": code, "continent": "Asia"} for code in ("IND", "CHN")
            ],
        }
        data_dir = write_data_dir(tmp_path, tables)
        return lambda name, *columns: collect_sorted(
            QUERIES[name](spark, data_dir), *columns
        )

    return write_inputs


REVISION_INPUTS = {
    "panel": stored_series(2019, [1, None, 3, 4]),
    "observations": [
        observation(2019, 1.004, run=1),
        observation(2021, 5.0, run=1),
        observation(2020, 2.0, run=14),
        observation(2021, 3.0, run=15),
        observation(2022, 4.5, run=15),
        observation(2023, 7.0, run=15),
        observation(2019, 9.0, run=16),
        observation(1999, 9.0, run=16),
    ],
}


def test_revision_history_adds_version_for_reverted_but_not_unchanged_value(given):
    assert given(**REVISION_INPUTS)(
        "revision_history", "year", "version", "value", "valid_from", "valid_to"
    ) == [
        (2019, 1, 1, None, None),
        (2020, 1, None, None, day(14)),
        (2020, 2, 2, day(14), None),
        (2021, 1, 3, None, day(1)),
        (2021, 2, 5, day(1), day(15)),
        (2021, 3, 3, day(15), None),
        (2022, 1, 4, None, day(15)),
        (2022, 2, 4.5, day(15), None),
        (2023, 1, 7, day(15), None),
    ]


def test_pending_changes_lists_only_net_changes(given):
    assert given(**REVISION_INPUTS)(
        "pending_changes", "year", "action", "old_value", "new_value", "run_at"
    ) == [
        (2020, "fill", None, 2, day(14)),
        (2022, "revise", 4, 4.5, day(15)),
        (2023, "insert", None, 7, day(15)),
    ]


def test_panel_as_of_includes_run_at_cutoff_and_excludes_later_runs(given):
    expected = [
        (2019, 1, day(1)),
        (2020, 2, day(14)),
        (2021, 5, day(1)),
        (2022, 4, None),
    ]
    assert (
        given(**REVISION_INPUTS)("panel_as_of", "year", "value", "source_run")
        == expected
    )


def test_revisions_from_zero_are_counted_but_not_averaged(given):
    releases = {
        2018: (0.0, 1.0),
        2019: (-10.0, -15.0),
        2020: (4.0, 4.0),
        2021: (math.inf, 1.0),
    }
    rows = [
        observation(year, value, run)
        for year, pair in releases.items()
        for run, value in enumerate(pair)
    ]
    assert given(observations=[*rows, observation(2020, 99.0, 1)])(
        "revision_stats"
    ) == [(GDP, 3, 1, 1, 25.0)]


ATTEMPTS = [
    response(None, status=503),
    response(body(pages=4)),
    response("<html>", page=2, fetched_at=day(2)),
    response(body(), page=2, error="reset", fetched_at=day(3)),
    response("[]", page=4),
    response(body(pages=9), run=2, status=400, fetched_at=day(4)),
]


def test_failed_request_is_recovered_only_by_same_run_and_page(given):
    expected = [
        (1, "http", True),
        (3, "body", False),
        (4, "network", False),
        (6, "http", False),
    ]
    assert (
        given(responses=ATTEMPTS)(
            "failed_requests", "response_id", "reason", "recovered"
        )
        == expected
    )


def test_retry_plan_uses_page_counts_from_successful_responses_only(given):
    columns = ["run_at", "page", "expected_pages", "attempts", "last_attempt_at"]
    assert given(responses=ATTEMPTS)("retry_plan", *columns) == [
        (day(1), 2, 4, 2, day(3)),
        (day(1), 3, 4, 0, None),
        (day(2), 1, 1, 1, day(4)),
    ]


def test_value_is_withdrawn_when_nulls_follow_last_non_null_value(given):
    records_by_run = {
        1: [(2018, None), (2019, None), (2020, None), (2021, None), (2022, None)],
        2: [(2018, 5), (2019, "NaN"), (2020, None), (2020, "n/a")],
        3: [(2018, None)],
        4: [(2018, None), ("2019Q1", None)],
    }
    responses = [
        response(body(*[record(*pair) for pair in records]), run)
        for run, records in records_by_run.items()
    ]
    responses.append(response(body(record(2021, 1)), 5, status=500))
    query = given(stored_series(2018, [1, 2, 3, 4, None]), responses=responses)
    expected = [(2018, 1, 2, day(3)), (2021, 4, 1, day(1))]
    assert (
        query("withdrawn_values", "year", "stored_value", "blank_runs", "blank_since")
        == expected
    )


def test_conflicts_treat_null_keys_zeros_and_nans_as_equal(given):
    values = [
        (None, 0.0),
        (None, -0.0),
        (2020, math.nan),
        (2020, math.nan),
        (2020, 1.0),
        (2021, None),
        (2021, 1.0),
    ]
    query = given(observations=[observation(*pair) for pair in values])
    columns = ["kept_seq", "copies", "kept_value", "distinct_values", "lost_to_nan"]
    assert query("duplicate_conflicts", *columns) == [
        (1, 2, 0.0, 1, False),
        (3, 3, NAN, 2, True),
    ]


def test_unknown_code_suggestions_break_ties_by_catalog_order(given):
    countries = [
        ("ind", "Twin"),
        ("ind", "Twin"),
        ("ind", "Single"),
        ("XX", None),
        (None, "Twin"),
        ("IND", "Other"),
    ]
    query = given(
        observations=[
            observation(2020, None, country=code, country_name=name)
            for code, name in countries
        ]
    )
    assert query("unknown_codes") == [("XX", 1, None, 0), ("ind", 3, "USA", 2)]


def test_coverage_ignores_nulls_and_includes_series_without_data(given):
    query = given(
        [
            *stored_series(2009, [1] * 16),
            *stored_series(2010, [None, 1, None, 1], country="USA"),
        ]
    )
    assert query(
        "catalog_coverage",
        "country_code",
        "years_present",
        "first_year",
        "last_year",
        "missing_years",
    ) == [
        ("CHN", 0, None, None, list(range(2010, 2024))),
        ("IND", 14, 2010, 2023, []),
        ("USA", 2, 2011, 2013, [2010, 2012, *range(2014, 2024)]),
    ]


def test_series_is_stale_when_at_least_two_years_behind(given):
    rows = [
        stored(2023, 1),
        stored(2022, 1, "USA"),
        stored(2021, 1, "CHN", extracted_at=None),
    ]
    rows.append(stored(2025, None, "CHN"))
    assert given(rows)("stale_series") == [("CHN", GDP, 2021, 2023, 2, None)]


def test_label_variants_are_whitespace_sensitive(given):
    rows = [
        stored(2019, None),
        stored(2020, 1, country_name="Land IND "),
        stored(2021, 1),
        stored(2020, 1, "USA"),
    ]
    expected = [
        ("country", "IND", "Land IND", 2, 2019, 2021),
        ("country", "IND", "Land IND ", 1, 2020, 2020),
    ]
    assert given(rows)("label_variants") == expected


def test_frozen_series_requires_same_nonzero_value_for_five_consecutive_years(given):
    rows = stored_series(2000, [*[1] * 5, *[2] * 4, None, 2, *[0] * 6])
    rows += [stored(year, 3, "USA") for year in (2000, 2001, 2002, 2004, 2005)]
    assert given(rows)("frozen_series") == [("IND", GDP, 2000, 2004, 5, 1)]


def test_cumulative_trade_balance_starts_at_first_gdp_and_carries_across_gaps(given):
    rows = stored_series(2019, [30, 30, 10, 10, None], indicator=EXPORTS)
    rows += stored_series(2019, [20] * 5, indicator=IMPORTS)
    columns = [
        "year",
        "balance_pct",
        "openness_pct",
        "balance_dollars",
        "running_dollars",
    ]
    assert given(rows + stored_series(2020, [500, None, 200]))(
        "trade_history", *columns
    ) == [
        (2019, 10, 50, None, None),
        (2020, 10, 50, approx(50), approx(50)),
        (2021, -10, 30, None, approx(50)),
        (2022, -10, 30, approx(-20), approx(30)),
    ]


def test_slices_and_counts_include_rows_with_null_values(given):
    rows = [
        stored(2009, 5, indicator=GROWTH),
        stored(2010, None),
        stored(2023, 2, indicator=GROWTH),
    ]
    query = given(
        [*rows, stored(2024, None, indicator=GROWTH), stored(2015, 1, "USA", "LOCAL")]
    )
    expected_wide = [
        (2009, None, 5),
        (2010, None, None),
        (2023, None, 2),
        (2024, None, None),
    ]
    assert query("wide_panel", "year", "gdp", "growth") == expected_wide
    assert query("filter_observations", "year") == [(2010,), (2023,)]
    assert query("count_indicators") == [("IND", 2), ("USA", 1)]
    assert query("conditional_avg") == [("IND", 3.5), ("USA", None)]


def test_period_profile_treats_nan_string_as_null(given):
    periods = [
        (2019, "-0.01", "nan"),
        (2020, "-0.01", None),
        (2021, 0, None),
        (2022, 7, "2020s"),
    ]
    rows = [
        stored(year, value, indicator=GROWTH, period=period)
        for year, value, period in periods
    ]
    query = given([*rows, stored(2019, None, indicator=INFLATION)])
    expected = [(None, 2, Decimal("-0.006667"), None), ("2020s", 1, 7, None)]
    assert (
        query(
            "period_profile", "period", "indicator_count", "avg_growth", "avg_inflation"
        )
        == expected
    )


def test_continent_rollup_distinguishes_null_continent_from_grand_total(given):
    values_by_country = {
        "IND": (100, 1, 4),
        "CHN": (300, 2, 8),
        "USA": (600, 3, None),
        "BRA": (50, 0, 1),
    }
    rows = [
        stored(2020, value, code, indicator)
        for code, values in values_by_country.items()
        for value, indicator in zip(values, (GDP, POPULATION, GROWTH))
    ]
    assert given(rows)("continent_rollup") == [
        (2020, "all", None, 3, 1000, 6, 1.0, approx(7)),
        (2020, "continent", None, 1, 600, 3, approx(0.6), None),
        (2020, "continent", "Asia", 2, 400, 3, approx(0.4), approx(7)),
    ]


def test_growth_and_indices_require_positive_values_and_count_missing_years(given):
    rows = stored_series(2009, [50, 100, None, 400, None]) + stored_series(
        2010, [0, 5], country="USA"
    )
    query = given([*rows, stored(2011, 1, "CHN")])
    expected = [
        ("IND", GDP, 2009, 2012, 50, 400, approx(100)),
        ("USA", GDP, 2010, 2011, 0, 5, None),
    ]
    assert query("compound_growth") == expected
    assert query("rebased_index", "year", "index_value") == [
        (2009, 50),
        (2010, 100),
        (2012, 400),
    ]


def test_top_movers_ranks_by_absolute_change_then_country_code(given):
    values_by_country = {
        "b": (10, None, 15),
        "Z": (10, None, 5),
        "A": (2, None, 1),
        "C": (1, None, 3),
        "D": (0, None, 99),
    }
    query = given(
        row
        for code, values in values_by_country.items()
        for row in stored_series(2018, values, country=code)
    )
    assert query("top_movers", "place", "country_code", "yoy_change") == [
        (1, "C", 200),
        (2, "A", -50),
        (3, "Z", -50),
    ]


def test_quartiles_keep_duplicate_values_and_interpolate(given):
    rows = [stored(2020, value, f"C{i}") for i, value in enumerate([10, 1, None, 1, 2])]
    expected = [
        (GDP, 2020, 4, 1, 1.0, 1.5, 4.0, 10),
        (GDP, 2021, 1, 7, 7.0, 7.0, 7.0, 7),
    ]
    assert (
        given([*rows, stored(2021, 7), stored(2022, None)])("value_distribution")
        == expected
    )


def test_inequality_is_population_weighted_and_zero_for_single_country(given):
    country_stats = [
        (2020, "IND", 10, 3),
        (2020, "USA", 50, 1),
        (2020, "CHN", 0, 9),
        (2021, "IND", 10, 3),
    ]
    rows = [
        stored(year, income, code, GDP_PER_HEAD)
        for year, code, income, _ in country_stats
    ]
    rows += [
        stored(year, population, code, POPULATION)
        for year, code, _, population in country_stats
    ]
    assert given(rows)("income_inequality") == [
        (2020, 2, approx(20), approx(0.375)),
        (2021, 1, approx(10), approx(0)),
    ]

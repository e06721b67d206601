import math

import pytest

from macropanel.catalog import default_continents
from macropanel.operators.cleaning import (
    clean_observations,
    add_dimension_columns,
    with_cleaning_flags,
)
from macropanel.operators.groups import MAX_GROUP_ROWS_CONF
from macropanel.operators.quality import (
    compute_run_metrics,
    conforming_rows,
    find_storage_violations,
    quality_report,
    clean_valid_runs,
)
from macropanel.operators.series import (
    decade_averages,
    get_latest_rows,
    get_latest_values,
    yearly_changes,
)
from tests.builders import cents, day, observation, observations, collect_sorted


@pytest.fixture(params=["1000", "1"], ids=["small series", "crowded series"])
def either_plan(request, configure):
    configure(MAX_GROUP_ROWS_CONF, request.param)


def series(spark, values_by_year):
    return observations(
        spark, *[observation(year, value) for year, value in values_by_year.items()]
    )


def test_dedup_keeps_first_non_null_value_and_drops_key_with_leading_nan(
    spark, either_plan
):
    df = observations(
        spark,
        observation(2020, 2.0, seq=13),
        observation(2020, 1.0, seq=12),
        observation(2020, None, seq=11),
        observation(2020, 9.0, run=2),
        observation(2021, math.nan),
        observation(2021, 2.0),
        observation(2022, 0.0),
    )
    assert collect_sorted(
        clean_observations(with_cleaning_flags(df)), "run_at", "year", "value"
    ) == [
        (day(1), 2020, 1.0),
        (day(1), 2022, 0.0),
        (day(2), 2020, 9.0),
    ]


def test_redelivered_rows_are_not_counted_as_duplicates(spark, either_plan):
    df = observations(
        spark,
        observation(2020, 1.0),
        observation(2020, 1.0),
        observation(2021, math.nan),
        observation(2020, None, run=2),
    )
    redelivered_df = df.union(df)
    assert collect_sorted(
        compute_run_metrics(redelivered_df, with_cleaning_flags(redelivered_df)),
        "run_at",
        "extracted",
        "duplicates",
        "kept",
    ) == [
        (day(1), 3, 1, 1),
        (day(2), 0, 0, 0),
    ]


def test_continent_join_matches_codes_exactly_and_keeps_unmatched_rows(spark):
    df = observations(
        spark, *[observation(2020, 1.0, country=code) for code in ("IND", "ind", "IN")]
    )
    enriched_df = add_dimension_columns(clean_valid_runs(df), default_continents(spark))
    assert collect_sorted(enriched_df, "country_code", "continent") == [
        ("IN", None),
        ("IND", "Asia"),
        ("ind", None),
    ]


def test_invalid_row_rejects_run_unless_removed_by_cleaning(spark):
    df = observations(
        spark,
        *[observation(2020, 1.0, run) for run in range(1, 6)],
        observation(1999, 1.0, run=1),
        observation(None, 1.0, run=2),
        observation(2020, 1.0, run=3, country=None),
        observation(1999, None, run=4),
        observation(1999, math.nan, run=5),
        observation(1999, 1.0, run=5),
    )
    assert collect_sorted(clean_valid_runs(df), "run_at", "year") == [
        (day(4), 2020),
        (day(5), 2020),
    ]


def test_row_can_violate_multiple_rules_and_all_nan_run_is_not_empty(spark):
    df = observations(
        spark,
        observation(1990, 1.0, country=None),
        observation(2020, None, run=2),
        observation(2020, math.nan, run=3),
    )
    report_df = quality_report(df)
    assert collect_sorted(report_df.filter("violations > 0"), "run_at", "rule") == [
        (day(1), "early_year"),
        (day(1), "null_country"),
        (day(2), "empty_run"),
    ]
    assert (
        collect_sorted(report_df.filter("run_passed"), "run_at", "checked_rows")
        == [(day(3), 0)] * 4
    )


def test_storage_limits_count_code_points_and_spaces(spark):
    df = observations(
        spark,
        observation(2020, 1.005, country="𝔘𝔘𝔘", country_name=""),
        observation(2020, 1.0, country="IND "),
        observation(None, -1e18, indicator_name=None),
    )
    assert collect_sorted(conforming_rows(df), "seq", "value") == [(1, cents("1.01"))]
    assert collect_sorted(find_storage_violations(df).drop("run_at")) == [
        (2, "country_code", "too_long", 4),
        (3, "indicator_name", "null", None),
        (3, "value", "overflow", None),
        (3, "year", "null", None),
    ]


def test_yearly_changes_span_gaps_and_flip_sign_for_negative_base(spark):
    df = series(spark, {2010: 100.0, 2011: 125.0, 2014: -125.0, 2015: 125.0})
    assert collect_sorted(yearly_changes(df), "year", "base_year", "yoy_change") == [
        (2011, 2010, 25.0),
        (2014, 2011, -200.0),
        (2015, 2014, -200.0),
    ]


@pytest.mark.parametrize(
    ("on_zero_base", "expected"), [("drop", []), ("inf", [(2012, math.inf)])]
)
def test_value_rounded_to_zero_is_treated_as_zero_base(spark, on_zero_base, expected):
    df = clean_valid_runs(series(spark, {2010: 0.0, 2011: 0.004, 2012: 3.0}))
    assert (
        collect_sorted(
            yearly_changes(df, on_zero_base=on_zero_base), "year", "yoy_change"
        )
        == expected
    )


def test_decade_averages_include_partial_decades(spark):
    df = series(spark, {2018: 1.0, 2019: 2.0, 2020: 9.0})
    assert collect_sorted(decade_averages(df), "decade", "years", "value") == [
        (2010, 2, 1.5),
        (2020, 1, 9.0),
    ]


def test_latest_values_skip_nulls_and_latest_rows_preserve_them(spark):
    df = observations(
        spark,
        observation(2020, 1.0, country_name="Old"),
        observation(2021, 2.0, country_name=None),
    )
    assert collect_sorted(get_latest_values(df), "year", "value", "country_name") == [
        (2021, 2.0, "Old")
    ]
    assert collect_sorted(get_latest_rows(df), "year", "value", "country_name") == [
        (2021, 2.0, None)
    ]

"""Hand-computed tests for the reports and audits, covering row order and edge cases that random data rarely hits."""

from datetime import date
from decimal import Decimal

import numpy as np
from pytest import approx

from macropanel.analytics import economies, rankings, trends
from macropanel.analytics.correlations import compute_indicator_correlations
from macropanel.analytics.mirrors import find_duplicate_indicator_groups
from macropanel.audits import panel as panel_audits
from macropanel.audits.requests import find_outage_episodes
from macropanel.catalog import (
    EXPORTS,
    GDP,
    GDP_PER_HEAD,
    GROWTH,
    IMPORTS,
    POPULATION,
    default_indicators,
)
from macropanel.operators.summary import country_summary
from macropanel.sources.responses import outcomes
from tests.builders import (
    cents,
    day,
    collect_tuples,
    panel,
    response,
    responses,
    collect_sorted,
    stored,
    stored_series,
)


def test_renamed_country_has_one_summary_row_with_latest_value_per_series(spark):
    df = panel(
        spark,
        *stored_series(2021, [10, 2], indicator=GROWTH, country_name="Old"),
        *stored_series(2020, [5, None], indicator=GDP, country_name="Old"),
        stored(2023, 2.5, indicator=POPULATION, country_name="New"),
    )
    assert collect_sorted(country_summary(df)) == [("IND", "New", 3, None, 3, cents(2))]


def test_country_comparison_sorts_by_year_descending(spark):
    df = panel(
        spark,
        *stored_series(2020, [1, 2]),
        *stored_series(2021, [3, None], country="CHN"),
        stored(2023, 4, "ind"),
    )
    comparison_df = economies.compare_countries(df, GDP, {"one": "IND", "other": "CHN"})
    assert collect_tuples(comparison_df) == [
        (2022, None, None),
        (2021, cents(2), cents(3)),
        (2020, cents(1), None),
    ]


def test_growth_ranking_groups_and_breaks_ties_by_country_name(spark):
    def build_growth_series(country, name, first_year, *values):
        return stored_series(
            first_year, values, country=country, indicator=GROWTH, country_name=name
        )

    df = panel(
        spark,
        *build_growth_series("AAA", "shared", 2015, 99, 1),
        *build_growth_series("BBB", "shared", 2030, 3),
        *build_growth_series("CCC", "Z", 2020, 2, None),
        *build_growth_series("DDD", "thirds", 2020, -1, -1, 0),
        *build_growth_series("EEE", "A", 2020, None),
    )
    ranking_df = economies.get_fastest_growing_countries(df, date(2026, 12, 31))
    assert collect_tuples(ranking_df) == [
        ("Z", 2),
        ("shared", 2),
        ("thirds", Decimal("-0.666667")),
    ]


def test_trade_balance_uses_latest_year_of_entire_panel(spark):
    shares = {
        EXPORTS: {"AAA": 10, "BBB": None, "CCC": 25},
        IMPORTS: {"AAA": 30, "BBB": 1, "CCC": 20},
    }
    trade_rows = [
        stored(2022, share, code, indicator)
        for indicator in shares
        for code, share in shares[indicator].items()
    ]
    balances_df = economies.trade_balance(
        panel(spark, *trade_rows, stored(2022, 5, "DDD", EXPORTS))
    )
    assert collect_tuples(balances_df, "country_code", "trade_balance") == [
        ("CCC", 5),
        ("AAA", -20),
        ("BBB", None),
    ]
    assert economies.trade_balance(
        panel(spark, *trade_rows, stored(2023, None, indicator=POPULATION))
    ).isEmpty()


def test_per_capita_normalisation_never_uses_future_population(spark):
    df = panel(
        spark,
        *stored_series(2000, [8] * 4),
        *stored_series(2001, [2000, 0, 4000], indicator=POPULATION),
    )
    assert collect_sorted(
        economies.normalise_per_thousand_residents(df),
        "year",
        "population_year",
        "per_1000",
    ) == [
        (2000, None, None),
        (2001, 2001, 4.0),
        (2002, 2001, 4.0),
        (2003, 2003, 2.0),
    ]


def test_missing_year_ends_recession_spell(spark):
    df = panel(spark, *stored_series(2000, [-10, -50, None, -1, 0], indicator=GROWTH))
    assert collect_sorted(economies.find_recession_spells(df).drop("country_code")) == [
        (2000, 2001, -50, approx(-55), None),
        (2003, 2003, -1, approx(-1), 0),
    ]


def test_gaps_are_filled_only_between_observed_values(spark):
    filled_df = trends.fill_gaps(
        panel(
            spark,
            *stored_series(2000, [None, 1, None]),
            stored(2004, 7),
            stored(2005, None),
        )
    )
    assert collect_sorted(filled_df, "year", "observed", "carried", "interpolated") == [
        (2001, True, 1, 1.0),
        (2002, False, 1, 3.0),
        (2003, False, 1, 5.0),
        (2004, True, 7, 7.0),
    ]


def test_trend_statistics_preserve_cent_precision_for_large_values(spark):
    df = panel(
        spark,
        *stored_series(2000, [f"900000000000000000.0{step}" for step in range(5)]),
    )
    assert collect_sorted(
        trends.compute_rolling_stats(df).filter("year = 2002"), "moving_stddev"
    ) == [(approx(0.01),)]
    assert collect_sorted(trends.forecast_linear_trend(df), "year", "slope") == [
        (year, approx(0.01)) for year in range(2005, 2008)
    ]


def test_ties_share_rank_and_rank_change_requires_previous_year(spark):
    values = {
        "AAA": [1, 5, 1],
        "BBB": [2, 5, 2],
        "CCC": [3, None, 3],
        "DDD": [4, 1, None],
    }
    df = panel(
        spark,
        *[
            row
            for code in values
            for row in stored_series(2000, values[code], country=code)
        ],
    )
    ranks_df = rankings.rank_countries(df).filter("year > 2000")
    assert collect_sorted(
        ranks_df, "year", "country_code", "value_rank", "places_gained"
    ) == [
        (2001, "AAA", 1, 3),
        (2001, "BBB", 1, 2),
        (2001, "DDD", 3, -2),
        (2002, "AAA", 3, -2),
        (2002, "BBB", 2, -1),
        (2002, "CCC", 1, None),
    ]


def test_correlations_merged_across_small_arrow_batches_are_exact(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = np.random.default_rng(1)
    gdp = 10**12 + rng.integers(10**6, size=25)
    growth = (gdp - 10**12) // 10**4 + rng.integers(50, size=25)
    df = panel(
        spark,
        *stored_series(2000, gdp),
        *stored_series(2005, growth[5:], indicator=GROWTH),
        *stored_series(2003, [0.1] * 3, indicator=POPULATION),
    )
    assert collect_sorted(
        compute_indicator_correlations(df, default_indicators(spark))
    ) == [
        (
            GDP,
            GROWTH,
            20,
            approx(np.corrcoef(gdp[5:] - 10**12, growth[5:])[0, 1], abs=1e-9),
        ),
        (GDP, POPULATION, 3, None),
    ]


def test_duplicate_indicators_group_transitively_across_countries_and_require_five_distinct_values(
    spark,
):
    def build_identical_series(country, values, *indicators):
        return [
            row
            for code in indicators
            for row in stored_series(2000, values, country=country, indicator=code)
        ]

    df = panel(
        spark,
        *build_identical_series("IND", [1, 2, 3, 4, 5], "b", "c"),
        *build_identical_series("USA", [1, 2, 3, 4, 6], "c"),
        *build_identical_series("USA", [1, 2, 3, 4, 6, None], "Z"),
        *build_identical_series("CHN", [1, 2, 3, 4, 5], "elsewhere"),
        *build_identical_series("CHN", [1, 2, 3, 4, 4], "b", "too plain"),
    )
    assert collect_sorted(find_duplicate_indicator_groups(df)) == [
        ("Z", "Z", 3),
        ("b", "Z", 3),
        ("c", "Z", 3),
    ]


def test_per_capita_deviation_of_exactly_five_percent_is_within_tolerance(spark):
    df = panel(
        spark,
        *stored_series(2000, [300, 300, 300, 1]),
        *stored_series(2000, [3, 3, 3, 9e17], indicator=POPULATION),
        *stored_series(2000, [105, 95, 105.01, 9e17], indicator=GDP_PER_HEAD),
    )
    assert collect_sorted(panel_audits.find_per_capita_mismatches(df), "year") == [
        (2002,),
        (2003,),
    ]


def test_outliers_are_more_than_ten_mads_from_median(spark):
    zero_mad_rows = stored_series(2000, [1] * 7 + [99], country="USA")
    df = panel(
        spark, *stored_series(2000, [-0.1, 0.1] * 3 + [-1, 1.01]), *zero_mad_rows
    )
    assert collect_sorted(
        panel_audits.find_series_outliers(df), "year", "mad", "score"
    ) == [(2007, 0.1, approx(10.1))]


def test_outage_detection_orders_by_request_time_and_stops_at_run_boundary(spark):
    attempts = [
        (1, 5, None),
        (1, 1, None),
        (1, 2, "[]"),
        (1, 4, None),
        (1, 3, None),
        (2, 6, None),
        (2, 7, None),
    ]
    df = responses(
        spark,
        *[
            response(body, run, fetched_at=day(fetch_day))
            for run, fetch_day, body in attempts
        ],
    )
    assert collect_sorted(find_outage_episodes(outcomes(df.union(df)))) == [
        (5, day(1), day(3), day(5), 3, 1)
    ]

import math
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macropanel.functions.calendar import Calendar, decade_of, period_of
from macropanel.functions.numbers import (
    round_cents,
    rounded_decimal,
    stored_decimal,
    stored_percent,
)
from tests.builders import cents, collect_tuples
from tests.row_by_row import to_cents, to_decimal


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in collect_tuples(df, function(F.col("value")))]


def test_round_cents_rounds_half_to_even_in_binary(spark):
    values = [0.125, -0.125, 1.005, 1.015, 0.545, 0.004, math.inf, None]
    assert apply_column_function(spark, round_cents, values) == [
        0.12,
        -0.12,
        1.0,
        1.01,
        0.55,
        0.0,
        math.inf,
        None,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-9.9e17, 9.9e17), min_size=30))
@example(
    [
        digits * 10.0**power
        for digits in (1.2345678901234567, 2.82879384806159, 9.87654321)
        for power in range(18)
    ]
)
def test_stored_decimal_uses_shortest_representation(spark, values):
    converted = apply_column_function(
        spark, lambda value: stored_decimal(round_cents(value)), values
    )
    assert converted == [to_decimal(to_cents(value)) for value in values]


def test_stored_decimal_uses_shortest_representation_across_magnitudes(spark):
    rng = Random(1)
    values = [
        to_cents(rng.choice([1, -1]) * 10 ** rng.uniform(11, 17.99))
        for _ in range(50_000)
    ]
    converted = apply_column_function(spark, stored_decimal, values)
    assert [
        value for value, actual in zip(values, converted) if actual != to_decimal(value)
    ] == []


def test_stored_decimal_returns_null_for_out_of_range_and_non_finite_values(spark):
    assert (
        apply_column_function(spark, stored_decimal, [1e18, -1e300, math.inf, math.nan])
        == [None] * 4
    )


def test_percentages_round_half_away_from_zero(spark):
    rounded = apply_column_function(
        spark, stored_percent, [0.125, -0.125, 1.005, 99_999_999.994]
    )
    assert rounded == [
        cents("0.13"),
        cents("-0.13"),
        cents("1.01"),
        Decimal("99999999.99"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stored_percent_raises_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="does not fit"):
        apply_column_function(spark, stored_percent, [99_999_999.995])


def test_decades_are_floored(spark):
    assert apply_column_function(
        spark, decade_of, [2009, 2010, 2019, 2020, -1, None]
    ) == [2000, 2010, 2010, 2020, -10, None]


def test_boundary_year_belongs_to_earlier_period(spark):
    expected = {
        1999: None,
        2000: "2000s",
        2010: "2000s",
        2011: "2010-2015",
        2015: "2010-2015",
        2016: "2015-2020",
        2020: "2015-2020",
        2021: "2020s",
        2025: "2020s",
        2026: None,
    }
    assert apply_column_function(spark, period_of, list(expected)) == list(
        expected.values()
    )


def test_rounded_decimal_rounds_shortest_representation_half_away_from_zero(spark):
    expected = {
        1.005: "1.01",
        0.125: "0.13",
        -0.125: "-0.13",
        0.004999: "0.00",
        2e17: "200000000000000000",
        1e18: None,
    }
    assert apply_column_function(spark, rounded_decimal, list(expected)) == list(
        map(cents, expected.values())
    )


@pytest.mark.parametrize(
    "edges, labels",
    [
        ((1990, 1990, 2000), "ab"),
        ((2000, 1990), "a"),
        ((1990, 2000), "ab"),
        ((1990,), ""),
    ],
)
def test_calendar_edges_must_ascend_and_match_labels(edges, labels):
    with pytest.raises(ValueError, match="edge"):
        Calendar(1990, edges, list(labels))

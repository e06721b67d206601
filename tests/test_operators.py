"""Tests that compare the generic operators with brute-force implementations."""

from itertools import pairwise
from random import Random

import pytest
from hypothesis import strategies as st

from macropanel.operators.components import connected_components
from macropanel.operators.groups import MAX_GROUP_ROWS_CONF, split_by_group_size
from macropanel.operators.ordering import with_row_index, with_running_totals
from macropanel.schemas import Table
from tests.builders import collect_sorted

TARGET = Table(
    "target",
    ["key"],
    {"key": "int", "label": "string", "value": "int", "updated_at": "int"},
)
RUNS = Table(
    "runs",
    ["run_at", "key"],
    {"key": "int", "label": "string", "value": "int", "run_at": "int"},
)
ROWS_BY_KEY = st.dictionaries(
    st.integers(0, 12),
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
)


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    indexed_df, count = with_row_index(
        spark.range(0, 3000, 3).selectExpr("-id AS value").repartition(5),
        ["value"],
        "position",
    )
    assert count == 1000
    assert collect_sorted(indexed_df, "position", "value") == list(
        enumerate(range(-2997, 1, 3))
    )


def test_split_by_group_size_separates_oversized_group_with_null_key(spark, configure):
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 2, "key string")
    assert split_by_group_size(df, ["key"])[1] is None
    configure(MAX_GROUP_ROWS_CONF, "2")
    assert [
        collect_sorted(split_df) for split_df in split_by_group_size(df, ["key"])
    ] == [[("a",)] * 2, [(None,)] * 3]


@pytest.mark.parametrize("group_limit", ["1000", "100", "0"])
def test_running_totals_are_independent_of_group_size_limit(
    spark, configure, many_partitions, group_limit
):
    configure(MAX_GROUP_ROWS_CONF, group_limit)
    rng = Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(60), rng.randrange(-3, 9))
        for _ in range(300)
    ]
    expected = [
        (
            group,
            position,
            weight,
            sum(row[2] for row in rows if row[0] == group and row[1] < position),
            sum(row[2] for row in rows if row[0] == group),
        )
        for group, position, weight in rows
    ]
    df = spark.createDataFrame(rows, "name string, position int, weight int")
    assert collect_sorted(
        with_running_totals(df, ["name"], ["position"], {"sum": df["weight"]})
    ) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(range(100, 400))
    Random(5).shuffle(chain)
    edges = [
        *pairwise(chain),
        *[(50, leaf) for leaf in range(1, 50)],
        (1, 50),
        (999, 999),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert collect_sorted(components_df) == [(node, 1, 50) for node in range(1, 51)] + [
        (node, 100, 300) for node in sorted(chain)
    ]

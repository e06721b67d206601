"""Select one row per group using aggregation.

Partial aggregation combines rows before the shuffle, so each task emits at most one row per group,
even for heavily skewed groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_col: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key, adding any ``extra_aggs`` computed over its group.

    Null keys compare equal. Rows that tie on ``order_col`` must be exact duplicates.
    """
    return _select_row_per_key(rows, keys, order_col, F.min_by, extra_aggs)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_col: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Like :func:`keep_first`, but keep the row with the highest ``order_col``."""
    return _select_row_per_key(rows, keys, order_col, F.max_by, extra_aggs)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: Column | str,
    agg_func: Callable[..., Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    # One aggregate per column lets Spark prune columns that are unused downstream.
    aggregates = {
        name: agg_func(name, order_col) for name in rows.columns if name not in keys
    } | extra_aggs
    deduplicated = rows.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return deduplicated.select(*rows.columns, *extra_aggs)

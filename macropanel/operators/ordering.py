"""Row numbering and running totals that never send a skewed group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.groups import split_by_group_size
from macropanel.operators.lookup import lookup
from macropanel.scratch import checkpoint_rows


def with_row_index(
    rows: DataFrame, order_cols: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a global zero-based row index in the given order, and return the result with its row count.

    Each sorted partition numbers its own rows, so only per-partition statistics are collected to the driver.
    """
    indexed = checkpoint_rows(
        rows.orderBy(*order_cols).withColumns(
            {
                "_block": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed.groupBy("_block").agg(F.min(index_col), F.count("*")).collect()
    )
    offsets, row_count = {}, 0
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = row_count - first_id
        row_count += partition_size
    offset = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )[F.col("_block")]
    return (
        indexed.withColumn(index_col, F.col(index_col) + offset).drop("_block"),
        row_count,
    )


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named weight.

    ``_before`` sums the weight over the group's rows that sort strictly before the row, so ties
    share it; ``_total`` sums it over the whole group. Weights must be integers or decimals, and
    the group and order columns must not be null. ``rows`` is read more than once.

    Small groups use a window function. Skewed groups are range-partitioned into blocks and summed in parallel.
    """
    small_group_rows, skewed_rows = split_by_group_size(rows, group_cols)
    windowed = small_group_rows.withColumns(
        _build_window_totals(group_cols, order_cols, weights)
    )
    if skewed_rows is None:
        return windowed
    totals = checkpoint_rows(
        _compute_block_totals(skewed_rows, group_cols, order_cols, weights)
    )
    return windowed.unionByName(
        lookup(skewed_rows, totals, [*group_cols, *order_cols], "inner")
    )


def _build_window_totals(
    group_cols: Sequence[str], order_cols: Sequence[str], weights: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, weight in weights.items():
        totals[f"{name}_before"] = F.sum(weight).over(cumulative_window) - F.sum(
            weight
        ).over(ties_window)
        totals[f"{name}_total"] = F.sum(weight).over(full_window)
    return totals


def _compute_block_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per distinct sort key by adding the preceding blocks' totals to those within its block."""
    key_sums = checkpoint_rows(
        rows.groupBy(*group_cols, *order_cols)
        .agg(*[F.sum(weight).alias(f"_{name}") for name, weight in weights.items()])
        .repartitionByRange(*group_cols, *order_cols)
        .withColumn("_block", F.spark_partition_id())
    )
    block_key = [*group_cols, "_block"]
    block_offsets = (
        key_sums.groupBy(*block_key)
        .agg(*[F.sum(f"_{name}").alias(f"_{name}_sum") for name in weights])
        .withColumns(
            _build_window_totals(
                group_cols,
                ["_block"],
                {f"_{name}": F.col(f"_{name}_sum") for name in weights},
            )
        )
    )
    local_totals = key_sums.withColumns(
        _build_window_totals(
            block_key, order_cols, {name: F.col(f"_{name}") for name in weights}
        )
    )
    return local_totals.join(block_offsets, block_key).select(
        *group_cols,
        *order_cols,
        *[
            (F.col(f"{name}_before") + F.col(f"_{name}_before")).alias(f"{name}_before")
            for name in weights
        ],
        *[F.col(f"_{name}_total").alias(f"{name}_total") for name in weights],
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based row number in ``place``.

    Spark also applies the row number limit before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)

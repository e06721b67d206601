"""Correlations between indicators, using pairwise-complete country-year observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import ratio
from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.lookup import lookup
from macropanel.schemas import COUNTRY_YEAR_KEY
from macropanel.scratch import checkpoint_rows

PAIR_COLUMNS = ["indicator_a", "indicator_b"]
MOMENTS_SCHEMA = """
    indicator_a string, indicator_b string, points bigint, products double,
    mean_a double, squares_a double, low_a double, high_a double,
    mean_b double, squares_b double, low_b double, high_b double"""


def compute_indicator_correlations(
    panel: DataFrame, indicators: DataFrame, min_points: int = 3
) -> DataFrame:
    """Compute the Pearson correlation for each pair of catalog indicators; null if either is constant.

    To avoid a row-level self-join, each task converts a batch of country-years to a matrix and
    emits one row of centred moments per indicator pair. Spark then merges these partial aggregates.
    """
    tracked_rows = lookup(
        drop_null_values(panel),
        indicators.select("indicator_code"),
        ["indicator_code"],
        "left_semi",
    )
    cells = F.collect_list(
        F.struct("indicator_code", F.col("value").cast("double").alias("value"))
    )
    country_years = (
        tracked_rows.groupBy(*COUNTRY_YEAR_KEY)
        .agg(cells.alias("cells"))
        .select("cells")
    )
    partial_moments = checkpoint_rows(
        country_years.mapInArrow(_compute_batch_moments, MOMENTS_SCHEMA)
    )

    points = F.col("points")
    pooled_means = partial_moments.groupBy(*PAIR_COLUMNS).agg(
        *[
            (F.sum(points * F.col(f"mean_{side}")) / F.sum(points)).alias(
                f"centre_{side}"
            )
            for side in "ab"
        ]
    )
    delta = {side: F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"}
    norm = {
        side: F.sqrt(
            F.sum(F.col(f"squares_{side}") + points * delta[side] * delta[side])
        )
        for side in "ab"
    }
    has_variance = {side: F.min(f"low_{side}") < F.max(f"high_{side}") for side in "ab"}
    correlation = ratio(
        F.sum(F.col("products") + points * delta["a"] * delta["b"]),
        norm["a"] * norm["b"],
    )
    return (
        lookup(partial_moments, checkpoint_rows(pooled_means), PAIR_COLUMNS, "inner")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum(points).alias("points"),
            F.when(has_variance["a"] & has_variance["b"], correlation).alias(
                "correlation"
            ),
        )
        .filter(points >= min_points)
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cells"].flatten()
        encoded = cells.field("indicator_code").dictionary_encode()
        codes = np.array(encoded.dictionary.to_pylist(), dtype=object)
        matrix = np.full((batch.num_rows, len(codes)), np.nan)
        matrix[batch["cells"].value_parent_indices(), encoded.indices] = cells.field(
            "value"
        )
        has_value = ~np.isnan(matrix)
        for col_idx, code in enumerate(codes):
            row_mask = has_value[:, col_idx]
            pair_mask = (codes > code) & has_value[row_mask].any(axis=0)
            if pair_mask.any():
                b = matrix[np.ix_(row_mask, pair_mask)]
                a = np.where(np.isnan(b), np.nan, matrix[row_mask, col_idx][:, None])
                pair_codes = {
                    "indicator_a": [code] * b.shape[1],
                    "indicator_b": list(codes[pair_mask]),
                }
                yield pa.RecordBatch.from_pydict(
                    {**pair_codes, **_compute_column_moments(a, b)}
                )


def _compute_column_moments(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Compute moments for corresponding columns of ``a`` and ``b``, which must have the same NaN mask."""
    centred, stats = {}, {}
    for side, values in {"a": a, "b": b}.items():
        mean = np.nanmean(values, axis=0)
        centred[side] = values - mean
        stats |= {
            f"mean_{side}": mean,
            f"squares_{side}": np.nansum(centred[side] ** 2, axis=0),
            f"low_{side}": np.nanmin(values, axis=0),
            f"high_{side}": np.nanmax(values, axis=0),
        }
    return {
        "points": (~np.isnan(b)).sum(axis=0),
        "products": np.nansum(centred["a"] * centred["b"], axis=0),
        **stats,
    }

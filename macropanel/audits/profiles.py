"""Approximate data profiling with bounded-size sketches, and stratified sampling for spot checks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_finite
from macropanel.operators.cleaning import drop_missing
from macropanel.operators.lookup import lookup
from macropanel.operators.ordering import with_running_totals
from macropanel.schemas import PANEL_KEY, SERIES_KEY, Table
from macropanel.scratch import checkpoint_rows
from macropanel.sinks.store import Store

KEY_SKETCHES = Table(
    "key_sketches", ["run_at"], {"run_at": "timestamp", "sketch": "binary"}
)
# HyperLogLog sketches of 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_coverage_by_year(observations: DataFrame) -> DataFrame:
    """Return the exact count of complete rows and approximate distinct country, indicator and series counts per year."""
    distinct_keys = {
        "country_count": ["country_code"],
        "indicator_count": ["indicator_code"],
        "series_count": SERIES_KEY,
    }
    estimates = [
        F.hll_sketch_estimate(_build_hll_sketch(columns)).alias(name)
        for name, columns in distinct_keys.items()
    ]
    return (
        _drop_incomplete_rows(observations)
        .groupBy("year")
        .agg(F.count("*").alias("row_count"), *estimates)
    )


def update_key_sketches(store: Store, observations: DataFrame) -> None:
    """Merge new observations into the stored HLL sketch for their run. The update is idempotent."""
    store.create(KEY_SKETCHES)
    new_sketches = (
        _drop_incomplete_rows(observations)
        .groupBy("run_at")
        .agg(_build_hll_sketch(PANEL_KEY).alias("sketch"))
    )
    merged = (
        new_sketches.union(store.read(KEY_SKETCHES))
        .groupBy("run_at")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    store.replace({KEY_SKETCHES: merged})


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct key counts from one sketch per run."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("run_at"))
    return sketches.select(
        "run_at",
        F.hll_sketch_estimate("sketch").alias("run_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each indicator's finite raw values, within 0.1% rank error."""
    quantiles = _approx_quantile_columns(
        "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy=1_000
    )
    return (
        observations.filter(
            F.col("indicator_code").isNotNull() & is_finite(F.col("value"))
        )
        .groupBy("indicator_code")
        .agg(F.count("*").alias("value_count"), *quantiles)
    )


def estimate_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate latency percentiles per run and overall (null ``run_at``), within 0.01% rank error."""
    quantiles = _approx_quantile_columns(
        "elapsed_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, accuracy=10_000
    )
    latencies = responses.select("response_id", "run_at", "elapsed_ms").distinct()
    return latencies.rollup("run_at").agg(F.count("*").alias("responses"), *quantiles)


def sample_series(
    panel: DataFrame, fraction: Decimal = Decimal("0.1"), seed: int = 1
) -> DataFrame:
    """Sample exactly ``fraction`` of each indicator's series, rounded up, and return all their rows.

    Series are selected in seeded hash order, so the sample doesn't depend on partitioning or row order.
    """
    sample_hash = F.xxhash64(F.lit(seed), *SERIES_KEY)
    series_keys = checkpoint_rows(
        panel.select(*SERIES_KEY).distinct().withColumn("draw", sample_hash)
    )
    ranked = with_running_totals(
        series_keys, ["indicator_code"], ["draw", "country_code"], {"series": F.lit(1)}
    )
    sampled_keys = ranked.filter(
        F.col("series_before") < F.col("series_total") * F.lit(fraction)
    ).select(*SERIES_KEY)
    return lookup(panel, checkpoint_rows(sampled_keys), SERIES_KEY, "left_semi")


def _drop_incomplete_rows(observations: DataFrame) -> DataFrame:
    return drop_missing(observations).dropna(subset=PANEL_KEY)


def _build_hll_sketch(columns: list[str]) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)


def _approx_quantile_columns(
    column: str, probabilities: dict[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(column, list(probabilities.values()), accuracy)
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]

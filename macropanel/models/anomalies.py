"""Anomaly scores that rank incoming observations for review.

A value's scaled residual (``surprise``) is its deviation from a baseline interpolated from the neighbouring
stored years, in units of the series' typical yearly step. Part of a residual is expected if countries of
similar income also show it for that indicator, or if the same country shows it in related indicators, whose
codes share the topic before the first dot. The explained part and the remaining noise are estimated
per indicator from the stored panel, treating each stored value as a new observation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.audits.panel import find_series_outliers
from macropanel.catalog import GDP_PER_HEAD
from macropanel.functions.numbers import is_number, ratio
from macropanel.operators.cleaning import drop_missing, drop_null_values
from macropanel.operators.groups import repartition_by_group, split_by_group_size
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import filter_indicator_values
from macropanel.operators.scope import build_scope_filter
from macropanel.operators.series import (
    interpolate_from_neighbours,
    series_window,
    year_if_not_null,
)
from macropanel.schemas import PANEL_KEY, SERIES_KEY, Table
from macropanel.scratch import checkpoint_rows, staged
from macropanel.sinks.store import Store

ANOMALY_MODEL = Table(
    "anomaly_model",
    ["indicator_code"],
    {
        "indicator_code": "string",
        **dict.fromkeys(
            ["peer_weight", "related_weight", "noise", "usual_size", "size_spread"],
            "double",
        ),
    },
)
# Residuals are clipped to this bound before fitting or averaging, to limit the influence of one extreme value.
RESIDUAL_CAP = 4.0
# Each indicator's fit is regularised with this many pseudo-observations of typical, unexplained residuals.
PRIOR_VALUES = 10
# Lower bounds on the typical step: a fraction of the series' mean magnitude, and an absolute floor.
MIN_RELATIVE_STEP, MIN_STEP = 0.01, 0.01
MIN_HISTORY = 4


def score_anomalies(
    observations: DataFrame,
    panel: DataFrame,
    store: Store,
    review_threshold: float = 10.0,
) -> DataFrame:
    """Return one row per delivery with its ``expected`` value and ``score``, roughly in standard deviations.

    ``basis`` names the reference for the score: the 'stored' value of the same key, if the delivery is
    closer to that than to the model; the series' 'history'; or, for a new or very short series, the
    magnitudes of its 'indicator' elsewhere. All three are null if there is no reference or no numeric value.
    """
    df = _with_baselines(
        panel, observations.select("seq", "run_at", *PANEL_KEY, "value")
    )
    df = _with_context(
        staged(lookup(df, _assign_income_bands(panel), ["country_code"]))
    )

    # Stored values have a null run_at. Filtering on it lets Spark drop the other rows before the context shuffles.
    store.replace(
        {
            ANOMALY_MODEL: _fit_anomaly_model(
                df.filter(F.col("run_at").isNull() & F.col("seq").isNull())
            )
        }
    )
    deliveries = build_scope_filter(observations, ["run_at"])(df).filter(
        F.col("seq").isNotNull()
    )
    joined_df = lookup(deliveries, store.read(ANOMALY_MODEL), ["indicator_code"])
    scored_df = joined_df.select(
        "seq", "run_at", *PANEL_KEY, "value", _build_score_column().alias("verdict")
    )
    needs_review = F.coalesce(F.col("score") > review_threshold, F.lit(False))
    return (
        scored_df.select("*", "verdict.*")
        .drop("verdict")
        .withColumn("needs_review", needs_review)
    )


def _with_baselines(panel: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the distinct deliveries and the non-outlier stored values, each with the baseline for its key.

    A single shuffle by series co-locates them. Only deliveries in skewed series get their baselines through a join.
    """
    stored_values = drop_null_values(panel).select(
        *PANEL_KEY, F.col("value").cast("double").alias("stored")
    )
    outliers = checkpoint_rows(
        find_series_outliers(panel).select(*PANEL_KEY, F.lit(True).alias("outlier"))
    )
    history_df = stored_values.unionByName(outliers, allowMissingColumns=True)
    deliveries, skewed_df = split_by_group_size(deliveries, SERIES_KEY)
    df = (
        _compute_baselines(history_df, deliveries)
        .select("*", F.inline("rows"))
        .drop("rows")
    )
    if skewed_df is None:
        return df
    skewed_keys = checkpoint_rows(
        drop_missing(skewed_df).select(*PANEL_KEY).dropna().distinct()
    )
    placeholders = deliveries.limit(0).unionByName(
        skewed_keys, allowMissingColumns=True
    )
    baselines = checkpoint_rows(
        _compute_baselines(
            build_scope_filter(skewed_keys)(history_df), placeholders
        ).drop("rows")
    )
    return df.unionByName(lookup(skewed_df.distinct(), baselines, PANEL_KEY))


def _group_by_key(history_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each key's non-outlier ``stored`` value, and a ``rows`` array of that value and the distinct deliveries."""
    combined_df = history_df.unionByName(deliveries, allowMissingColumns=True)
    is_delivery = F.isnull("stored") & F.isnull("outlier")
    is_inlier = F.count("outlier") == 0
    # Adding zero normalises -0.0 to 0.0; collect_set would treat them as distinct.
    delivery_rows = F.collect_set(
        F.when(
            is_delivery,
            F.struct("seq", "run_at", (F.col("value") + 0.0).alias("value")),
        )
    )
    stored_rows = F.collect_list(
        F.when(
            F.isnotnull("stored"),
            F.struct("seq", "run_at", F.col("stored").alias("value")),
        )
    )
    rows = F.when(is_inlier, F.concat(stored_rows, delivery_rows)).otherwise(
        delivery_rows
    )
    grouped = repartition_by_group(
        combined_df, SERIES_KEY, combined_df.count()
    ).groupBy(*PANEL_KEY)
    return grouped.agg(
        F.when(is_inlier, F.max("stored")).alias("stored"), rows.alias("rows")
    )


def _compute_baselines(history_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each key's ``rows`` and ``stored`` value, its ``baseline`` from other years, and the typical ``step``."""
    stored = F.col("stored")
    window = Window.partitionBy(*SERIES_KEY)
    stored_year = year_if_not_null("stored")
    previous = F.last(stored, ignorenulls=True).over(
        series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_magnitude = F.avg(F.abs(stored)).over(window)
    step = F.greatest(
        F.avg("move").over(window), MIN_RELATIVE_STEP * mean_magnitude, F.lit(MIN_STEP)
    )
    # Outside the stored year range, allow one more step of drift for each year.
    first_year = F.min(stored_year).over(window)
    last_year = F.max(stored_year).over(window)
    horizon = F.greatest(
        first_year - F.col("year"), F.col("year") - last_year, F.lit(1)
    )
    has_history = F.count(stored).over(window) >= MIN_HISTORY
    has_key = (
        F.isnotnull("country_code")
        & F.isnotnull("indicator_code")
        & F.isnotnull("year")
    )
    return (
        _group_by_key(history_df, deliveries)
        .withColumns(
            {
                "move": F.abs(stored - previous),
                "baseline": interpolate_from_neighbours("stored"),
            }
        )
        .select(
            *PANEL_KEY,
            "rows",
            stored,
            "baseline",
            F.when(has_key & has_history, step * horizon).alias("step"),
        )
    )


def _assign_income_bands(panel: DataFrame) -> DataFrame:
    """Bucket countries by typical GDP per capita, in bands half an order of magnitude wide."""
    band = F.floor(2 * F.avg(F.log10("value")))
    return checkpoint_rows(
        filter_indicator_values(panel, GDP_PER_HEAD)
        .groupBy("country_code")
        .agg(band.alias("band"))
    )


def _with_context(staged_df: DataFrame) -> DataFrame:
    """Add the clipped residual ``surprise`` and its means over ``peer`` and ``related`` rows of the same run and year.

    The ``circle`` column identifies such a group across all years. Small groups are shuffled whole, which keeps
    a series' years adjacent so they compress well. Skewed groups skip that shuffle and join to their few totals.
    """
    residual = (F.col("value") - F.col("baseline")) / F.col("step")
    clipped = F.when(
        is_number(residual),
        F.greatest(F.least(residual, F.lit(RESIDUAL_CAP)), F.lit(-RESIDUAL_CAP)),
    )
    context_keys = {
        "peer": F.xxhash64("run_at", "indicator_code", "band"),
        "related": F.xxhash64(
            "run_at", "country_code", F.substring_index("indicator_code", ".", 1)
        ),
    }
    aggs = {"total": F.sum(clipped), "members": F.count(clipped)}
    join_key = F.xxhash64("circle", "year").alias("group")
    year_window = Window.partitionBy("circle", "year", "run_at")
    # The row's own residual is replaced with zero, which also shrinks the mean of a small group.
    context_mean = F.coalesce(
        ratio(F.col("total") - clipped, F.col("members")), F.lit(0.0)
    )
    df = staged_df
    for name, context_key in context_keys.items():
        small_groups_df, skewed_df = split_by_group_size(
            staged_df.withColumn("circle", context_key), ["circle"]
        )
        df = df.withColumn("circle", context_key)
        parts = []
        if skewed_df is not None:
            totals = checkpoint_rows(
                skewed_df.groupBy(join_key).agg(
                    *[agg.alias(alias) for alias, agg in aggs.items()]
                )
            )
            parts.append(
                lookup(df.select("*", join_key), totals, ["group"], "inner").drop(
                    "group"
                )
            )
            df = lookup(df.select("*", join_key), totals, ["group"], "left_anti").drop(
                "group"
            )
        repartitioned_df = repartition_by_group(df, ["circle"], small_groups_df.count())
        parts.append(
            repartitioned_df.withColumns(
                {alias: agg.over(year_window) for alias, agg in aggs.items()}
            )
        )
        df = (
            reduce(DataFrame.unionByName, parts)
            .withColumn(name, context_mean)
            .drop("circle", *aggs)
        )
    return df.withColumn("surprise", clipped)


def _fit_anomaly_model(stored_df: DataFrame) -> DataFrame:
    """Fit, per indicator, a ridge regression of the residual on both context means, plus value magnitude statistics."""
    terms = {
        "p": F.col("peer"),
        "r": F.col("related"),
        "s": F.coalesce("surprise", F.lit(0.0)),
    }
    stats_df = stored_df.groupBy("indicator_code").agg(
        *[
            F.sum(terms[pair[0]] * terms[pair[1]]).alias(pair)
            for pair in ("pp", "pr", "rr", "ps", "rs", "ss")
        ],
        F.count("surprise").alias("values"),
        F.avg(F.asinh("value")).alias("usual_size"),
        F.greatest(F.stddev_pop(F.asinh("value")), F.lit(1.0)).alias("size_spread"),
    )
    pp, rr, ss = (F.col(pair) + PRIOR_VALUES for pair in ("pp", "rr", "ss"))
    pr, ps, rs = F.col("pr"), F.col("ps"), F.col("rs")
    peer_weight = (rr * ps - pr * rs) / (pp * rr - pr * pr)
    related_weight = (pp * rs - pr * ps) / (pp * rr - pr * pr)
    noise = F.sqrt(
        (ss - peer_weight * ps - related_weight * rs) / (F.col("values") + PRIOR_VALUES)
    )
    return stats_df.withColumns(
        {"peer_weight": peer_weight, "related_weight": related_weight, "noise": noise}
    )


def _build_score_column() -> Column:
    value, step = F.col("value"), F.col("step")

    def build_result(basis: str, expected: Column, score: Column) -> Column:
        result = F.struct(
            score.alias("score"),
            expected.alias("expected"),
            F.lit(basis).alias("basis"),
        )
        return F.when(is_number(score), result)

    def score_against(basis: str, expected: Column) -> Column:
        return build_result(
            basis, expected, ratio(F.abs(value - expected), step * F.col("noise"))
        )

    explained = F.col("peer_weight") * F.col("peer") + F.col("related_weight") * F.col(
        "related"
    )
    magnitude_score = F.abs(F.asinh(value) - F.col("usual_size")) / F.col("size_spread")
    return F.coalesce(
        F.least(
            score_against("stored", F.col("stored")),
            score_against("history", F.col("baseline") + step * explained),
        ),
        build_result("indicator", F.sinh("usual_size"), magnitude_score),
    )

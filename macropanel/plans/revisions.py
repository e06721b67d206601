"""Track revisions to stored values across runs.

``facts`` are the cleaned rows of loadable runs, as provided by :class:`macropanel.plans.backlog.Backlog`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_finite, ratio
from macropanel.schemas import (
    PANEL_KEY,
    KEY_COLUMNS,
    RUN_PANEL_KEY,
    STORED_VALUE_TYPE,
    Table,
)
from macropanel.sinks.store import Store

REVISION_HISTORY = Table(
    "revision_history",
    [*PANEL_KEY, "version"],
    {
        **KEY_COLUMNS,
        "version": "int",
        "value": STORED_VALUE_TYPE,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)


def pending_changes(panel: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the keys that loading ``facts`` would 'insert', 'fill' (stored value is null) or 'revise'."""
    action = (
        F.when(~F.col("is_stored"), "insert")
        .when(F.col("old_value").isNull(), "fill")
        .otherwise("revise")
    )
    return (
        _get_old_and_new_values(panel, facts)
        .filter(
            F.col("run_at").isNotNull()
            & ~F.col("new_value").eqNullSafe(F.col("old_value"))
        )
        .select(*PANEL_KEY, action.alias("action"), "old_value", "new_value", "run_at")
    )


def get_merged_values(panel: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each key's value after upserting ``facts``, with its source run (null for stored values)."""
    return _get_old_and_new_values(panel, facts).select(
        *PANEL_KEY,
        F.coalesce("new_value", "old_value").alias("value"),
        F.col("run_at").alias("source_run")
    )


def write_history(store: Store, panel: DataFrame, facts: DataFrame) -> None:
    """Write the SCD Type 2 history of each key's value. A null ``valid_from`` or ``valid_to`` is open-ended.

    A key has at most one row per run, which bounds the window partition size.
    """
    timeline = _build_value_timeline(panel, facts).withColumnRenamed(
        "run_at", "valid_from"
    )
    window = Window.partitionBy(*PANEL_KEY).orderBy(F.asc_nulls_first("valid_from"))
    is_new_version = (F.row_number().over(window) == 1) | ~F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    versions = (
        timeline.withColumn("opens", is_new_version)
        .filter("opens")
        .withColumns(
            {
                "version": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )
    store.replace({REVISION_HISTORY: versions})


def revision_stats(observations: DataFrame) -> DataFrame:
    """Return revision counts and magnitude per indicator, comparing each key's unrounded first and last releases."""
    first, last = F.col("first"), F.col("last")
    releases = (
        observations.dropna(subset=PANEL_KEY)
        .filter(is_finite(F.col("value")))
        .groupBy(*PANEL_KEY)
        .agg(
            F.min_by("value", F.struct("run_at", "seq")).alias("first"),
            F.max_by("value", F.struct("run_at", F.bitwise_not("seq"))).alias("last"),
            (F.min("run_at") < F.max("run_at")).alias("released_again"),
        )
    )
    return (
        releases.filter("released_again")
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("keys_compared"),
            F.count_if(last > first).alias("revised_up"),
            F.count_if(last < first).alias("revised_down"),
            F.avg(ratio(100 * F.abs(last - first), F.abs(first))).alias(
                "mean_abs_revision_pct"
            ),
        )
    )


def _build_value_timeline(panel: DataFrame, facts: DataFrame) -> DataFrame:
    """Union the incoming and stored values of every key. Stored values have a null ``run_at``."""
    return facts.select(*RUN_PANEL_KEY, "value").unionByName(
        panel.select(*PANEL_KEY, "value"), allowMissingColumns=True
    )


def _get_old_and_new_values(panel: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each key's ``is_stored`` flag and ``old_value``, plus ``new_value`` and ``run_at`` from its latest run."""
    is_stored = F.col("run_at").isNull()
    return (
        _build_value_timeline(panel, facts)
        .groupBy(*PANEL_KEY)
        .agg(
            F.bool_or(is_stored).alias("is_stored"),
            F.max(F.when(is_stored, F.col("value"))).alias("old_value"),
            F.max_by("value", "run_at").alias("new_value"),
            F.max("run_at").alias("run_at"),
        )
    )

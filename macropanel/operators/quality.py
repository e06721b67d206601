"""Run-level data quality checks. One invalid row rejects its run, since the extraction may be unreliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.calendar import STANDARD_CALENDAR, Calendar
from macropanel.functions.numbers import rounded_decimal
from macropanel.functions.rules import (
    fits_storage,
    is_invalid,
    check_quality_rules,
    check_storage_limits,
)
from macropanel.operators.cleaning import (
    clean_observations,
    drop_missing,
    deduplicate_observations,
    passes_cleaning,
    with_cleaning_flags,
)
from macropanel.operators.lookup import lookup
from macropanel.scratch import checkpoint_rows


def exclude_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop rows whose run is listed in ``runs``, a stored or checkpointed table."""
    return lookup(rows, runs.select("run_at"), ["run_at"], "left_anti").select(
        *rows.columns
    )


def clean_valid_runs(observations: DataFrame) -> DataFrame:
    """Return the cleaned rows of runs that pass the quality rules.

    The rules depend only on a row's key, so invalid rows can be deduplicated separately.
    """
    invalid_rows = drop_missing(
        deduplicate_observations(observations.filter(is_invalid()))
    )
    return exclude_runs(
        clean_observations(with_cleaning_flags(observations)),
        checkpoint_rows(invalid_rows.select("run_at").distinct()),
    )


def compute_run_metrics(
    runs: DataFrame,
    flagged_rows: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
    **extra_rules: Column
) -> DataFrame:
    """Compute cleaning and quality metrics from ``flagged_rows`` for each ``run_at`` in ``runs``.

    ``extracted`` counts non-null values, ``duplicates`` those that repeat a key, and ``kept`` those that
    pass cleaning. One column per quality rule, including ``extra_rules``, counts violations among the
    kept rows. ``broken_rule`` names the first violated quality rule, if any, ignoring ``extra_rules``.
    """
    rules = check_quality_rules(calendar)
    is_clean = passes_cleaning()
    extracted_count = F.coalesce(F.sum("deliveries"), F.lit(0))
    metrics = {
        "extracted": extracted_count,
        "duplicates": extracted_count - F.count_if("is_first"),
        "kept": F.count_if(is_clean),
    }
    metrics |= {
        rule: F.count_if(is_clean & is_violated)
        for rule, is_violated in (rules | extra_rules).items()
    }
    return (
        flagged_rows.unionByName(
            runs.select("run_at").distinct(), allowMissingColumns=True
        )
        .groupBy("run_at")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn(
            "broken_rule",
            F.coalesce(*[F.when(F.col(rule) > 0, rule) for rule in rules]),
        )
    )


def quality_report(observations: DataFrame) -> DataFrame:
    """Count violations per run and rule. A run with no non-null values violates 'empty_run'."""
    is_empty = F.col("extracted") == 0
    return (
        compute_run_metrics(observations, with_cleaning_flags(observations))
        .withColumns(
            {
                "empty_run": is_empty.cast("bigint"),
                "run_passed": ~is_empty & F.col("broken_rule").isNull(),
            }
        )
        .unpivot(
            ["run_at", "kept", "run_passed"],
            [*check_quality_rules(), "empty_run"],
            "rule",
            "violations",
        )
        .select(
            "run_at",
            "rule",
            F.col("kept").alias("checked_rows"),
            "violations",
            "run_passed",
        )
    )


def conforming_rows(rows: DataFrame) -> DataFrame:
    """Return rows within the storage limits, with values rounded and cast to the storage type."""
    return rows.filter(fits_storage()).withColumn(
        "value", rounded_decimal(F.col("value"))
    )


def find_storage_violations(rows: DataFrame) -> DataFrame:
    """Return one row per field that violates a storage limit, with the problem and the length of overlong text."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            problem.alias("problem"),
            F.when(problem == "too_long", F.length(F.col(name).cast("string"))).alias(
                "found_length"
            ),
        )
        for name, problem in check_storage_limits().items()
    ]
    return (
        rows.select("seq", "run_at", F.inline(F.array(*checks)))
        .filter(F.col("problem").isNotNull())
        .select("seq", "column_name", "run_at", "problem", "found_length")
    )

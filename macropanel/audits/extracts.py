"""Data quality checks for extracted observations before cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.lookup import lookup
from macropanel.operators.picking import keep_first
from macropanel.schemas import PANEL_KEY, RUN_PANEL_KEY
from macropanel.scratch import checkpoint_rows


def duplicate_conflicts(observations: DataFrame) -> DataFrame:
    """Report duplicate keys within a run, with the retained value and the number of distinct values.

    Most keys are unique, so rows are prefiltered by key hash count before the exact aggregation.
    """
    hashed = drop_null_values(observations).select(
        "seq", *RUN_PANEL_KEY, "value", F.xxhash64(*RUN_PANEL_KEY).alias("key_hash")
    )
    duplicate_hashes = checkpoint_rows(
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = lookup(hashed, duplicate_hashes, ["key_hash"], "left_semi").distinct()
    value_counts = candidates.groupBy(*RUN_PANEL_KEY, "value").agg(
        F.count("*").alias("copies"), F.min("seq").alias("seq")
    )
    key_stats = value_counts.groupBy(*RUN_PANEL_KEY).agg(
        F.min("seq").alias("kept_seq"),
        F.sum("copies").alias("copies"),
        F.min_by("value", "seq").alias("kept_value"),
        F.count("*").alias("distinct_values"),
    )
    is_masked_by_nan = F.isnan("kept_value") & (F.col("distinct_values") > 1)
    return key_stats.filter(F.col("copies") > 1).select(
        "kept_seq",
        *RUN_PANEL_KEY,
        "copies",
        "kept_value",
        "distinct_values",
        is_masked_by_nan.alias("lost_to_nan"),
    )


def unknown_codes(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Find country codes missing from the catalog, suggesting for each the code whose name matches the most rows."""
    rows_with_code = observations.filter(F.col("country_code").isNotNull())
    unmatched_rows = lookup(
        rows_with_code, countries.select("country_code"), ["country_code"], "left_anti"
    )
    name_counts = unmatched_rows.groupBy("country_code", "country_name").agg(
        F.count_distinct("seq").alias("rows")
    )
    codes_by_name = keep_first(
        countries.withColumnRenamed("country_code", "owner"),
        ["country_name"],
        "catalog_pos",
    )
    match_priority = F.when(
        F.col("owner").isNotNull(), F.struct("rows", F.bitwise_not("catalog_pos"))
    )
    return (
        lookup(name_counts, checkpoint_rows(codes_by_name), ["country_name"])
        .groupBy("country_code")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max_by("owner", match_priority).alias("suggested_code"),
            F.coalesce(F.max_by("rows", match_priority), F.lit(0)).alias(
                "matching_rows"
            ),
        )
    )


def withdrawn_values(entries: DataFrame, panel: DataFrame) -> DataFrame:
    """Find stored values whose latest run is blank, with the count and start time of the trailing blank runs.

    A run is blank for a key if all its records for that key have a null value. Unparseable values
    do not count as blank, and failed requests and missing records are ignored.
    """
    records = entries.select(
        "run_at", *[f"record.{name}" for name in (*PANEL_KEY, "has_value")]
    ).dropna(subset=PANEL_KEY)
    run_results = records.groupBy(*RUN_PANEL_KEY).agg(
        F.bool_or("has_value").alias("has_value")
    )
    # Each key has at most one row per run, which bounds the window partition size.
    has_value_since = F.bool_or("has_value").over(
        Window.partitionBy(*PANEL_KEY).orderBy(F.desc("run_at"))
    )
    blank_streaks = (
        run_results.withColumn("valued_since", has_value_since)
        .filter(~F.col("valued_since"))
        .groupBy(*PANEL_KEY)
        .agg(
            F.count("*").cast("int").alias("blank_runs"),
            F.min("run_at").alias("blank_since"),
        )
    )
    return (
        drop_null_values(panel)
        .select(*PANEL_KEY, F.col("value").alias("stored_value"))
        .join(blank_streaks, PANEL_KEY)
    )

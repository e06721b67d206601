"""Detect indicators that publish the same data under different codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.cleaning import drop_null_values
from macropanel.operators.components import connected_components
from macropanel.operators.lookup import lookup
from macropanel.schemas import SERIES_KEY
from macropanel.scratch import checkpoint_rows


def find_duplicate_indicator_groups(
    panel: DataFrame, min_distinct_values: int = 5
) -> DataFrame:
    """Group indicators linked, directly or transitively, by an identical series in at least one country.

    Series with few distinct values can match by chance and are ignored. Each duplicate is linked only to
    the smallest matching indicator code, so the edge count grows linearly rather than quadratically.
    """
    series_json = F.to_json(
        F.struct("country_code", F.sort_array("points").alias("points"))
    )
    fingerprints = checkpoint_rows(
        drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "value")).alias("points"))
        .filter(F.size(F.array_distinct("points.value")) >= min_distinct_values)
        .select(
            "indicator_code", F.unhex(F.sha2(series_json, 256)).alias("fingerprint")
        )
    )
    canonical_codes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("indicator_code").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    edges = lookup(
        fingerprints, checkpoint_rows(canonical_codes), ["fingerprint"], "inner"
    ).select("indicator_code", "original")
    return connected_components(edges).toDF(
        "indicator_code", "group_code", "group_size"
    )

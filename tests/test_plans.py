"""Tests for the query plan properties that determine whether a job scales to large datasets."""

import pytest
from pyspark.sql import functions as F

from macropanel.analytics import queries as analytics
from macropanel.catalog import default_continents
from macropanel.operators.cleaning import clean_observations, with_cleaning_flags
from macropanel.operators.groups import MAX_GROUP_ROWS_CONF
from macropanel.operators.lookup import MAX_BROADCAST_BYTES_CONF, lookup
from macropanel.operators.series import yearly_changes
from macropanel.schemas import RUN_SERIES_KEY
from macropanel.sinks.store import repartition_by_series
from macropanel.sources.responses import (
    deduplicate_responses,
    explode_entries,
    select_observations,
)
from macropanel.sources.tables import read_observations, read_responses


@pytest.fixture
def plan(capsys):
    def explain(rows):
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, configure, awkward_dir, plan
):
    configure("spark.sql.maxMetadataStringLength", "999")
    plan_text = plan(analytics.top_growth(spark, awkward_dir))
    assert (
        "EqualTo(indicator_code,NY.GDP.MKTP.KD.ZG), GreaterThanOrEqual(year,2016)"
        in plan_text
    )
    assert (
        "struct<country_name:string,indicator_code:string,year:int,value:decimal(20,2)>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text


def test_response_body_is_parsed_once_in_jvm(spark, awkward_dir, plan):
    plan_text = plan(
        select_observations(explode_entries(read_responses(spark, awkward_dir)))
    )
    assert plan_text.count("parseJson") == 1 and "Python" not in plan_text


def test_only_duplicate_response_bodies_are_shuffled(spark, awkward_dir, plan):
    plan_text = plan(deduplicate_responses(read_responses(spark, awkward_dir)))
    unshuffled, shuffled = plan_text.split(" Exchange ")
    assert (
        "LeftAnti" in unshuffled
        and "LeftSemi" in shuffled
        and shuffled.count("FileScan") == 1
    )


def test_cleaning_and_yearly_changes_share_one_shuffle_and_one_sort(
    spark, awkward_dir, plan
):
    plan_text = plan(
        yearly_changes(
            clean_observations(
                with_cleaning_flags(read_observations(spark, awkward_dir))
            ),
            RUN_SERIES_KEY,
        )
    )
    assert plan_text.count("Exchange") == plan_text.count("Sort ") == 1


def test_top_movers_applies_limit_before_shuffle(spark, awkward_dir, plan):
    assert "row_number(), 3, Partial" in plan(analytics.top_movers(spark, awkward_dir))


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, configure, plan, width, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_BROADCAST_BYTES_CONF, "5000")
    lookup_df = spark.range(10).withColumn("text", F.lit("x" * width))
    assert (
        "Broadcast" in plan(lookup(spark.range(99), lookup_df, ["id"]))
    ) == is_broadcast


def test_hot_key_is_preaggregated_before_grouping_by_series(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, "100")
    df = spark.range(30_000).selectExpr(
        "id AS seq",
        "TIMESTAMP '2026-01-01' AS run_at",
        "'IND' AS country_code",
        "if(id % 3 = 0, 'HOT', string(id)) AS indicator_code",
        "2020 AS year",
        "double(id) AS value",
    )
    assert with_cleaning_flags(df).filter("indicator_code = 'HOT'").select(
        "seq", "deliveries"
    ).collect() == [(0, 10_000)]


@pytest.mark.parametrize("heavy", ["country_code", "indicator_code"])
def test_skewed_country_or_indicator_is_spread_across_write_partitions(
    spark, configure, heavy
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr(
        "string(id) AS country_code", "string(id) AS indicator_code", "id"
    )
    df = df.withColumn(
        heavy, F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col(heavy))
    )
    assert largest_partition_fraction(repartition_by_series(df)) < 0.2

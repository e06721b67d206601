"""Readers for the input tables in a data directory, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.schemas import (
    CONTINENTS,
    COUNTRIES,
    COUNTRY_RELOADS,
    INDICATORS,
    OBSERVATIONS,
    RESPONSES,
    STORED_PANEL,
    Table,
)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRIES)


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDICATORS)


def read_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONTINENTS)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSES)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def read_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_RELOADS)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_PANEL)

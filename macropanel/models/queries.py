"""Entry points that run the models on the tables in a data directory.

Fitted models are saved under ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.files import generate_unique_path
from macropanel.models import (
    anomalies,
    cycles,
    effects,
    forecast,
    huber,
    imputation,
    peers,
    typology,
)
from macropanel.scratch import resolve_output_dir
from macropanel.sinks.store import Store
from macropanel.sources.tables import read_continents, read_observations, read_panel


def growth_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-year-ahead growth model on years up to 2020 and predict later years."""
    model_path = generate_unique_path(
        resolve_output_dir(spark, output_dir), "growth_model"
    )
    return forecast.growth_forecast(read_panel(spark, data_dir), model_path)


def recession_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a recession probability model on years up to 2020 and score later years."""
    model_path = generate_unique_path(
        resolve_output_dir(spark, output_dir), "recession_model"
    )
    return forecast.recession_risk(read_panel(spark, data_dir), model_path)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing growth, unemployment and trade values, plus a holdout set for evaluation."""
    return imputation.impute_with_holdout(read_panel(spark, data_dir))


def country_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group countries into five clusters by income, growth, inflation, unemployment and exports."""
    return typology.cluster_countries(
        read_panel(spark, data_dir), Store(spark, resolve_output_dir(spark, output_dir))
    )


def economy_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce five rate indicators to two principal components per country and year."""
    return typology.compute_principal_components(
        read_panel(spark, data_dir), Store(spark, resolve_output_dir(spark, output_dir))
    )


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose growth, inflation and unemployment into country effects, year effects and residuals."""
    return effects.fit_country_year_effects(read_panel(spark, data_dir))


def unemployment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the response of unemployment to growth per continent using robust (Huber) regression."""
    return huber.fit_unemployment_response(
        read_panel(spark, data_dir), read_continents(spark, data_dir)
    )


def output_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's GDP into a smooth trend and an output gap."""
    return cycles.compute_output_gap(read_panel(spark, data_dir))


def approx_peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five approximate nearest neighbours by growth history."""
    return peers.find_peer_countries(read_panel(spark, data_dir))


def anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming observation against its history, related indicators and similar countries."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    return anomalies.score_anomalies(
        read_observations(spark, data_dir), read_panel(spark, data_dir), store
    )

"""K-means clustering of countries and principal component analysis (PCA) of their rate indicators."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.catalog import (
    EXPORTS,
    GDP_PER_HEAD,
    GROWTH,
    IMPORTS,
    INFLATION,
    UNEMPLOYMENT,
)
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import (
    slice_panel,
    value_if_indicator,
    pivot_indicators,
)
from macropanel.schemas import COUNTRY_YEAR_KEY, Table
from macropanel.scratch import checkpoint_rows
from macropanel.sinks.store import Store

CLUSTER_FEATURES = {
    "log_income": GDP_PER_HEAD,
    "growth": GROWTH,
    "inflation": INFLATION,
    "unemployment": UNEMPLOYMENT,
    "exports": EXPORTS,
}
PCA_FEATURES = {
    "growth": GROWTH,
    "inflation": INFLATION,
    "unemployment": UNEMPLOYMENT,
    "exports": EXPORTS,
    "imports": IMPORTS,
}

# Both tables are in standardised units.
CLUSTER_CENTRES = Table(
    "cluster_centres",
    ["cluster"],
    {
        "cluster": "int",
        "countries": "bigint",
        **dict.fromkeys(CLUSTER_FEATURES, "double"),
    },
)
COMPONENT_LOADINGS = Table(
    "component_loadings",
    ["component"],
    {
        "component": "int",
        "variance_share": "double",
        **dict.fromkeys(PCA_FEATURES, "double"),
    },
)
STARTS, MAX_STARTS = 3, 10
POINTS_PER_TASK = 5_000


def cluster_countries(
    panel: DataFrame, store: Store, num_clusters: int = 5, first_year: int = 2010
) -> DataFrame:
    """Cluster countries by k-means on their standardised feature means, and store the cluster centres."""
    means = [
        F.avg(_feature_as_decimal(name)).cast("double").alias(name)
        for name in CLUSTER_FEATURES
    ]
    country_means = (
        slice_panel(panel, indicators=CLUSTER_FEATURES.values(), first_year=first_year)
        .groupBy("country_code")
        .agg(*means)
    )
    countries = standardise_columns(
        checkpoint_rows(country_means.dropna()), list(CLUSTER_FEATURES)
    )

    # Deduplicate, then partition and sort deterministically, so the initial centres are distinct and reproducible.
    num_partitions = countries.count() // POINTS_PER_TASK + 1
    features = array_to_vector(F.array(*CLUSTER_FEATURES)).alias("features")
    distinct_points = (
        countries.groupBy(*CLUSTER_FEATURES)
        .count()
        .repartition(num_partitions, *CLUSTER_FEATURES)
        .sortWithinPartitions(*CLUSTER_FEATURES)
    )
    points = checkpoint_rows(distinct_points.select(features, "count"))
    k = min(num_clusters, points.count())
    if k > 1:
        assignments = _fit_kmeans(points, k).transform(countries.select("*", features))
    else:
        assignments = countries.withColumn("cluster", F.lit(0))

    sizes_and_means = [
        F.count("*").alias("countries"),
        *[F.avg(name).alias(name) for name in CLUSTER_FEATURES],
    ]
    store.replace(
        {CLUSTER_CENTRES: assignments.groupBy("cluster").agg(*sizes_and_means)}
    )
    centres = store.read(CLUSTER_CENTRES).select(
        "cluster", F.struct(*CLUSTER_FEATURES).alias("centre")
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in CLUSTER_FEATURES)
    )
    return lookup(assignments, centres, ["cluster"]).select(
        "country_code", "cluster", distance.alias("distance")
    )


def compute_principal_components(
    panel: DataFrame, store: Store, num_components: int = 2
) -> DataFrame:
    """Project each country-year's rates onto the leading principal components, and store all loadings."""
    names = list(PCA_FEATURES)
    standardised = standardise_columns(
        checkpoint_rows(pivot_indicators(panel, PCA_FEATURES).dropna()), names
    )
    covariances = F.array(
        *[
            F.coalesce(F.avg(F.col(a) * F.col(b)), F.lit(0.0))
            for a in names
            for b in names
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(standardised.agg(covariances).first()[0], (len(names), len(names)))
    )

    loadings = []
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1]), 1
    ):
        oriented = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        variance_share = max(eigenvalue, 0) / (eigenvalues.sum() or 1)
        loadings.append(
            {
                "component": component,
                "variance_share": float(variance_share),
                **dict(zip(names, oriented.tolist())),
            }
        )
    loading_rows = F.inline(F.array(*map(_literal_struct, loadings)))
    store.replace(
        {COMPONENT_LOADINGS: panel.sparkSession.range(0, 1, 1, 1).select(loading_rows)}
    )

    scores = [
        sum(F.col(name) * loading[name] for name in names).alias(
            f"pc{loading['component']}"
        )
        for loading in loadings
    ]
    return standardised.select(*COUNTRY_YEAR_KEY, *scores[:num_components])


def standardise_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Constant columns become 0."""
    values = {name: F.col(name).cast("double") for name in columns}
    moments = rows.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in values.values()]
    ).first()
    return rows.withColumns(
        {
            name: (
                (values[name] - _round_significant_digits(mean))
                / _round_significant_digits(stddev)
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(columns, moments)
        }
    )


def _feature_as_decimal(name: str) -> Column:
    """Return a feature as a decimal so its mean is order-independent. The log of a non-positive value is null."""
    value = value_if_indicator(CLUSTER_FEATURES[name])
    return (F.log(value) if name == "log_income" else value).cast("decimal(27,9)")


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model. Runs with an empty cluster are retried."""
    valid_models = []
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            seed=attempt,
            initMode="k-means||" if attempt < STARTS else "random",
            maxIter=300,
            tol=1e-6,
            weightCol="count",
            predictionCol="cluster",
        ).fit(points)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            valid_models.append(model)
        if len(valid_models) == STARTS:
            break
    return min(
        valid_models or [model],
        key=lambda candidate: _round_significant_digits(candidate.summary.trainingCost),
    )


def _round_significant_digits(value: float) -> float:
    """Round to 12 significant digits to remove floating-point noise caused by summation order."""
    return float(f"{value:.12g}")


def _literal_struct(values: Mapping[str, float]) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])

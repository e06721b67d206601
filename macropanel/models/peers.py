"""Find countries with similar growth histories using NN-Descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Initial candidates come from random-hyperplane
locality-sensitive hashing (LSH); later iterations compare each point's current neighbours pairwise.
Group sizes are bounded, so the cost per point of an iteration is independent of the dataset size.
Iteration stops at the target recall, estimated on a sample whose exact neighbours are found in one pass.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count as count_from
from operator import add, mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.catalog import GROWTH, TRACKED_YEARS
from macropanel.operators.lookup import lookup
from macropanel.operators.ordering import top_n_per_group
from macropanel.operators.reshape import filter_indicator_values
from macropanel.scratch import staged

RECALL_SAMPLE_SIZE = 500
CELL_SIZE = 50
NUM_HASH_TABLES = 8
# Widen the search when an iteration closes less than this fraction of the gap to the target recall.
MIN_IMPROVEMENT = 0.2
_GROUPS_PER_BATCH = 200
_PAIR_SCHEMA = "id string, neighbour string, distance double"


@dataclass(frozen=True)
class NeighbourSearchResult:
    """``neighbours`` has ``id``, ``neighbour``, ``place`` and ``distance``; ``comparisons`` counts pairs compared."""

    neighbours: DataFrame
    comparisons: int


def find_peer_countries(
    panel: DataFrame, k: int = 5, years: tuple[int, int] = TRACKED_YEARS
) -> DataFrame:
    """Find the ``k`` nearest peers, by Euclidean distance, of each country with a complete growth history."""
    history = F.sort_array(
        F.collect_list(F.struct("year", F.col("value").cast("double").alias("value")))
    )["value"]
    points = (
        filter_indicator_values(panel, GROWTH)
        .where(F.col("year").between(*years))
        .groupBy(F.col("country_code").alias("id"))
        .agg(history.alias("vector"))
        .where(F.size("vector") == years[1] - years[0] + 1)
    )
    return find_nearest_neighbours(points, k).neighbours.toDF(
        "country_code", "peer_code", "place", "distance"
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.94
) -> NeighbourSearchResult:
    """Find ``k`` approximate nearest neighbours for each (``id``, ``vector``) row, at the target ``recall``."""
    points = staged(points)
    # Keeping k + 1 points per distinct vector is enough: further duplicates cannot improve any result.
    representatives = staged(top_n_per_group(points, ["vector"], ["id"], k + 1))
    knn_graph, comparisons = _run_nn_descent(representatives.drop("place"), k, recall)
    exact_matches = representatives.where(F.col("place") <= k).select(
        "vector", F.col("id").alias("neighbour"), "place"
    )
    duplicates = points.join(representatives, "id", "left_anti").join(
        exact_matches, "vector"
    )
    nearest = knn_graph.where(F.col("place") <= k).select(
        "id", "neighbour", "place", "distance"
    )
    return NeighbourSearchResult(
        nearest.union(duplicates.select("id", "neighbour", "place", F.lit(0.0))),
        comparisons,
    )


def _run_nn_descent(points: DataFrame, k: int, recall: float) -> tuple[DataFrame, int]:
    knn_graph = points.selectExpr(
        "id", "id AS neighbour", "0D AS distance", "0 AS place"
    ).limit(0)
    num_points = points.count()
    pool_size = 4 * k
    comparisons = 0
    previous_hits = 0
    if num_points < 2:
        return knn_graph, comparisons
    k = min(k, num_points - 1)
    sample = (
        points.orderBy(F.xxhash64("id"), "id")
        .limit(RECALL_SAMPLE_SIZE)
        .toArrow()
        .to_pandas()
    )
    ground_truth = _compute_exact_kth_distance(points, sample, k)
    target_hits = recall * len(sample) * k
    groups = _assign_cells(points, num_points, sample, seed=0)
    for iteration in count_from(1):
        # Once a point's candidate pool is full, only points closer than its farthest candidate can improve it.
        radii = knn_graph.where(F.col("place") == pool_size).select(
            "id", F.col("distance").alias("reach")
        )
        group_members = groups.join(
            points.join(radii, "id", "left").fillna(math.inf, ["reach"]), "id"
        )
        candidates = (
            _run_local_join(group_members, pool_size)
            .union(knn_graph.drop("place"))
            .distinct()
        )
        knn_graph = staged(
            top_n_per_group(candidates, ["id"], ["distance", "neighbour"], pool_size)
        )

        comparisons += (
            groups.groupBy("group")
            .count()
            .agg(F.expr("sum(count * (count - 1) div 2)"))
            .first()[0]
        )
        nearest = lookup(knn_graph.where(F.col("place") <= k), ground_truth, ["id"])
        num_edges, hits = nearest.agg(
            F.count("*"), F.count_if(F.col("distance") <= F.col("reach"))
        ).first()
        if hits >= target_hits and num_edges == num_points * k:
            return knn_graph, comparisons
        groups = _build_neighbourhoods(knn_graph, pool_size)
        if num_edges < num_points * k or hits - previous_hits < MIN_IMPROVEMENT * (
            target_hits - previous_hits
        ):
            groups = groups.union(
                _assign_cells(points, num_points, sample, seed=iteration)
            )
            pool_size = pool_size + pool_size // 2
        groups, previous_hits = staged(groups), hits


def _assign_cells(
    points: DataFrame, num_points: int, sample: pd.DataFrame, seed: int
) -> DataFrame:
    """Assign each point to one cell per LSH table, splitting oversized cells at random.

    The first table has no hyperplanes, so its groups are fully random and connect all regions.
    """
    rng = np.random.default_rng(seed)
    centre = np.median(np.stack(sample.vector), axis=0)
    num_planes = (num_points // CELL_SIZE).bit_length()
    hash_tables = [[]]
    for _ in range(NUM_HASH_TABLES - 1):
        # Orthogonal hyperplanes give more evenly sized cells.
        rotations, _ = np.linalg.qr(
            rng.normal(size=(num_planes // len(centre) + 1, len(centre), len(centre)))
        )
        hash_tables.append(
            [
                {"normal": list(axis), "offset": axis @ centre}
                for axis in np.vstack(rotations)[:num_planes]
            ]
        )
    planes = F.from_json(
        F.lit(json.dumps(hash_tables)),
        "array<array<struct<normal: array<double>, offset: double>>>",
    )

    def is_above(plane: Column) -> Column:
        return (
            F.aggregate(F.zip_with(plane["normal"], "vector", mul), F.lit(0.0), add)
            > plane["offset"]
        )

    exploded = points.select(
        "id", "vector", F.posexplode(planes).alias("cutting", "planes")
    )
    hashed = staged(
        exploded.select(
            "id",
            F.xxhash64(F.lit(seed), "cutting", F.transform("planes", is_above)).alias(
                "cell"
            ),
        )
    )
    split_counts = staged(
        hashed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_SIZE).alias("parts"))
    )
    group_id = F.xxhash64("cell", F.pmod(F.xxhash64("cell", "id"), "parts"))
    return lookup(hashed, split_counts, ["cell"]).select(group_id.alias("group"), "id")


def _build_neighbourhoods(knn_graph: DataFrame, pool_size: int) -> DataFrame:
    """Group each point with its neighbours and its ``pool_size`` nearest reverse neighbours."""
    reverse_neighbours = top_n_per_group(
        knn_graph.drop("place"), ["neighbour"], ["distance", "id"], pool_size
    )
    edges = knn_graph.select("id", "neighbour").union(
        reverse_neighbours.select("neighbour", "id")
    )
    return edges.select(
        F.xxhash64("id").alias("group"),
        F.explode(F.array("id", "neighbour")).alias("id"),
    ).distinct()


def _run_local_join(group_members: DataFrame, pool_size: int) -> DataFrame:
    """Find each point's ``pool_size`` nearest neighbours in each group, within its search radius (``reach``)."""

    def find_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_BATCH):
                pairs = []
                for ids, flat_vectors, radii in batch[
                    start : start + _GROUPS_PER_BATCH
                ].itertuples(index=False):
                    vectors = flat_vectors.reshape(len(ids), -1)
                    query_idx, neighbour_idx, distances = _brute_force_knn(
                        vectors, vectors, pool_size + 1
                    )
                    mask = (query_idx != neighbour_idx) & (distances < radii[query_idx])
                    pairs.append(
                        (
                            ids[query_idx[mask]],
                            ids[neighbour_idx[mask]],
                            distances[mask],
                        )
                    )
                yield pd.DataFrame(
                    dict(
                        zip(
                            ("id", "neighbour", "distance"),
                            map(np.concatenate, zip(*pairs)),
                        )
                    )
                )

    member_list = F.sort_array(F.collect_list(F.struct("id", "vector", "reach"))).alias(
        "guests"
    )
    groups = (
        group_members.groupBy("group")
        .agg(member_list)
        .select("guests.id", F.flatten("guests.vector"), "guests.reach")
    )
    return groups.toDF("ids", "vectors", "reaches").mapInPandas(
        find_candidates, _PAIR_SCHEMA
    )


def _compute_exact_kth_distance(
    points: DataFrame, sample: pd.DataFrame, k: int
) -> DataFrame:
    """Compute the exact distance from each sampled point to its ``k``-th nearest neighbour."""
    ids = sample.id.values
    vectors = np.stack(sample.vector)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            query_idx, neighbour_idx, distances = _brute_force_knn(
                vectors, np.stack(batch.vector), k + 1
            )
            yield pd.DataFrame(
                {
                    "id": ids[query_idx],
                    "neighbour": batch.id.values[neighbour_idx],
                    "distance": distances,
                }
            )

    candidates = points.mapInPandas(search_batches, _PAIR_SCHEMA).where(
        F.col("id") != F.col("neighbour")
    )
    true_neighbours = top_n_per_group(candidates, ["id"], ["distance"], k)
    return staged(true_neighbours.groupBy("id").agg(F.max("distance").alias("reach")))


def _brute_force_knn(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and distances for each query's ``k`` nearest candidates."""
    # Sum one dimension at a time so that a pair gets exactly the same distance in every batch.
    squared = sum(
        (query_dim[:, None] - candidate_dim) ** 2
        for query_dim, candidate_dim in zip(queries.T, candidates.T)
    )
    neighbour_idx = squared.argsort(axis=1, kind="stable")[:, :k]
    query_idx = np.repeat(np.arange(len(queries)), neighbour_idx.shape[1])
    return (
        query_idx,
        neighbour_idx.ravel(),
        np.sqrt(squared[query_idx, neighbour_idx.ravel()]),
    )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookup import broadcast_if_small, lookup
from macropanel.scratch import checkpoint_rows


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's smallest node and size.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
    hash changes per iteration, so even a long chain shrinks by a constant fraction each time and the
    number of iterations is logarithmic. Neighbours are only aggregated, never collected into lists.
    """
    edges = _normalize_edges(edge_list.toDF("node", "other"))
    mappings = []
    for iteration in count():
        symmetric_edges = edges.union(edges.select("other", "node"))
        priorities = [
            F.struct(F.xxhash64(F.lit(iteration), name), F.col(name).alias("id"))
            for name in symmetric_edges.columns
        ]
        mappings.append(
            checkpoint_rows(
                symmetric_edges.groupBy("node").agg(
                    F.min(F.least(*priorities))["id"].alias("into")
                )
            )
        )
        mapping = broadcast_if_small(mappings[-1])
        relabelled = edges.join(mapping, "node").select(
            F.col("other").alias("node"), F.col("into").alias("other")
        )
        edges = _normalize_edges(
            relabelled.join(mapping, "node").select(
                F.col("into").alias("node"), "other"
            )
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order so that the largest table is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("into", "final"), "into", "left")
        labels = joined.select("node", F.coalesce("final", "into").alias("into"))
    labels = checkpoint_rows(labels)
    components = labels.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, checkpoint_rows(components), ["into"], "inner").drop("into")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return checkpoint_rows(ordered.filter(F.col("node") != F.col("other")).distinct())

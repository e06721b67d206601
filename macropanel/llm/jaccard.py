"""Jaccard similarity self-join on word n-gram sets, using MinHash locality-sensitive hashing (LSH).

1. Texts with identical n-grams share a *form*, identified by a 64-bit fingerprint. Each form is bucketed and
   compared once, regardless of how many duplicates it has.
2. Forms are shuffled by band hash. Forms that share an LSH bucket are candidates.
3. In a candidate group too large for one task, the forms close to its centre make up a *clique*. One comparison
   per member establishes all edges within the clique, so they are counted without being enumerated.
4. Each candidate is assigned to a size-bounded block (``home``) with its most likely matches. Two blocks that
   share a bucket make a *tile*, unless they belong to the same clique. A text is shuffled once per tile instead
   of once per pair, and a skewed bucket is split into many tiles that run in parallel.
5. Each tile verifies its candidates on their full n-gram sets. Every pair belongs to exactly one clique or tile.

Bucket sizes are not capped. Exact and very close duplicates take linear time; in a large group, only candidates
outside the clique need pairwise comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.banding import choose_lsh_banding
from macropanel.llm.cliques import find_cliques
from macropanel.llm.corpus import ROW_KEY, ScratchColumns, row_key, text_or_empty
from macropanel.llm.words import (
    WordIndex,
    generate_deterministic_uint64,
    sum_segments,
    limit_arrow_batch_size,
    build_list_array,
    splitmix64_finalise,
    make_slab_udf,
)
from macropanel.operators.components import connected_components
from macropanel.scratch import staged

# Overhead of a form's band hashes and row when sizing blocks, expressed as an equivalent number of n-grams.
_FORM_OVERHEAD_BYTES = 300


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``ngram`` words is a single n-gram,
    so null, empty and blank texts are duplicates of each other.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs are far less
    likely to be missed. ``block_ngrams`` controls task size and does not affect recall.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 400_000


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, row key, ``class_id``, ``class_size``, ``n_links`` and ``leads_class``.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest document id,
    and ``leads_class`` marks that document as the representative. ``n_links`` counts the other documents that
    match this one, including exact duplicates.

    Duplicate rows count as one document, but all are returned. Different texts sharing an id are separate documents.
    """
    rows, forms = _group_by_form(documents, likeness)
    collisions, candidates = _find_lsh_candidates(documents, forms)
    large_groups = _assign_blocks(candidates, ["anchor"], likeness, min_blocks=2)
    cliques = find_cliques(large_groups, likeness.ngram, likeness.threshold)
    tiles = _tiles(collisions, candidates, cliques, likeness)
    tile_stats = _verify_tiles(
        tiles, _aggregate_edges, likeness, "form long, links long, root long"
    )
    edge_stats = staged(tile_stats.union(_aggregate_cliques(cliques)))
    matched_forms = staged(
        edge_stats.groupBy("form").agg(
            F.sum("links").alias("links"), F.min("root").alias("node")
        )
    )
    # Tiles and cliques have already computed their local components, so only merge roots that share a form.
    components = connected_components(
        edge_stats.join(matched_forms, "form").select("root", "node")
    )
    assignments = staged(
        forms.drop("bands")
        .join(matched_forms.join(components, "node", "left"), "form", "left")
        .select(
            "form",
            "copies",
            F.struct(*ROW_KEY).alias("first"),
            F.coalesce("component", "node", "form").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    clusters = staged(
        assignments.groupBy("class").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
    )
    return rows.join(staged(assignments.join(clusters, "class")), "form").select(
        "doc_id",
        *ROW_KEY,
        F.col("leader.id").alias("class_id"),
        "class_size",
        "n_links",
        (F.struct(*ROW_KEY) == F.col("leader")).alias("leads_class"),
    )


def find_similar_pairs(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs of distinct forms, and a mapping from ``doc_id`` to its form's ``representative``.

    Each form is represented by its smallest id. Pairs have ``left_id <= right_id`` and a ``jaccard`` score.
    Every pair is scored and returned, even within cliques, so prefer :func:`cluster_near_duplicates` for
    corpora with many near-duplicates.
    """
    rows, forms = _group_by_form(documents, likeness)
    collisions, candidates = _find_lsh_candidates(documents, forms)
    tiles = _tiles(
        collisions, candidates, cliques=candidates.limit(0), likeness=likeness
    )
    pairs = _verify_tiles(
        tiles, _edges_to_table, likeness, "left_id long, right_id long, jaccard double"
    )
    representatives = forms.select("form", F.col("id").alias("representative"))
    return pairs, rows.join(representatives, "form").select("doc_id", "representative")


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one copy of each cluster's representative row, leaving the columns unchanged."""
    representatives = (
        cluster_near_duplicates(documents, likeness)
        .filter("leads_class")
        .select(*ROW_KEY, "leads_class")
        .distinct()
    )
    scratch = ScratchColumns(documents)
    key = scratch.drop_repeats(row_key())
    return scratch.finish(where=scratch.look_up(key, representatives)["leads_class"])


def _group_by_form(
    documents: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures, and a per-form table with the smallest row key, document count and band hashes."""
    limit_arrow_batch_size(documents.sparkSession)
    bands, rows_per_band = choose_lsh_banding(
        likeness.threshold, likeness.recall, likeness.max_hashes
    )
    signature_udf = make_slab_udf(
        partial(signatures, ngram=likeness.ngram, bands=bands, rows=rows_per_band),
        "form long, ngrams long, bands array<long>",
    )
    signatures_df = documents.select(
        "doc_id", *row_key(), signature_udf(text_or_empty()).alias("signature")
    )
    rows = staged(signatures_df.select("doc_id", *ROW_KEY, "signature.*"))
    members = rows.select("form", *ROW_KEY).distinct()
    form_counts = members.groupBy("form").agg(
        F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies")
    )
    form_bands = rows.select("form", "ngrams", "bands").dropDuplicates(["form"])
    return rows, staged(
        form_counts.select("form", "first.*", "copies").join(form_bands, "form")
    )


def signatures(texts: pa.Array, ngram: int, bands: int, rows: int) -> pa.Array:
    """Compute each text's fingerprint (``form``), n-gram count (``ngrams``) and LSH band hashes (``bands``)."""
    ngrams, offsets = WordIndex(texts, fold_case=True).ngrams(ngram)
    # The n-gram hashes are already well mixed, so an odd multiplier suffices as a MinHash permutation.
    hashes32 = ngrams.astype(np.uint32)
    multipliers = (
        generate_deterministic_uint64(bands * rows).astype(np.uint32) | np.uint32(1)
    ).reshape(rows, bands)
    band_hashes = generate_deterministic_uint64(bands)[:, None]
    for row in multipliers:
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in row
            ]
        )
        band_hashes = splitmix64_finalise(band_hashes + minhashes)
    return pa.StructArray.from_arrays(
        [
            sum_segments(ngrams, offsets).view(np.int64),
            np.diff(offsets),
            build_list_array(
                np.full(len(texts), bands), band_hashes.T.ravel().view(np.int64)
            ),
        ],
        ["form", "ngrams", "bands"],
    )


def _find_lsh_candidates(
    documents: DataFrame, forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (``bucket``, ``form``) collisions, and the colliding forms with their text and ``anchor``.

    A form's anchor is the smallest form in any of its buckets.
    """
    form_buckets = forms.select("form", F.explode("bands").alias("bucket"))
    buckets = form_buckets.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("form").alias("anchor")
    )
    collisions = staged(
        form_buckets.join(
            staged(buckets.filter(F.col("crowd") > 1).drop("crowd")), "bucket"
        )
    )
    anchored_forms = forms.join(
        collisions.groupBy("form").agg(F.min("anchor").alias("anchor")), "form"
    )
    texts = documents.select(*row_key(), text_or_empty().alias("text"))
    candidates = texts.join(
        anchored_forms.hint("shuffle_hash"), ROW_KEY
    ).dropDuplicates(["form"])
    return collisions.drop("anchor"), staged(candidates)


def _assign_blocks(
    forms: DataFrame,
    group_cols: list[str],
    likeness: SimilarityConfig,
    min_blocks: int = 1,
) -> DataFrame:
    """Assign each form a ``block`` within its group, keeping only groups that need at least ``min_blocks`` blocks."""
    n_blocks = F.ceil(
        F.sum(F.col("ngrams") + _FORM_OVERHEAD_BYTES) / likeness.block_ngrams
    ).alias("blocks")
    block_counts = staged(
        forms.groupBy(*group_cols).agg(n_blocks).filter(F.col("blocks") >= min_blocks)
    )
    return forms.join(block_counts, group_cols).withColumn(
        "block", F.pmod("form", "blocks")
    )


def _tiles(
    collisions: DataFrame,
    candidates: DataFrame,
    cliques: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Replicate each candidate and its text to every tile (``low``, ``high``) where it has a pair to verify."""
    flagged = candidates.join(
        cliques.select("form", F.lit(True).alias("in_clique")), "form", "left"
    )
    blocks = _assign_blocks(
        flagged.fillna({"in_clique": False}), ["anchor", "in_clique"], likeness
    )
    block_id = F.xxhash64("anchor", "in_clique", "block")
    in_clique = F.col("in_clique")
    group_id = F.when(in_clique, F.col("anchor")).otherwise(block_id)
    assignments = staged(
        blocks.select(
            "form", in_clique, block_id.alias("home"), group_id.alias("party")
        )
    )

    # All blocks of a clique share a group id (``party``). Joining on groups before blocks avoids
    # expanding a form against every block of its own clique.
    bucket_members = collisions.join(assignments, "form")
    bucket_blocks = staged(
        bucket_members.groupBy(
            "bucket", F.col("party").alias("host"), F.col("home").alias("other")
        ).count()
    )
    bucket_groups = staged(
        bucket_blocks.groupBy("bucket", "host").agg(F.sum("count").alias("present"))
    )
    tile_members = (
        bucket_members.join(bucket_groups, "bucket")
        .filter(
            (F.col("host") != F.col("party")) | (~in_clique & (F.col("present") > 1))
        )
        .join(bucket_blocks, ["bucket", "host"])
        .select(
            "form",
            "home",
            F.least("home", "other").alias("low"),
            F.greatest("home", "other").alias("high"),
        )
        .distinct()
    )
    return candidates.join(tile_members, "form").select(
        "low", "high", "home", "form", "id", "copies", "bands", "text"
    )


def _aggregate_cliques(cliques: DataFrame) -> DataFrame:
    """For each form in a clique, return the document count of the other members and the clique's smallest form."""
    totals = staged(
        cliques.groupBy("anchor").agg(
            F.sum("copies").alias("total"), F.min("form").alias("root")
        )
    )
    return cliques.join(totals, "anchor").select(
        "form", (F.col("total") - F.col("copies")).alias("links"), "root"
    )


def _verify_tiles(
    tiles: DataFrame, build_result: Callable, likeness: SimilarityConfig, schema: str
) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return build_result(tile, _find_edges(tile, likeness))

    return tiles.groupBy("low", "high").applyInArrow(verify, schema)


# Yields (row index in the tile, indices of matching later rows, their Jaccard similarities).
_EdgeIterator = Iterator[tuple[int, np.ndarray, np.ndarray]]


def _find_edges(tile: pa.Table, likeness: SimilarityConfig) -> _EdgeIterator:
    ngram_sets, hashes = WordIndex(
        tile["text"].combine_chunks(), fold_case=True
    ).ngram_sets(likeness.ngram)
    sizes = ngram_sets.value_lengths().to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    block_ids = tile["home"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    in_left = np.zeros(len(hashes), bool)
    for row in range(len(tile) - 1):
        later = slice(row + 1, None)
        is_candidate = (bands[later] == bands[row]).any(axis=1) & (
            is_single_block | (block_ids[later] != block_ids[row])
        )
        candidates = row + 1 + np.flatnonzero(is_candidate)
        if len(candidates):
            left_set = ngram_sets[row].values.to_numpy()
            right_sets = ngram_sets.take(candidates)
            in_left[left_set] = True
            overlap = np.add.reduceat(
                in_left[right_sets.values.to_numpy()],
                right_sets.offsets.to_numpy()[:-1],
                dtype=np.int64,
            )
            in_left[left_set] = False
            similarity = overlap / (sizes[row] + sizes[candidates] - overlap)
            is_match = similarity >= likeness.threshold
            yield row, candidates[is_match], similarity[is_match]


def _aggregate_edges(tile: pa.Table, links: _EdgeIterator) -> pa.Table:
    """For each matched form in the tile, return its matching document count and its component's smallest form."""
    forms = tile["form"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    roots = forms.copy()
    for row, neighbours, _ in links:
        match_counts[row] += doc_counts[neighbours].sum()
        match_counts[neighbours] += doc_counts[row]
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_match = match_counts > 0
    return pa.table(
        {
            "form": forms[has_match],
            "links": match_counts[has_match],
            "root": roots[has_match],
        }
    )


def _edges_to_table(tile: pa.Table, links: _EdgeIterator) -> pa.Table:
    ids = tile["id"].to_numpy()
    edges = [(ids[:0], ids[:0], np.zeros(0))]
    for row, neighbours, similarity in links:
        edges.append(
            (
                np.minimum(ids[row], ids[neighbours]),
                np.maximum(ids[row], ids[neighbours]),
                similarity,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        ["left_id", "right_id", "jaccard"],
    )

"""Clique detection in groups of near-duplicate candidates, without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a common *centre*
are pairwise similar and form a clique. Any n-gram set is a valid centre; the choice only affects how many texts
qualify. The n-grams shared by a majority of the group best approximate the text it was copied from.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.words import WordIndex, sum_segments, build_list_array
from macropanel.scratch import staged

_BLOCK_KEY = ["anchor", "block"]
# Prevents floating-point error from including a text right at the similarity cutoff.
_EPSILON = 1e-9


def find_cliques(candidates: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Return the ``anchor``, ``form`` and ``copies`` of the rows in each candidate group's clique.

    ``candidates`` has these columns and ``text``. Rows are grouped by ``anchor`` and split into task-sized chunks by
    ``block``, numbered from 0. The centre is computed from the first block, and every text is compared with it once.
    """
    first_blocks = (
        candidates.filter(F.col("block") == 0)
        .select("anchor", "text")
        .groupBy("anchor")
    )
    centres = first_blocks.applyInArrow(
        lambda block: _compute_block_centre(block, ngram),
        "anchor long, centre array<long>",
    )
    block_centres = staged(
        candidates.select(*_BLOCK_KEY).distinct().join(centres, "anchor", "left")
    )

    def filter_clique_members(block: pa.Table, block_centre: pa.Table) -> pa.Table:
        similarities = _compute_centre_similarities(
            block, block_centre["centre"].combine_chunks().flatten().to_numpy(), ngram
        )
        return block.select(["anchor", "form", "copies"]).filter(
            similarities >= (1 + threshold) / 2 + _EPSILON
        )

    blocks = (
        candidates.select(*_BLOCK_KEY, "form", "copies", "text")
        .groupBy(*_BLOCK_KEY)
        .cogroup(block_centres.groupBy(*_BLOCK_KEY))
    )
    return staged(
        blocks.applyInArrow(
            filter_clique_members, "anchor long, form long, copies long"
        )
    )


def _compute_block_centre(block: pa.Table, ngram: int) -> pa.Table:
    ngram_sets, hashes = WordIndex(
        block["text"].combine_chunks(), fold_case=True
    ).ngram_sets(ngram)
    majority_hashes = hashes[2 * np.bincount(ngram_sets.values.to_numpy()) > len(block)]
    return pa.table(
        {
            "anchor": block["anchor"][:1],
            "centre": build_list_array(
                np.array([len(majority_hashes)]), majority_hashes
            ),
        }
    )


def _compute_centre_similarities(
    block: pa.Table, centre: np.ndarray, ngram: int
) -> np.ndarray:
    ngram_sets, hashes = WordIndex(
        block["text"].combine_chunks(), fold_case=True
    ).ngram_sets(ngram)
    intersection_sizes = sum_segments(
        np.isin(hashes, centre)[ngram_sets.values.to_numpy()],
        ngram_sets.offsets.to_numpy(),
    )
    return intersection_sizes / (
        ngram_sets.value_lengths().to_numpy() + len(centre) - intersection_sizes
    )

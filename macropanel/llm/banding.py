"""MinHash LSH banding parameters for a target Jaccard similarity and recall."""

import math


def compute_min_bands(similarity: float, recall: float, rows: int = 1) -> int:
    """Return the fewest bands of ``rows`` hashes for a pair at ``similarity`` to collide with probability ``recall``."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
    return (
        1
        if similarity == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
    )


def choose_lsh_banding(
    similarity: float, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return ``(bands, rows)`` that reach ``recall``, maximising rows within ``max_hashes`` to reduce false positives."""
    rows = 0
    while (rows + 1) * compute_min_bands(similarity, recall, rows + 1) <= max_hashes:
        rows += 1
    if rows == 0:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )
    return compute_min_bands(similarity, recall, rows), rows

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from macropanel.llm import jaccard
from macropanel.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    signatures,
    find_similar_pairs,
    cluster_near_duplicates,
)
from macropanel.llm.queries import jaccard_join
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
    make_unique_text,
)


def ngrams(text):
    words = (text or "").encode().lower().split()
    return {
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    }


def brute_force_similar_pairs(rows):
    similarities = {}
    for (left, left_ngrams), (right, right_ngrams) in combinations(
        [(doc_id, ngrams(text)) for doc_id, text in rows], 2
    ):
        if 0.8 <= len(left_ngrams) / len(right_ngrams) <= 1.25:
            n_shared = len(left_ngrams & right_ngrams)
            similarities[left, right] = n_shared / (
                len(left_ngrams) + len(right_ngrams) - n_shared
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(rows):
    pairs = brute_force_similar_pairs(rows)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right in pairs:
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return {
        doc_id: (min(members), degrees[doc_id], len(members))
        for doc_id, members in clusters.items()
    }


def make_skewed_corpus():
    """Generate many variants above and below the threshold, a transitive chain with dissimilar ends, and many exact duplicates."""
    rng = random.Random(3)
    base_words = make_unique_text("base", 150).split()
    chain_words = make_unique_text("chain", 400).split()
    texts = []
    for i in range(150):
        changed_positions = rng.sample(range(150), rng.randint(1, 3))
        texts.append(
            " ".join(
                f"v{i}" if pos in changed_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ] + texts[:3] * 40
    boundary_words = make_unique_text("exact", 104).split()
    texts += [
        " ".join(boundary_words),
        "\n".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        "Two words",
        "two  WORDS",
        "two",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_clusters_match_brute_force(spark, sample, sample_dir):
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in sample])
    assert (
        collect_by_doc_id(
            jaccard_join(spark, sample_dir), "class_id", "n_links", "class_size"
        )
        == expected
    )


def test_tiling_skewed_buckets_preserves_all_pairs(spark):
    rows = make_skewed_corpus()
    clusters_df = cluster_near_duplicates(
        make_df(spark, rows), SimilarityConfig(block_ngrams=8_000)
    )
    assert collect_by_doc_id(
        clusters_df, "class_id", "n_links", "class_size"
    ) == brute_force_clusters(rows)


def test_clusters_near_identical_texts_without_pairwise_tile_comparison(
    spark, monkeypatch
):
    base_words = make_unique_text("base", 150).split()
    make_tiles = jaccard._tiles
    captured_tiles = []
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[-1],
    )

    def make_variant(doc_id, changed_positions):
        return doc_id, " ".join(
            f"v{doc_id}" if pos in changed_positions else word
            for pos, word in enumerate(base_words)
        )

    rows = [make_variant(i, {i % 150}) for i in range(600)] + [
        make_variant(600, {20, 60, 100})
    ]
    expected = brute_force_clusters(rows)
    clusters_df = cluster_near_duplicates(
        make_df(spark, rows), SimilarityConfig(block_ngrams=8_000)
    )
    assert (
        collect_by_doc_id(clusters_df, "class_id", "n_links", "class_size") == expected
        and 0 < expected[600][1] < 600
    )
    # The near-duplicates fill 34 blocks, and each block is compared only with the single outlier text.
    assert captured_tiles[0].count() <= 600 + 34


def test_joins_texts_larger_than_block_size(spark):
    rows = [(i, make_unique_text(i // 2, 200 + i % 2)) for i in range(12)]
    clusters_df = cluster_near_duplicates(
        make_df(spark, rows), SimilarityConfig(block_ngrams=150)
    )
    assert collect_by_doc_id(
        clusters_df, "class_id", "n_links", "class_size"
    ) == brute_force_clusters(rows)


def test_returns_each_representative_pair_once(spark):
    rows = make_skewed_corpus()
    pairs_df, members_df = find_similar_pairs(
        make_df(spark, rows), SimilarityConfig(block_ngrams=20_000)
    )
    representatives = dict(members_df.collect())
    ngram_sets = [ngrams(text) for _, text in rows]
    assert representatives == {
        doc_id: ngram_sets.index(ngram_sets[doc_id]) for doc_id, _ in rows
    }
    expected = brute_force_similar_pairs(
        [row for row in rows if row[0] in representatives.values()]
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert 0.8 in expected.values()


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    rows = [*make_edge_case_rows(), (9100, make_unique_text("long", 59_000))]
    deduplicated_rows = drop_near_duplicates(make_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [9001, 9004, 9005, 9006, 9007, 9008, 9008, None, None]
    )
    assert preserves_extra_columns(deduplicated_rows)


def test_lsh_band_collisions_match_binomial_mean_and_variance():
    texts = [
        make_unique_text(seed, n_words)
        for seed in range(2_000)
        for n_words in (104, 84)
    ]
    bands = (
        signatures(pa.array(texts), 5, 31, 6)
        .field("bands")
        .flatten()
        .to_numpy()
        .reshape(-1, 2, 31)
    )
    collisions = (bands[:, 0] == bands[:, 1]).sum(axis=1)
    collision_prob = 0.8**6
    assert collisions.mean() == pytest.approx(31 * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        31 * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []

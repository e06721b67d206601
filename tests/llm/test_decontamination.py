import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from macropanel.llm.decontamination import (
    BENCHMARK_BATCH_BYTES,
    drop_contaminated,
    with_contamination,
)
from macropanel.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    ITEM_SCHEMA,
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
    make_unique_text,
)


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_reference_search(items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index[tokens[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, ngram_index))

    def search(text):
        tokens = words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]]
        return len(tokens), sorted(hit_positions), sorted(item_ids)

    return search


def test_sample_overlap_matches_brute_force_search(spark, sample, sample_dir):
    search = build_reference_search(
        row.values()
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    )
    expected = {}
    for row in sample:
        n_words, hit_positions, item_ids = search(row["text"])
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected[row["doc_id"]] = (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert collect_by_doc_id(benchmark_overlap(spark, sample_dir), *columns) == expected


@pytest.mark.parametrize("portion_bytes", [BENCHMARK_BATCH_BYTES, 4_000])
def test_handles_skewed_buckets_short_items_and_edge_case_rows(spark, portion_bytes):
    rng = random.Random(5)

    def make_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "B"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    tail = " ".join(make_unique_text("long", 60_000).split()[-10:])
    items = [(i, make_repetitive_text(rng.randint(6, 14))) for i in range(30)]
    items += [items[0], (100, items[1][1]), (None, "Ünï😀code İ")]
    items += [(101, None), (102, "..."), (103, tail), (104, "c d")]
    rows = [(i, make_repetitive_text(rng.randint(0, 120))) for i in range(200)] + [
        (300, "c"),
        (301, "d"),
        *make_edge_case_rows(),
    ]
    search = build_reference_search(items)
    result = with_contamination(
        make_df(spark, rows),
        make_df(spark, items, ITEM_SCHEMA),
        portion_bytes=portion_bytes,
    ).collect()
    assert len(result) == len(rows) and preserves_extra_columns(result)
    for row in result:
        assert (row.n_words, row.hit_words, row.item_ids) == search(row.text)


def test_nine_word_overlap_is_below_contamination_threshold(spark):
    item_words = make_unique_text("item", 20).split()
    rows = [(1, " ".join(item_words[3:12])), (2, "-".join(item_words[3:13])), (3, None)]
    clean_df = drop_contaminated(
        make_df(spark, rows), make_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert collect_by_doc_id(clean_df, "text") == {1: (rows[0][1],), 3: (None,)}


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        make_df(spark, make_edge_case_rows()), make_df(spark, [], ITEM_SCHEMA)
    ).count() == len(make_edge_case_rows())
    assert (
        with_contamination(
            make_df(spark, []), make_df(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )

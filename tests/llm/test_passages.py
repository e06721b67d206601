import numpy as np
import pyarrow as pa

from macropanel.llm.passages import (
    split_into_chunks,
    drop_repeated_passages,
    compute_gear_hashes,
)
from macropanel.llm.queries import substring_dedup
from macropanel.llm.words import WordIndex, generate_deterministic_uint64
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
    make_unique_text,
)


def digests(*texts):
    _, text_indices, chunk_digests = split_into_chunks(
        WordIndex(pa.array(texts)), horizon=3
    )
    return [chunk_digests[text_indices == i].tolist() for i in range(len(texts))]


def test_gear_hash_matches_rolling_reference():
    data = np.frombuffer(make_unique_text(1).encode(), np.uint8)
    gear_table = generate_deterministic_uint64(256).tolist()
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(((rolling_hashes[-1] << 1) + gear_table[byte]) % 2**16)
    assert compute_gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunking_is_stable_under_insertions_and_independent_of_batching():
    words = make_unique_text(2, 1_000).split()
    texts = [
        " ".join(words),
        "\n".join(["new", *words[:500], "inserted", *words[500:]]),
        "",
        "a b",
        make_unique_text(3, 7),
    ]
    batch_digests = digests(*texts)
    assert batch_digests == [digests(text)[0] for text in texts]
    assert (
        len(batch_digests[0]) > 120
        and len(set(batch_digests[0]) - set(batch_digests[1])) <= 5
    )


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    def pad_passage(seed, passage):
        return f"{make_unique_text(f'before {seed}', 20 + seed % 7)} {passage} {make_unique_text(f'after {seed}', 20)}"

    rows = [(i, pad_passage(i, make_unique_text(i % 200, 51))) for i in range(400)]
    rows += [
        (i, pad_passage(i, make_unique_text("a common phrase", 20)))
        for i in range(400, 420)
    ]
    result = collect_by_doc_id(
        drop_repeated_passages(make_df(spark, rows)),
        "text",
        "removed",
        "n_removed_words",
    )
    n_deduplicated = 0
    for doc_id, text in rows:
        deduplicated_text, spans, n_removed_words = result[doc_id]
        if spans:
            ((start, end),) = [span.values() for span in spans]
            assert 200 <= doc_id < 400 and text[start:end] in make_unique_text(
                doc_id % 200, 51
            )
            assert (deduplicated_text, n_removed_words) == (
                text[:start] + text[end:],
                len(text[start:end].split()),
            )
            n_deduplicated += 1
        else:
            assert deduplicated_text == text
    assert n_deduplicated == 200


def test_removes_min_length_passages_and_keeps_most_short_ones(spark):
    def make_row(doc_id, passage_length):
        return (
            doc_id,
            f"{make_unique_text(f'before {doc_id}', 25)} {make_unique_text(doc_id // 2, passage_length)} {make_unique_text(f'after {doc_id}', 25)}",
        )

    rows = [make_row(doc_id, 50 if doc_id < 4_000 else 30) for doc_id in range(8_000)]
    modified_ids = {
        row.doc_id
        for row in drop_repeated_passages(make_df(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    }
    assert modified_ids & set(range(4_000)) == set(range(1, 4_000, 2))
    assert len(modified_ids - set(range(4_000))) < 0.1 * 2_000


def test_removes_only_previously_seen_text_from_sample(spark, sample, sample_dir):
    result = collect_by_doc_id(
        substring_dedup(spark, sample_dir), "removed", "n_words", "n_removed_words"
    )
    seen_words, seen_texts = set(), set()
    for row in sorted(sample, key=lambda row: row["doc_id"]):
        text, (spans, n_words, n_removed) = row["text"], result[row["doc_id"]]
        assert n_words == len(text.split())
        for start, end in (
            map(int, span.split(":")) for span in spans.split(",") if span
        ):
            assert set(text[start:end].split()) - seen_words <= set(
                text[:start].split()
            )
        if text in seen_texts and n_words >= 25:
            assert n_removed == n_words
        seen_words.update(text.split())
        seen_texts.add(text)


def test_handles_edge_case_rows_and_duplicates_within_document(spark):
    rows = [
        *make_edge_case_rows(),
        (
            1,
            f"{make_unique_text('again')} {make_unique_text('between')} {make_unique_text('again')}",
        ),
        (9100, make_unique_text("long", 60_000)),
    ]
    result = drop_repeated_passages(make_df(spark, rows)).collect()
    removed_counts = {row.doc_id: row.n_removed_words for row in result if row.removed}
    assert (
        removed_counts.keys() == {1, 9100}
        and 80 <= removed_counts[1] <= 100
        and removed_counts[9100] == 60_000
    )
    assert {row.doc_id: row.n_shared_words for row in result if row.n_shared_words} == {
        9004: 60_000,
        9100: 60_000,
    }
    assert sorted(row.text for row in result if not row.removed) == sorted(
        row[1] or "" for row in make_edge_case_rows()
    )
    assert preserves_extra_columns(result)


def test_deduplicates_passage_of_single_repeated_word(spark):
    rows = [
        (
            doc_id,
            f"{make_unique_text(doc_id)} {'ha ' * (60 + doc_id)}{make_unique_text(-doc_id - 1)}",
        )
        for doc_id in range(2)
    ]
    assert (
        collect_by_doc_id(
            drop_repeated_passages(make_df(spark, rows)), "n_removed_words"
        )[1][0]
        >= 45
    )


def test_handles_empty_input(spark):
    assert drop_repeated_passages(make_df(spark, [])).collect() == []

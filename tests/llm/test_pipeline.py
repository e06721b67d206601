from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    ITEM_SCHEMA,
    make_df,
    make_edge_case_rows,
    table,
    write_tables,
)
from tests.llm.test_decontamination import build_reference_search
from tests.llm.test_jaccard import brute_force_clusters

LABEL = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def collect_stage_results(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return [
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_consumes_previous_stage_output(spark, sample, sample_dir, tmp_path):
    filtered, deduplicated, decontaminated, mixed, tokens = collect_stage_results(
        spark, sample_dir, tmp_path
    )
    originals = {row["doc_id"]: row for row in sample}
    assert all(
        row == originals[row["doc_id"]]
        for rows in (filtered, deduplicated, decontaminated, mixed)
        for row in rows
    )
    assert 0.8 * len(sample) < len(filtered) < 0.95 * len(sample)

    clusters = brute_force_clusters([(row["doc_id"], row["text"]) for row in filtered])
    assert ids(deduplicated) == Counter(
        {representative_id for representative_id, *_ in clusters.values()}
    )
    search = build_reference_search(
        row.values()
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    )
    assert (
        ids(decontaminated)
        == ids(row for row in deduplicated if not search(row["text"])[1])
        != ids(deduplicated)
    )

    word_counts = [
        sum(len(row["text"].split()) for row in rows)
        for rows in (mixed, decontaminated)
    ]
    assert abs(word_counts[0] / word_counts[1] - 1.5) < 0.02 and ids(mixed) <= ids(
        decontaminated * 2
    )
    assert ids(tokens) == ids(mixed)
    assert max(row["start"] + row["n_tokens"] for row in tokens) == sum(
        row["n_tokens"] for row in tokens
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    documents = make_df(spark, make_edge_case_rows()).toArrow()
    tables = {
        "labels": table([(None, 1), (9001, None)], LABEL),
        "benchmark": table([(None, None)], ITEM_SCHEMA),
    }
    *stage_outputs, tokens = collect_stage_results(
        spark, write_tables(tmp_path, documents=documents, **tables), tmp_path / "out"
    )
    assert all(list(rows[0]) == documents.column_names for rows in stage_outputs)
    assert [len(rows) for rows in stage_outputs[:3]] == [12, 9, 9] and ids(
        tokens
    ) == ids(stage_outputs[3])


def test_all_stages_handle_empty_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=table([]),
        labels=table([], LABEL),
        benchmark=table([], ITEM_SCHEMA),
    )
    assert collect_stage_results(spark, data_dir, tmp_path / "out") == [[]] * 5

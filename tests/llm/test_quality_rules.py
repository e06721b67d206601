import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from macropanel.llm.quality_rules import (
    QualitySignal,
    fit_thresholds,
    evaluate_document_quality,
    sketch_signals,
    with_text_metrics,
    with_quality_flags,
)
from macropanel.llm.queries import quality_rules
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
    make_unique_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_reference_and_flags_agree_with_labels(
    spark, sample, sample_dir
):
    result = collect_by_doc_id(
        quality_rules(spark, sample_dir), *COUNT_COLUMNS, "base_failed", "kept"
    )
    for row in sample:
        expected = counts(row["text"])
        assert result[row["doc_id"]][:6] == (
            *expected,
            expected[0] < 50 or 2 * expected[4] > expected[0],
        )
    assert not any(base_failed and kept for *_, base_failed, kept in result.values())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    label_matches = [
        result[row["doc_id"]][6] == row["quality"]
        for row in labels
        if not result[row["doc_id"]][5]
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_text_metrics_match_reference_on_edge_case_rows(spark):
    rows = [
        (1, "a b c d a b c"),
        (2, "a a a a"),
        (3, "a b"),
        (4, "x\nx\n \n \nx "),
        (5, "ha " * 50_000),
        *make_edge_case_rows(),
    ]
    result = with_text_metrics(make_df(spark, rows)).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == [
        counts(row[1]) for row in rows
    ]
    assert preserves_extra_columns(result)


def test_fits_thresholds_per_source_with_fallback_for_small_groups(spark):
    def make_symbol_heavy_text(seed):
        return make_unique_text(seed).replace(" ", "# ")

    rows = [(doc_id, make_unique_text(doc_id), "en", "news") for doc_id in range(200)]
    rows += [
        (doc_id, make_symbol_heavy_text(doc_id), "en", None)
        for doc_id in range(200, 240)
    ]
    rows += [
        (300, make_symbol_heavy_text(300), "en", "news"),
        (301, make_symbol_heavy_text(301), "en", "tiny"),
        (302, make_symbol_heavy_text(302), "fi", "tiny"),
    ]
    rows += [
        (303, make_unique_text(303), None, None),
        (304, make_unique_text(304, 49), "en", "news"),
        (305, make_unique_text(305, 50), "en", "news"),
    ]
    result = evaluate_document_quality(
        make_df(spark, rows + make_edge_case_rows())
    ).collect()
    assert len(result) == len(rows + make_edge_case_rows())
    assert {row.doc_id for row in result if not row.kept} == {
        300,
        301,
        302,
        304,
        9001,
        9002,
        9003,
        9005,
        9006,
    }
    assert [row.outlying for row in result if row.doc_id == 300] == [["symbols"]]


def test_filtering_by_fitted_thresholds_avoids_shuffle(spark, capsys):
    metrics_df = with_text_metrics(
        make_df(spark, [(1, make_unique_text(1)), (2, "short")])
    )
    filtered_df = with_quality_flags(
        metrics_df, fit_thresholds(sketch_signals(metrics_df))
    ).filter("kept")
    filtered_df.explain()
    assert " Exchange " not in capsys.readouterr().out
    assert [row.text for row in filtered_df.collect()] == [make_unique_text(1)]


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    lengths = np.random.default_rng(0).integers(1, 500, 301)
    metrics_df = with_text_metrics(
        make_df(
            spark, [(doc_id, "x" * length) for doc_id, length in enumerate(lengths)]
        )
    )
    signals = [
        QualitySignal("length", "word_chars", "n_words", margin=0.0, two_sided=True)
    ]
    first_sketch, second_sketch = (
        sketch_signals(metrics_df.filter(predicate), signals)
        for predicate in ("doc_id < 99", "doc_id >= 99")
    )
    (thresholds,) = fit_thresholds(
        first_sketch.union(second_sketch), signals, reach=0.0
    ).collect()
    assert list(thresholds.length) == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.01
    )


def test_handles_empty_input(spark):
    assert evaluate_document_quality(make_df(spark, [])).collect() == []

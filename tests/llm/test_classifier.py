import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macropanel.llm.classifier import fit_quality_model, minimise_risk
from macropanel.llm.queries import quality_scores
from macropanel.llm.text_features import N_FEATURES, extract_text_features
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    make_edge_case_rows,
    make_unique_text,
    write_tables,
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, sample, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    result = collect_by_doc_id(
        quality_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    assert len(result) == len(sample)
    for doc_id, (is_held_out, score, predicted) in result.items():
        assert (
            is_held_out == held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    for quality in (0, 1):
        predictions = [
            result[row["doc_id"]][2]
            for row in labels
            if held_out(row["doc_id"]) and row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions)

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if held_out(row["doc_id"]) else row
        for row in labels
    ]
    masked_docs = [row | {"lang": "xx", "source": "other"} for row in reversed(sample)]
    data_dir = write_tables(
        tmp_path,
        labels=pa.Table.from_pylist(flipped_labels),
        documents=pa.Table.from_pylist(masked_docs),
    )
    assert (
        collect_by_doc_id(
            quality_scores(spark, data_dir), "held_out", "score", "predicted"
        )
        == result
    )


def test_estimates_prior_and_scores_edge_case_rows(spark):
    rows = [
        (i, make_unique_text(i).replace(" ", " " if i % 5 < 3 else " <> "))
        for i in range(2_000)
    ]
    trusted_ids = [(i,) for i in range(0, 2_000, 5)] + [(None,), (0,), (-5,)]
    documents = make_df(spark, rows + make_edge_case_rows())
    model = fit_quality_model(
        documents, make_df(spark, trusted_ids), max_examples=300, max_cells=200
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    scores = documents.select("doc_id", model.score()).collect()
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[9001] == dict(scores)[9002]
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 5 < 3) for doc_id, score in scores[:2_000]]
        )
        >= 0.99
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    documents = make_df(spark, rows)
    model = fit_quality_model(documents, make_df(spark, []))
    assert [score for (score,) in documents.select(model.score()).collect()] == [
        0.5
    ] * len(rows)


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(30, 100))
    unlabelled = rng.normal(size=(60, 100))
    model = minimise_risk(positives, unlabelled, np.ones(60), prior=0.6)
    negative_class_losses = [
        np.mean(1 / (1 + np.exp(-features @ model.weights - model.bias)))
        for features in (unlabelled, positives)
    ]
    assert negative_class_losses[0] - 0.6 * negative_class_losses[1] > -0.05


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "a", "a a", " ", "a B 1 <>", make_unique_text(1), "é😀"]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES)
        and np.isfinite(batch_features).all()
    )
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )

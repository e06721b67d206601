"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

The corpus is a mixture of positive (good) and negative (bad) documents. Given the class prior, the fraction
of positives, the negative risk is the loss on the corpus minus the prior times the loss on trusted documents.
An estimate below zero indicates overfitting, so it is clamped to zero (Kiryo et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import ROW_KEY, row_key, text_or_empty
from macropanel.llm.text_features import N_FEATURES, extract_text_features
from macropanel.llm.words import limit_arrow_batch_size, build_list_array, make_slab_udf
from macropanel.scratch import staged

TRAINING_STEPS = 600
LEARNING_RATE = 0.05
# The L2 penalty coefficient is this value divided by the number of trusted examples.
REGULARISATION_STRENGTH = 1.0
_MIN_FEATURE_STD = 0.02
# Quantiles of the trusted documents' scores, used as candidate thresholds when estimating the prior.
_CUTOFF_QUANTILES = np.linspace(0.0, 0.8, 41)
# Candidate grid cell widths for aggregating the corpus, finest first. Features range from 0 to 1.
_GRID_CELL_WIDTHS = (0.01, 0.04, 0.06, 0.09, 0.13, 0.2, 0.3, 2.0)
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`extract_text_features`. ``prior`` is the estimated fraction of good documents."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self) -> Column:
        """Return a quality score from 0 (bad) to 1 (good). Reads only ``text``, treating null as an empty string."""
        weights, bias = np.array(self.weights), self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid((extract_text_features(texts) * weights).sum(axis=1) + bias)
            )

        return make_slab_udf(score_batch, "double")(text_or_empty())


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    max_cells: int = 50_000,
) -> QualityModel:
    """Fit a model with the documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled.

    At most ``max_examples`` trusted documents are sampled by hash. Every document contributes to the prior
    and the risk; for the risk, similar documents are aggregated into at most about ``max_cells`` grid cells.

    Rows are deduplicated, and null or unknown trusted ids are ignored. If there are no trusted
    documents, every score is 0.5.
    """
    limit_arrow_batch_size(documents.sparkSession)
    features_udf = make_slab_udf(
        lambda texts: build_list_array(
            np.full(len(texts), N_FEATURES),
            extract_text_features(texts).astype(np.float32).ravel(),
        ),
        "array<float>",
    )
    doc_features = documents.select(
        "doc_id", *row_key(), features_udf(text_or_empty()).alias("features")
    )
    labels = trusted.select(
        F.col("doc_id").cast("long").alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    corpus = staged(doc_features.dropDuplicates(ROW_KEY).join(labels, "id", "left"))
    n_trusted = corpus.filter("trusted").count()
    if n_trusted == 0:
        return QualityModel((0.0,) * N_FEATURES, 0.0, 1.0)
    positives = _sample_features(corpus.filter("trusted"), n_trusted, max_examples)
    unlabelled, counts = _aggregate_grid_cells(corpus, max_cells)

    # Prior estimation needs only a ranking, which is largely insensitive to the prior used in training.
    ranker = minimise_risk(positives[::2], unlabelled, counts, prior=0.5)
    prior = _estimate_prior(
        corpus, ranker.weights, positives[1::2] if len(positives) > 1 else positives
    )
    return minimise_risk(positives, unlabelled, counts, prior)


def _sample_features(rows: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
    """Collect the features of the ``sample_size`` rows with the lowest hashes, prefiltering to about twice that many."""
    unit_hash = F.xxhash64(*ROW_KEY) / 2.0**64 + 0.5
    sample = (
        rows.filter(unit_hash <= (2 * sample_size + 100) / n_rows)
        .orderBy(unit_hash)
        .limit(sample_size)
        .select("features")
        .toArrow()
    )
    return _to_feature_matrix(sample["features"])


def _aggregate_grid_cells(
    corpus: DataFrame, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean features and document count per cell of the finest grid with at most about ``max_cells`` occupied."""

    def cell_key(width: float) -> Column:
        return F.xxhash64(
            F.transform("features", lambda feature: F.floor(feature / width))
        )

    cardinalities = corpus.agg(
        *[F.approx_count_distinct(cell_key(width)) for width in _GRID_CELL_WIDTHS]
    ).first()
    width = next(
        width
        for width, n_cells in zip(_GRID_CELL_WIDTHS, cardinalities)
        if n_cells <= max_cells
    )
    # Sum in fixed point so the result does not depend on aggregation order.
    sums = F.array(
        *[
            F.sum((F.col("features")[i] * _FIXED_POINT_SCALE).cast("long"))
            for i in range(N_FEATURES)
        ]
    )
    cell_totals = corpus.groupBy(cell_key(width).alias("cell")).agg(
        sums.alias("sums"), F.count("*").alias("count")
    )
    cells = cell_totals.toArrow().sort_by("cell")
    counts = cells["count"].to_numpy()
    return (
        _to_feature_matrix(cells["sums"]) / _FIXED_POINT_SCALE / counts[:, None],
        counts,
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, N_FEATURES)
    )


def _estimate_prior(
    corpus: DataFrame, weights: tuple[float, ...], holdout_positives: np.ndarray
) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    Above a high enough score nearly all documents are positive, so the prior is the fraction of the corpus above it
    divided by the fraction of trusted documents above it. The threshold with the lowest upper confidence bound is used.
    """
    holdout_scores = holdout_positives @ weights
    thresholds = np.quantile(holdout_scores, _CUTOFF_QUANTILES, method="lower")
    trusted_frac_above = (holdout_scores[:, None] >= thresholds).mean(axis=0)
    score = sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
    count_exprs = [
        F.expr(f"count_if(rank >= {threshold!r}D)") for threshold in thresholds.tolist()
    ]
    corpus_size, *counts_above = (
        corpus.select(score.alias("rank")).agg(F.count("*"), *count_exprs).first()
    )
    corpus_frac_above = np.array(counts_above) / corpus_size
    confidence_margin = 1 / np.sqrt(len(holdout_scores)) + 1 / np.sqrt(corpus_size)
    best_idx = np.argmin((corpus_frac_above + confidence_margin) / trusted_frac_above)
    return float(
        np.clip(corpus_frac_above[best_idx] / trusted_frac_above[best_idx], 0.01, 1.0)
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk using Adam on standardised features.

    Each unlabelled row is weighted by its document count in ``counts``. The sigmoid loss is bounded,
    so a small error in the prior can misclassify only a few documents.
    """
    sample_weights = counts / counts.sum()
    mean = sample_weights @ unlabelled
    std = np.maximum(
        np.sqrt(sample_weights @ (unlabelled - mean) ** 2), _MIN_FEATURE_STD
    )
    x_positive, x_unlabelled = (
        np.column_stack([(rows - mean) / std, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )
    weight_decay = np.append(
        np.full(len(mean), REGULARISATION_STRENGTH / len(x_positive)), 0.0
    )
    weights, first_moment, second_moment = np.zeros((3, len(weight_decay)))
    for step in range(1, TRAINING_STEPS + 1):
        gradient = (
            _compute_risk_gradient(
                weights, x_positive, x_unlabelled, sample_weights, prior
            )
            + weight_decay * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    coefficients = weights[:-1] / std
    return QualityModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean), prior
    )


def _compute_risk_gradient(
    weights: np.ndarray,
    x_positive: np.ndarray,
    x_unlabelled: np.ndarray,
    sample_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of ``prior * (1 - positive) + max(0, unlabelled - prior * positive)``, using mean scores."""
    positive_scores = _sigmoid(x_positive @ weights)
    unlabelled_scores = _sigmoid(x_unlabelled @ weights)
    positive_grad = (
        (positive_scores * (1 - positive_scores)) @ x_positive / len(x_positive)
    )
    unlabelled_grad = (
        sample_weights * unlabelled_scores * (1 - unlabelled_scores)
    ) @ x_unlabelled
    negative_risk = sample_weights @ unlabelled_scores - prior * positive_scores.mean()
    return -prior * positive_grad + (negative_risk > 0) * (
        unlabelled_grad - prior * positive_grad
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""Document quality classification using co-training.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
logistic classifier uses text content features and another uses page metadata. In each round, both
score every unlabelled document and pass their high-confidence pseudo-labels to the other. Both are
calibrated on held-out labelled rows. Their log-odds are then averaged, weighted by the inverse of
each classifier's squared error on the held-out rows.

Feature extraction and scoring run in Spark. Fitting uses a sample bounded by `CoTrainingConfig`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.llm.arrays import unflatten_bytes, flatten_bytes
from pubsync.llm.frames import pack_rows, unpack_rows
from pubsync.llm.quality_views import (
    FEATURE_BYTES,
    INPUT_COLUMNS,
    VIEWS,
    extract_features,
    get_view_features,
)
from pubsync.llm.workers import with_computed_columns
from pubsync.operators.joins import skew_join
from pubsync.sources.storage import materialize, scratch_table

THRESHOLD = 0.5

_SCORES_SCHEMA = (
    "content_score double, metadata_score double, quality_score double, keep boolean"
)
_CALIBRATION_INTERVAL = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    Training samples up to ``max_labelled`` labelled documents. Each of the ``exchanges`` rounds
    samples up to ``max_pseudo_labelled`` more from those that a view classifies with a calibrated
    probability of at least ``confidence``. Sampling uses a hash of the row and ``seed``.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    max_pseudo_labelled: int = 1_000
    confidence: float = 0.95
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logits(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression with damped Newton steps. The last weight is the intercept."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.append(np.full(inputs.shape[1] - 1, penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits) + ridge @ weights**2 / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probabilities - targets) + ridge * weights
        scaled = inputs * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if step @ gradient < 1e-9:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class _Examples:
    features: np.ndarray
    good: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> _Examples:
        return _Examples(self.features[rows], self.good[rows])

    def __add__(self, other: _Examples) -> _Examples:
        return _Examples(
            np.vstack([self.features, other.features]), np.append(self.good, other.good)
        )

    def soft_targets(self) -> np.ndarray:
        """Return Platt scaling targets, which keep calibration finite for separable classes."""
        n_positive = self.good.sum()
        n_negative = (~self.good).sum()
        return np.where(
            self.good, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )


def _fit_view(view: str, training: _Examples, held_out: _Examples) -> np.ndarray:
    """Fit one view's classifier and return its weights with Platt scaling applied."""
    weights = _fit_logistic(
        get_view_features(training.features, view), training.good, penalty=1.0
    )
    raw_logits = _logits(get_view_features(held_out.features, view), weights)
    slope, intercept = _fit_logistic(
        raw_logits[:, None], held_out.soft_targets(), penalty=0.01
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _compute_view_logits(
    view_weights: Mapping[str, np.ndarray], features: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            _logits(get_view_features(features, view), view_weights[view])
            for view in VIEWS
        ]
    )


def _compute_blend_weights(
    view_weights: Mapping[str, np.ndarray], held_out: _Examples
) -> np.ndarray:
    errors = (
        _sigmoid(_compute_view_logits(view_weights, held_out.features))
        - held_out.good[:, None]
    )
    precisions = 1 / (errors**2).sum(axis=0)
    return precisions / precisions.sum()


@dataclass(frozen=True)
class QualityModel:
    """Each view's classifier weights, blend weight and number of pseudo-labels received."""

    views: Mapping[str, np.ndarray]
    blend: np.ndarray
    pseudo_labels: Mapping[str, int]

    @classmethod
    def undecided(cls) -> QualityModel:
        """Return a fallback model that predicts a probability of 0.5 for every document."""
        empty_features = np.zeros((0, FEATURE_BYTES), np.uint8)
        view_weights = {
            view: np.zeros(get_view_features(empty_features, view).shape[1] + 1)
            for view in VIEWS
        }
        return cls(
            view_weights, np.full(len(VIEWS), 1 / len(VIEWS)), dict.fromkeys(VIEWS, 0)
        )


def _feature_matrix(packed_features: pa.Array) -> np.ndarray:
    return flatten_bytes(packed_features)[0].reshape(-1, FEATURE_BYTES)


def _is_non_blank(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(pc.ascii_trim_whitespace(texts.fill_null(""))).to_numpy() > 0
    )


def _build_feature_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``features``, ``filled`` and ``good`` (null unless the labels agree)."""

    def extract_packed_features(texts: pa.Array, *metadata: pa.Array) -> list:
        features = extract_features(texts, *metadata)
        bounds = FEATURE_BYTES * np.arange(len(features) + 1)
        return [unflatten_bytes(features.ravel(), bounds), _is_non_blank(texts)]

    is_good = F.col("quality").cast("boolean")
    resolved_labels_df = labels.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(
        F.when(F.bool_and(is_good) == F.bool_or(is_good), F.bool_and(is_good)).alias(
            "good"
        )
    )
    output_schema = "features binary, filled boolean"
    features_df = with_computed_columns(
        docs, extract_packed_features, INPUT_COLUMNS, output_schema
    )
    features_df = features_df.select(
        F.col("doc_id").cast("bigint"), "features", "filled"
    )
    return skew_join(features_df, resolved_labels_df, "doc_id", "left")


def _draw(rows: DataFrame, max_rows: int, *seed: int) -> pa.Table:
    """Sample up to ``max_rows`` rows with the lowest hashes, pre-filtering before the sort."""
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    sample_key = F.xxhash64(*map(F.lit, seed), "doc_id", "features") / 2.0**64 + 0.5
    return (
        rows.where(sample_key <= fraction).orderBy(sample_key).limit(max_rows).toArrow()
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    view_weights: Mapping[str, np.ndarray],
    config: CoTrainingConfig,
    round_index: int,
) -> dict[str, _Examples]:
    """Sample each view's high-confidence predictions as pseudo-labelled examples.

    Predictions that the other view disagrees with are excluded; otherwise the weaker view would
    propagate its errors to the stronger one.
    """

    def is_confident(features: np.ndarray) -> np.ndarray:
        logits = _compute_view_logits(view_weights, features)
        views_agree = logits.prod(axis=1, keepdims=True) > 0
        return views_agree & (_sigmoid(np.abs(logits)) >= config.confidence)

    def is_any_view_confident(packed_features: pa.Array) -> list[np.ndarray]:
        return [is_confident(_feature_matrix(packed_features)).any(axis=1)]

    flagged_df = with_computed_columns(
        unlabelled, is_any_view_confident, ["features"], "confident boolean"
    )
    candidates_df = flagged_df.where("confident").select("doc_id", "features")
    sample = _draw(candidates_df, config.max_pseudo_labelled, config.seed, round_index)
    features = _feature_matrix(sample["features"].combine_chunks())
    is_good = _compute_view_logits(view_weights, features) > 0
    confident = is_confident(features)
    return {
        view: _Examples(features, is_good[:, i])[confident[:, i]]
        for i, view in enumerate(VIEWS)
    }


def _fit_model(features_df: DataFrame, config: CoTrainingConfig) -> QualityModel:
    sample = _draw(
        features_df.where("good IS NOT NULL"), config.max_labelled, config.seed
    )
    is_good = sample["good"].to_numpy().astype(bool)
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return QualityModel.undecided()
    labelled = _Examples(_feature_matrix(sample["features"].combine_chunks()), is_good)
    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    is_held_out = rank_in_class % _CALIBRATION_INTERVAL == 1
    held_out = labelled[is_held_out]
    seed_examples = labelled[~is_held_out]

    training = dict.fromkeys(VIEWS, seed_examples)
    view_weights = {view: _fit_view(view, seed_examples, held_out) for view in VIEWS}
    for round_index in range(config.exchanges):
        pseudo_labelled = _sample_pseudo_labels(
            features_df.where("good IS NULL"), view_weights, config, round_index
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS), strict=True):
            training[student] += pseudo_labelled[teacher]
        view_weights = {
            view: _fit_view(view, training[view], held_out) for view in VIEWS
        }

    pseudo_label_counts = {
        view: len(training[view].good) - len(seed_examples.good) for view in VIEWS
    }
    return QualityModel(
        view_weights,
        _compute_blend_weights(view_weights, held_out),
        pseudo_label_counts,
    )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on partially labelled ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    ``labels`` contains ``doc_id`` and ``quality``, where 0 means low quality. Null, unmatched and
    conflicting labels are ignored. Labels are deduplicated, but documents are not. Returns
    `QualityModel.undecided` if either class has fewer than two labelled documents.
    """
    with scratch_table(
        docs.sparkSession, _build_feature_table(docs, labels)
    ) as features_df:
        return _fit_model(features_df, config)


def _predict_scores(
    model: QualityModel,
    features: np.ndarray,
    is_non_blank: np.ndarray,
    threshold: float,
):
    logits = _compute_view_logits(model.views, features)
    blended = is_non_blank * _sigmoid(logits @ model.blend)
    return [*_sigmoid(logits).T, blended, blended >= threshold]


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, the blended ``quality_score``, and ``keep``.

    Scores are probabilities that a document is high quality, and ``keep`` is true when
    ``quality_score`` is at least ``threshold``. Null or blank text gets a ``quality_score`` of 0.
    A null source or language is treated as an empty string. Rows are scored independently and text
    is never truncated. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array, *metadata: pa.Array) -> list[np.ndarray]:
        return _predict_scores(
            model, extract_features(texts, *metadata), _is_non_blank(texts), threshold
        )

    return with_computed_columns(docs, score_batch, INPUT_COLUMNS, _SCORES_SCHEMA)


def train_and_score(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each ``doc_id`` with the scores that `co_train` and `with_quality_scores` would give.

    The texts are read only once, because scoring reuses the features materialized for training.
    """
    features_df = materialize(_build_feature_table(docs, labels))
    model = _fit_model(features_df, config)

    def score_batch(
        packed_features: pa.Array, is_non_blank: pa.Array
    ) -> list[np.ndarray]:
        return _predict_scores(
            model, _feature_matrix(packed_features), np.asarray(is_non_blank), threshold
        )

    scored_df = with_computed_columns(
        features_df, score_batch, ["features", "filled"], _SCORES_SCHEMA
    )
    return scored_df.drop("features", "filled", "good")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `with_quality_scores` flags as ``keep``, with their original columns."""
    packed_df = pack_rows(docs, **{name: F.col(name) for name in INPUT_COLUMNS})
    return unpack_rows(with_quality_scores(packed_df, model, threshold).where("keep"))

"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell 1998).

One logistic regression uses content features and another uses metadata features. In each round, both score all
unlabelled documents, and each is retrained with a sample of the other's confident predictions as pseudo-labels. The
scores are calibrated (Platt 1999) and then combined. Both steps are fitted only on out-of-fold scores of labelled
documents, so a view degraded by bad pseudo-labels is down-weighted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.quality_views import VIEWS, described, unpack_vectors
from stallbook.llm.sampling import bounded_sample
from stallbook.session import rebalance_for_write, materialize_as_parquet

MAX_LABELS = 10_000
N_ROUNDS = 3
PSEUDO_LABELS_PER_ROUND = 2_000
CONFIDENCE = 0.95

N_FOLDS = 3
RIDGE = 3.0
# Features are ratios and logarithms. Scaling a near-constant feature to unit variance would only amplify noise.
MIN_SCALE = 0.05
MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model that combines them, and the pseudo-label count for each view."""

    views: Mapping[str, LinearModel]
    combination: LinearModel
    n_pseudo_labels: Mapping[str, int]

    def probabilities(self) -> Column:
        """Score the view columns and return a struct of per-view and `combined` probabilities of good quality."""

        @F.arrow_udf("content double, metadata double, combined double")
        def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = [
                self.views[view](unpack_vectors(packed, view))
                for view, packed in zip(VIEWS, (content, metadata))
            ]
            logits.append(self.combination(np.column_stack(logits)))
            return pa.StructArray.from_arrays(
                [_sigmoid(logit).round(9) for logit in logits], [*VIEWS, "combined"]
            )

        return predict_proba(*VIEWS)


def extract_document_features(
    docs_df: DataFrame, origin_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize `doc_id`, `key` and both feature views for training and scoring, in one pass over the text.

    Null text is treated as empty. Only `doc_id`, `text` and `origin_cols` are read.

    Args:
        origin_cols: categorical columns describing a document's origin. Null is treated as its own category.
    """
    categories = F.array(*(F.xxhash64(F.lit(name), name) for name in origin_cols)).cast(
        "array<bigint>"
    )
    input_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("doc_id", "text", categories).alias("key"),
        F.col("text").alias("text"),
        categories.alias("categories"),
    )
    features_df = input_df.mapInArrow(
        described, "doc_id bigint, key bigint, content binary, metadata binary"
    )
    return materialize_as_parquet(rebalance_for_write(features_df))


def cotrain(
    features_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = MAX_LABELS,
    n_exchanges: int = N_ROUNDS,
    pseudo_labels_per_exchange: int = PSEUDO_LABELS_PER_ROUND,
    confidence: float = CONFIDENCE,
) -> QualityModel:
    """Train a quality model on the output of `extract_document_features`.

    Documents with null or conflicting labels are treated as unlabelled, and labels for unknown documents are
    ignored. With a single class or no labels, the model learns only the class prior and scores all documents alike.

    Args:
        labels_df: `doc_id` and `quality` (1 for good, 0 for bad).
        max_labels, pseudo_labels_per_exchange: size limits for the samples used to fit the classifiers.
        confidence: minimum probability, for either class, at which one view pseudo-labels a document for the other.
    """
    quality = F.col("quality").cast("int")
    resolved_labels_df = labels_df.groupBy("doc_id").agg(
        F.when(F.min(quality) == F.max(quality), F.min(quality)).alias("label")
    )
    # Labels may grow with the corpus, so they are never broadcast.
    joined_df = materialize_as_parquet(
        features_df.join(resolved_labels_df.hint("shuffle_hash"), "doc_id", "left")
    )
    unlabelled_df = joined_df.filter(F.col("label").isNull())
    labelled_sample = bounded_sample(
        joined_df.filter(F.col("label").isNotNull()), F.col("key"), max_labels
    ).toArrow()

    pseudo_labels: dict[str, dict[int, tuple[bytes, bool]]] = {
        view: {} for view in VIEWS
    }
    model = _fit_views(labelled_sample, pseudo_labels)
    for round_idx in range(n_exchanges):
        scored_df = unlabelled_df.withColumn("good", model.probabilities())
        is_good = F.greatest(*(F.col("good")[view] for view in VIEWS)) >= confidence
        is_bad = F.least(*(F.col("good")[view] for view in VIEWS)) <= 1 - confidence
        # Keep a confident prediction unless the other view confidently disagrees or the combined prediction differs.
        confident_df = scored_df.filter(
            (is_good != is_bad) & (is_good == (F.col("good.combined") > 0.5))
        )
        for row in bounded_sample(
            confident_df, F.struct("key", F.lit(round_idx)), pseudo_labels_per_exchange
        ).collect():
            for teacher, student in (VIEWS, VIEWS[::-1]):
                if max(row.good[teacher], 1 - row.good[teacher]) >= confidence:
                    pseudo_labels[student][row.key] = (
                        row[student],
                        row.good[teacher] > 0.5,
                    )
        model = _fit_views(labelled_sample, pseudo_labels)
    return model


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `kept`, `content_score` and `metadata_score` for each feature row.

    Scores are probabilities of good quality, and `kept` is true when `score` is at least `threshold`. A row's own
    label never overrides its score.
    """
    probabilities = F.col("good")
    return features_df.select("doc_id", model.probabilities().alias("good")).select(
        "doc_id",
        probabilities["combined"].alias("score"),
        (probabilities["combined"] >= threshold).alias("kept"),
        *(probabilities[view].alias(f"{view}_score") for view in VIEWS),
    )


def _fit_views(
    labelled_sample: pa.Table,
    pseudo_labels: Mapping[str, Mapping[int, tuple[bytes, bool]]],
) -> QualityModel:
    # Sort by label so that round-robin assignment produces stratified folds.
    labelled_sample = labelled_sample.sort_by(
        [("label", "ascending"), ("key", "ascending")]
    )
    labels = (labelled_sample["label"].to_numpy() > 0).astype(float)
    folds = np.arange(len(labelled_sample)) % N_FOLDS
    view_models, out_of_fold_logits = {}, []
    for view in VIEWS:
        pseudo_examples = pseudo_labels[view].values()
        packed = pa.array(
            [
                *labelled_sample[view].to_pylist(),
                *(vector for vector, _ in pseudo_examples),
            ],
            pa.binary(),
        )
        features = unpack_vectors(packed, view)
        targets = np.append(labels, [label for _, label in pseudo_examples])
        full_model = _fit_logistic(features, targets, RIDGE)
        logits = full_model(features[: len(labelled_sample)])
        for fold in range(N_FOLDS):
            holdout_idx = np.flatnonzero(folds == fold)
            # A fold cannot be held out if that would remove a class from the labelled training data.
            if set(np.delete(labels, holdout_idx)) == set(labels):
                fold_model = _fit_logistic(
                    np.delete(features, holdout_idx, axis=0),
                    np.delete(targets, holdout_idx),
                    RIDGE,
                )
                logits[holdout_idx] = fold_model(features[holdout_idx])
        calibrator = _fit_calibration(logits[:, None], labels)
        view_models[view] = LinearModel(
            full_model.weights * calibrator.weights[0],
            float(calibrator(np.array([full_model.intercept]))),
        )
        out_of_fold_logits.append(calibrator(logits[:, None]))
    pseudo_label_counts = {view: len(pseudo_labels[view]) for view in VIEWS}
    return QualityModel(
        view_models,
        _fit_calibration(np.column_stack(out_of_fold_logits), labels),
        pseudo_label_counts,
    )


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling. Targets are smoothed away from 0 and 1 to avoid overconfidence on small samples."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return _fit_logistic(
        logits,
        np.where(labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)),
        ridge=0.1,
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit ridge logistic regression on standardized features, using Newton's method with backtracking line search."""
    if not len(targets):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(MIN_SCALE)
    design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    penalty = np.append(np.full(len(mean), ridge), 1e-3)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            penalty * weights**2
        ).sum() / 2

    weights = np.zeros(len(penalty))
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = design.T @ (probabilities - targets) + penalty * weights
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] / scale @ mean)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

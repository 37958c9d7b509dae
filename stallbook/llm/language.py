"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means (Dhillon and
Modha 2001) fits several centroids per language to cover different scripts, registers and text lengths. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected as an outlier if its distance
is much greater than is typical for that language and text length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import with_fields
from stallbook.llm.hashing import decode_texts
from stallbook.llm.sampling import bounded_sample_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 1000
# Each centroid takes 256 KB, so this caps the size of the model sent to every executor.
MAX_CENTROIDS = 1024
KMEANS_PASSES = 8
# Rejection threshold in standard deviations above the expected distance, and a floor for the standard deviation.
REJECTION_SPREADS = 4.0
MIN_SPREAD = 0.02

_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("nearest_language", pa.string()),
        ("cosine", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)
_PREDICTION_DDL = (
    "language string, nearest_language string, cosine double, rejected boolean"
)

# Feature indices and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AcceptanceRadius:
    """The maximum cosine distance at which a text is assigned to a language.

    Short texts are far from every centroid, so the radius is linear in the log of the feature count. The count is
    clamped to the range seen during fitting.
    """

    intercept: float
    slope: float
    fewest_features: float
    most_features: float

    def at(self, n_features: int) -> float:
        """Return the radius for a text with `n_features` features."""
        return self.intercept + self.slope * np.log(
            min(max(n_features, self.fewest_features), self.most_features)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: IDF weights, one `centroids` column per entry in `languages`, and per-language radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: dict[str, AcceptanceRadius]

    def predict(self, text: str) -> tuple[str, str, float, bool]:
        """Return the predicted language, the nearest language, its cosine similarity, and the rejection flag."""
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        nearest = self.languages[cosines.argmax()]
        cosine = round(min(float(cosines.max()), 1.0), 6)
        rejected = bool(1 - cosine > self.radii[nearest].at(len(features)))
        return UNDETERMINED if rejected else nearest, nearest, cosine, rejected


def fit_language_model(
    examples: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`. No other column is read.

    Document frequencies are computed over all qualifying rows. If there are none, the model has no languages.

    Args:
        sample_per_language: maximum number of texts used to fit a language's centroids and radius, in a single task.

    Raises:
        ValueError: the model would need more than `MAX_CENTROIDS` centroids.
    """
    examples = examples.select(F.col("lang").alias("lang"), F.col("text").alias("text"))
    examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    # Duplicates count once in the sample; otherwise a text that makes up a third of the rows could fill all of it.
    distinct_counts = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts_by_language = dict(distinct_counts.take(max_languages + 1))
    if len(counts_by_language) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages with {centroids_per_language} centroids each"
        )
    if not counts_by_language:
        return LanguageModel(
            np.ones(N_FEATURES, np.float32),
            np.zeros((N_FEATURES, 0), np.float32),
            [],
            {},
        )

    idf = _inverse_document_frequencies(examples.select("text"))

    def fit_profile(sample: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_vector(text, idf)
            for text in decode_texts(sample.sort_by("place")["text"])
        ]
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        radius = _fit_radius(vectors, centroids_per_language)
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "centroids": [centroids.T.tobytes()],
                "radius": [radius],
            }
        )

    sample = bounded_sample_per_group(
        examples, F.col("text"), sample_per_language, "lang", counts_by_language
    )
    profiles = sample.groupBy("lang").applyInArrow(
        fit_profile, "lang string, centroids binary, radius array<double>"
    )
    centroids, languages, radii = [], [], {}
    for language, centroid_bytes, radius in sorted(profiles.collect()):
        centroids.append(
            np.frombuffer(centroid_bytes, np.float32).reshape(-1, N_FEATURES)
        )
        languages += [language] * len(centroids[-1])
        radii[language] = AcceptanceRadius(*radius)
    return LanguageModel(
        idf, np.ascontiguousarray(np.vstack(centroids).T), languages, radii
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_language`, its `cosine` (0 to 1), `rejected`, and `language` (the nearest, or `und` if rejected).

    Each row is classified independently on its full `text`. All rows and columns are preserved, except that existing
    columns with the output names are overwritten. If the text is null or has no letters, or the model has no
    languages, the row is rejected with `und` as the nearest language and a cosine of 0. Ties are broken by language
    name, ascending.
    """

    @F.arrow_udf(_PREDICTION_DDL)
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text) for text in decode_texts(texts)], _PREDICTION_TYPE
        )

    return with_fields(docs, predict_batch("text"), _PREDICTION_TYPE.names)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-gram features and their counts. Runs of non-letters collapse to one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codes.view("<U1"))
    if not is_letter.any():
        return codes[:0], codes[:0]
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[
        np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    ]
    hashes = np.zeros(len(codes) + 1, np.uint32)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        # Fibonacci hashing: multiplying by 2^32 over the golden ratio mixes every character into the high bits.
        hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
        features.append(hashes >> np.uint32(32 - FEATURE_BITS))
    return np.unique(np.concatenate(features), return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = count_ngrams(text)
    # Square-root scaling damps frequent n-grams like log scaling, but keeps the direction independent of text length.
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, weights / (np.linalg.norm(weights) or 1)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total document count.
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[N_FEATURES] += len(batch)
            for text in decode_texts(batch["text"]):
                counts[count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_docs, "feature bigint, n_texts bigint")
        .groupBy("feature")
        .sum("n_texts")
        .toArrow()
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return (1 + np.log((1 + counts[N_FEATURES]) / (1 + counts[:N_FEATURES]))).astype(
        np.float32
    )


def _cosine_similarities(
    vectors: Sequence[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _compute_centroids(
    vectors: Sequence[SparseVector], labels: Sequence[int]
) -> np.ndarray:
    """Return one L2-normalised centroid column per non-empty cluster."""
    unique_labels, labels = np.unique(labels, return_inverse=True)
    sums = np.zeros((len(unique_labels), N_FEATURES), np.float32)
    for (features, weights), label in zip(vectors, labels, strict=True):
        sums[label, features] += weights
    return np.ascontiguousarray(
        (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)).T
    )


def _spherical_kmeans(vectors: Sequence[SparseVector], n_clusters: int) -> np.ndarray:
    """Return the fitted centroids as columns. The vectors are already shuffled, so the first ones serve as seeds."""
    seeds = vectors[:n_clusters]
    centroids = _compute_centroids(seeds, range(len(seeds)))
    for _ in range(KMEANS_PASSES):
        centroids = _compute_centroids(
            vectors, _cosine_similarities(vectors, centroids).argmax(axis=1)
        )
    return centroids


def _fit_radius(vectors: Sequence[SparseVector], n_clusters: int) -> list[float]:
    """Fit the `AcceptanceRadius` fields by two-fold cross-validation, since in-sample distances are biased low."""
    folds = vectors[::2], vectors[1::2]
    if len(folds[1]) <= n_clusters:
        return [1.0, 0.0, 1.0, 1.0]
    cosines = [
        _cosine_similarities(test, _spherical_kmeans(train, n_clusters)).max(axis=1)
        for test, train in (folds, folds[::-1])
    ]
    distances = 1 - np.concatenate(cosines)
    feature_counts = np.array(
        [max(len(features), 1) for fold in folds for features, _ in fold], float
    )
    design_matrix = np.column_stack(
        [np.ones(len(feature_counts)), np.log(feature_counts)]
    )
    coefficients = np.linalg.lstsq(design_matrix, distances)[0]
    # The median absolute deviation, scaled to a normal standard deviation, is robust to outliers in the training data.
    robust_std = max(
        1.4826 * np.median(np.abs(distances - design_matrix @ coefficients)), MIN_SPREAD
    )
    return [
        coefficients[0] + REJECTION_SPREADS * robust_std,
        coefficients[1],
        feature_counts.min(),
        feature_counts.max(),
    ]

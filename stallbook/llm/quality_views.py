"""Feature extraction for the two views used to train the document quality model. Runs on the executors.

The content view captures word and character usage, but not size, layout or origin. The metadata view captures size,
layout and origin, but no words. Both are stored as half-precision vectors so that the texts are read only once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.hashing import (
    Words,
    iter_chunks,
    run_starts,
    hash_to_bucket,
    splitmix64,
)

WORD_BUCKETS = 96
CATEGORY_BUCKETS = 48
# One byte class each for lowercase letters, uppercase letters, digits, whitespace or control characters, and
# non-ASCII bytes, plus one for each of the 32 punctuation characters.
N_BYTE_CLASSES = 37
N_REPETITION_FEATURES = 3
N_LAYOUT_FEATURES = 7

VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + N_BYTE_CLASSES + N_REPETITION_FEATURES,
    "metadata": CATEGORY_BUCKETS + 2 * N_LAYOUT_FEATURES,
}
VIEWS = tuple(VIEW_DIMENSIONS)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` and `categories` (hashes of a row's origin) with one packed feature vector per view."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        views = _content_features(chunk["text"], words), _metadata(
            chunk["categories"], words
        )
        rows = chunk.drop_columns(["text", "categories"])
        for name, vectors in zip(VIEWS, views, strict=True):
            rows = rows.append_column(
                name,
                pa.array([row.tobytes() for row in vectors.astype("<f2")], pa.binary()),
            )
        yield rows


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode a view's packed vectors into a matrix with one row per vector."""
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), "<f2")
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(float)
    )


def _content_features(texts: pa.Array, words: Words) -> np.ndarray:
    unigrams = Words(pc.ascii_lower(texts)).windows(1)
    hashes = unigrams.hashes[0]
    byte_classes = _build_byte_class_lookup()[words.data]
    buckets = hash_to_bucket(hashes, WORD_BUCKETS)
    bigrams = splitmix64(hashes[:-1]) + hashes[1:]
    vectors = []
    for (start, end), (start_byte, end_byte) in zip(
        pairwise(unigrams.bounds), pairwise(words.byte_bounds), strict=True
    ):
        vectors.append(
            np.concatenate(
                [
                    _sqrt_frequencies(buckets[start:end], WORD_BUCKETS),
                    _sqrt_frequencies(
                        byte_classes[start_byte:end_byte], N_BYTE_CLASSES
                    ),
                    _repetition_features(
                        hashes[start:end], bigrams[start : max(end - 1, start)]
                    ),
                ]
            )
        )
    return np.array(vectors)


def _build_byte_class_lookup() -> np.ndarray:
    def classify_character(character: str) -> str:
        if character.isalnum():
            return "0" if character.isdigit() else "A" if character.isupper() else "a"
        return character if character.isprintable() else " "

    class_labels = [classify_character(chr(code)) for code in range(128)] + ["é"] * 128
    return np.unique(class_labels, return_inverse=True)[1].astype(np.uint8)


def _sqrt_frequencies(bin_indices: np.ndarray, n_bins: int) -> np.ndarray:
    return np.sqrt(
        np.bincount(bin_indices, minlength=n_bins) / max(len(bin_indices), 1)
    )


def _repetition_features(words: np.ndarray, bigrams: np.ndarray) -> list[float]:
    """Return the duplicate fractions for words, bigrams and the most frequent word, excluding first occurrences."""
    counts = np.diff(run_starts(np.sort(words)), append=len(words))
    return [
        (len(words) - len(counts)) / max(len(words), 1),
        (len(bigrams) - len(run_starts(np.sort(bigrams)))) / max(len(bigrams), 1),
        (counts.max(initial=1) - 1) / max(len(words), 1),
    ]


def _metadata(categories: pa.Array, words: Words) -> np.ndarray:
    category_features = np.zeros((len(categories), CATEGORY_BUCKETS))
    hashes = categories.flatten().to_numpy().reshape(len(categories), -1)
    np.put_along_axis(category_features, hashes % CATEGORY_BUCKETS, 1, axis=1)

    codec, layout_features = pa.Codec("zstd", 1), []
    for (start, end), n_words in zip(
        pairwise(words.byte_bounds), np.diff(words.bounds), strict=True
    ):
        text = words.data[start:end].tobytes()
        line_lengths = [len(line) for line in text.split(b"\n")]
        size_features = [
            len(text),
            len(line_lengths),
            max(line_lengths),
            min(line_lengths),
            len(set(line_lengths)),
        ]
        layout_features.append(
            [
                *size_features,
                len(text) / max(n_words, 1),
                len(text) / codec.compress(text).size,
            ]
        )
    # Quadratic terms let a linear model penalise both very low and very high values.
    log_features = np.log1p(layout_features)
    return np.hstack([category_features, log_features, log_features**2])

"""Vectorized tokenization and hashing of text batches with NumPy. Runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 20 times as much memory as the input text.
CHUNK_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about `CHUNK_BYTES` of `column`. An oversized value is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(np.cumsum(sizes) // CHUNK_BYTES):
            yield batch.slice(start, end - start)


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode each text. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their n + 1 boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, treating the arrays as a composite key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indexes of each run of equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64 (Steele et al. 2014), a 64-bit bijection in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers that weight each position in a sequence hash."""
    return splitmix64(np.arange(count) + (seed << 32)) | np.uint64(1)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to one of `n_buckets` equal-width ranges, preserving sort order."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.int64
    )


@dataclass(frozen=True)
class Windows:
    """Sliding word windows (n-grams) for a batch, in text order.

    Attributes:
        bounds: window offsets; text `i` spans windows `bounds[i]` to `bounds[i + 1]`.
        text: the index of the text each window belongs to.
        first_word: the batch-wide index of each window's first word.
        hashes: one array per independent 64-bit hash of the windows' word sequences.
    """

    bounds: np.ndarray
    text: np.ndarray
    first_word: np.ndarray
    hashes: tuple[np.ndarray, ...]


class Words:
    """A batch of texts tokenized on ASCII whitespace. Null text has no words.

    Attributes:
        data: the concatenated UTF-8 bytes; text `i` spans `byte_bounds[i]` to `byte_bounds[i + 1]`.
        starts, ends: the byte offsets of each word.
        bounds: word offsets; text `i` spans words `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = to_bytes_and_offsets(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def windows(
        self, size: int, n_hashes: int = 1, keep_short: bool = False
    ) -> Windows:
        """Return all sliding windows of `size` words within each text, with one or two hashes per window.

        Args:
            keep_short: treat a non-empty text with fewer than `size` words as a single window.
        """
        n_words = np.diff(self.bounds)
        text_ids = np.arange(len(n_words))
        window_counts = np.maximum(
            n_words - size + 1, np.minimum(n_words, int(keep_short))
        )
        bounds = counts_to_offsets(window_counts)
        window_text_ids = np.repeat(text_ids, window_counts)
        first_word = np.arange(bounds[-1]) + (self.bounds - bounds)[window_text_ids]

        # Zero-pad after each text so that a short window cannot extend into the next text.
        padded_positions = np.arange(len(self.starts)) + size * np.repeat(
            text_ids, n_words
        )
        n_positions = len(self.starts) + size * len(text_ids)
        word_ids, vocab_hashes = self._hashed_vocabulary()
        hashes = []
        for hash_idx in range(n_hashes):
            padded = np.zeros(n_positions + size, np.uint64)
            sums = np.zeros(n_positions, np.uint64)
            padded[padded_positions] = vocab_hashes[:, hash_idx][word_ids]
            for offset, multiplier in enumerate(hash_multipliers(size, hash_idx)):
                sums += padded[offset : offset + n_positions] * multiplier
            hashes.append(splitmix64(sums[first_word + size * window_text_ids]))
        return Windows(bounds, window_text_ids, first_word, tuple(hashes))

    def _hashed_vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index and two 64-bit hashes per vocabulary entry."""
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self._in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return encoded.indices.to_numpy(), np.frombuffer(digests, "<u8").reshape(-1, 2)

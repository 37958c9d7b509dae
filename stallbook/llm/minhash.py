"""Shingle sets and their one-permutation MinHash signatures. Runs on executors.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and Zhang 2012). Empty
bins are filled by optimal densification (Shrivastava 2017): each probes the other bins in its own random order and
copies the first non-empty one. The probability that two sets collide in a given bin equals their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.hashing import (
    Words,
    hash_multipliers,
    run_starts,
    hash_to_bucket,
    splitmix64,
)

N_BANDS = 40
MAX_BINS_PER_BAND = 16
# Maximum false negative rate: the probability that two sets exactly at the similarity threshold share no bucket.
MISS_RATE = 1e-5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, ignoring ASCII case.

    A text with fewer than `shingle_size` words produces one shingle, and a text with no words produces none.
    """
    windows = Words(pc.ascii_lower(texts)).windows(shingle_size, keep_short=True)
    sorted_hashes = (
        np.sort(windows.hashes[0][start:end]) for start, end in pairwise(windows.bounds)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


class BandedMinHash:
    """MinHash LSH with `N_BANDS` buckets per set, using the longest bands that satisfy `MISS_RATE` at the threshold."""

    def __init__(self, threshold: float) -> None:
        band_sizes = [
            n
            for n in range(1, MAX_BINS_PER_BAND + 1)
            if (1 - threshold**n) ** N_BANDS <= MISS_RATE
        ]
        if not band_sizes or threshold > 1:
            raise ValueError(
                f"the threshold must lie between 0.26 and 1, not at {threshold}"
            )
        self.bins_per_band = max(band_sizes)
        self.n_bins = N_BANDS * self.bins_per_band

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of `n_bins` hashes for each sorted set, or a row of zeros for an empty set."""
        probes = self._probe_orders()
        signatures = np.zeros((len(sets), self.n_bins), np.uint64)
        for signature, hashes in zip(signatures, sets, strict=True):
            if len(hashes):
                bins = hash_to_bucket(hashes, self.n_bins)
                min_indices = run_starts(bins)
                filled_bins = bins[min_indices]
                signature[filled_bins] = hashes[min_indices]
                signature[:] = signature[probes[filled_bins].min(axis=0) % self.n_bins]
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of `N_BANDS` signed bucket IDs for each set. Buckets are not shared across bands."""
        weighted = self.signatures(sets) * hash_multipliers(self.n_bins)
        return splitmix64(
            weighted.reshape(len(sets), N_BANDS, self.bins_per_band).sum(axis=2)
        ).view(np.int64)

    def _probe_orders(self) -> np.ndarray:
        """Return the densification probe matrix, where entry [source, target] is `n_bins * attempt + source`.

        `attempt` is the source bin's rank in the target bin's probe order, so the minimum over a set of source bins
        identifies the one probed first. Each bin probes itself before any other.
        """
        n = self.n_bins
        random_keys = splitmix64(np.arange(n * n)).reshape(n, n)
        np.fill_diagonal(random_keys, 0)
        return (
            random_keys.argsort(axis=0).argsort(axis=0) * n + np.arange(n)[:, None]
        ).astype(np.int32)

"""A sharded count-min sketch (Cormode and Muthukrishnan 2005) that scales beyond one machine. Runs on executors.

To distinguish unique items from duplicates, a sketch needs more counters than items, so it grows with the data and
cannot be collected or broadcast. It is sharded by hash range instead. Each partition updates very few counters, so
its local sketch is stored sparsely as counter keys and their increments.
"""

from collections.abc import Iterator

import numpy as np

from stallbook.llm.hashing import hash_to_bucket, splitmix64

DEPTH = 3
# At depth 3, this overestimates the count for about 0.2% of the items that occur only once.
COUNTERS_PER_KEY = 8
MAX_COUNT = 255


class SparseSketch:
    """One partition's counter increments for each shard.

    Attributes:
        shards, keys, counts: each entry's shard (sorted ascending), 32-bit key and count, capped at `MAX_COUNT`.
        entry_of_item: the entry index of each input item.
    """

    def __init__(self, item_hashes: np.ndarray, n_shards: int) -> None:
        composite_keys = hash_to_bucket(
            item_hashes, n_shards
        ) << 32 | item_hashes.astype(np.uint32)
        composite_keys, self.entry_of_item, counts = np.unique(
            composite_keys, return_inverse=True, return_counts=True
        )
        self.shards = composite_keys >> 32
        self.keys = composite_keys.astype(np.uint32)
        self.counts = np.minimum(counts, MAX_COUNT).astype(np.uint8)


class CountMinShard:
    """Dense counters for one shard. Never underestimates the total count added for a key."""

    def __init__(self, width: int) -> None:
        self._counters = np.zeros((DEPTH, max(width, 1)), np.uint32)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add sparse sketch entries to the counters."""
        for row, buckets in self._cells(keys):
            np.add.at(row, buckets, counts.astype(np.uint32))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the minimum of its counters."""
        return np.minimum.reduce([row[buckets] for row, buckets in self._cells(keys)])

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_idx, row in enumerate(self._counters):
            yield row, hash_to_bucket(
                splitmix64(keys + np.uint64(row_idx << 32)), len(row)
            )

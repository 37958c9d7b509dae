"""Allocation of a mix's blocks to shards, computed independently by each shard. Runs on the executors.

The root of a binary tree holds every source's block quota. Each node assigns a multivariate hypergeometric sample of
its quotas to its left child and the remainder to its right child. This matches the distribution of a global shuffle
(Sanders et al. 2018), but a shard only evaluates the nodes on its own path, each seeded by its position in the tree.
"""

from dataclasses import dataclass

import numpy as np

from stallbook.llm.hashing import counts_to_offsets, splitmix64

FEISTEL_STEPS = 6


def multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This uses Bernoulli sampling to get a uniform subset of roughly
    the right size, then adds or removes randomly chosen items to reach the exact size.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    shortfall = sample_size - int(sampled_counts.sum())
    pool = counts - sampled_counts if shortfall > 0 else sampled_counts
    indices = rng.choice(int(pool.sum()), abs(shortfall), replace=False)
    categories = np.searchsorted(np.cumsum(pool), indices, side="right")
    return sampled_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(counts)
    )


def allocate_shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of draws per source allocated to earlier shards and to this shard.

    Shard sizes differ by at most one block, and the allocations sum exactly to each quota.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_quotas = multivariate_hypergeometric(
            quotas, n_left, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of [0, size), without materialising the permutation.

    A Feistel network permutes the range up to the next power of four and is reapplied to out-of-range values (cycle
    walking: Black and Rogaway 2002).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(FEISTEL_STEPS):
            left, right = right, left ^ (
                splitmix64(right ^ splitmix64(keys[pending] + np.uint64(step))) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class BlockAllocator:
    """Assigns the blocks of a mix to shards.

    Each source is sampled in epochs, so every block is used once before any repeats. A trailing partial block always
    comes last in its epoch, and the source's final draw is truncated to meet the word quota exactly.

    Attributes:
        source_words, quota_words: The number of words in each source, and the number the mix samples from it.
    """

    source_words: np.ndarray
    quota_words: np.ndarray
    block_words: int
    n_shards: int
    seed: int

    def draws(self, shard: int) -> dict[str, np.ndarray]:
        """Return the `source` index, `epoch`, `block` and `length` of each block in a shard, in shuffled order."""
        source_words = np.maximum(self.source_words, 1)
        blocks_per_epoch = -(-source_words // self.block_words)
        full_epochs, remaining_words = np.divmod(self.quota_words, source_words)
        quotas = full_epochs * blocks_per_epoch - (-remaining_words // self.block_words)
        offsets, counts = allocate_shard_draws(quotas, self.n_shards, shard, self.seed)

        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            np.arange(len(source)) + (offsets - counts_to_offsets(counts)[:-1])[source]
        )
        epoch, position = np.divmod(draw_index, blocks_per_epoch[source])
        epoch_words = np.minimum(
            source_words[source],
            self.quota_words[source] - epoch * source_words[source],
        )
        length = np.minimum(epoch_words - position * self.block_words, self.block_words)

        n_full_blocks = source_words[source] // self.block_words
        keys = splitmix64(
            splitmix64(splitmix64(source) ^ np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block = position.copy()
        is_full = position < n_full_blocks
        block[is_full] = permute_indices(
            position[is_full], n_full_blocks[is_full], keys[is_full]
        )

        order = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(source)
        )
        return {
            "source": source[order],
            "epoch": epoch[order],
            "block": block[order],
            "length": length[order],
        }

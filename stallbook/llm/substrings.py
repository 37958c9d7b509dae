"""Substring deduplication: keep a passage in the first document that contains it and remove it from all later ones.

Documents are partitioned into blocks and windows into shards. Both are bounded in size and exchange packed arrays:

1. Each block builds a count-min sketch of its windows. Each shard merges its slice of the sketches and tells the
   blocks which of their entries are estimated to be duplicates. This shuffles about four bytes per window.
2. Each block groups those candidates by a 128-bit fingerprint and sends one entry per group, so even a passage in
   every document costs one entry per block. Each shard finds the owner of every group: its minimum `doc_id`.
3. Each block removes the windows that also occur in a document with a smaller `doc_id`.

The sketch can only overestimate, so it has no false negatives, and step 2 filters out its false positives. All steps
read the same shuffle of the texts and are deterministic, so Spark can safely retry any of them.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stallbook.llm.count_min import COUNTERS_PER_KEY, CountMinShard, SparseSketch
from stallbook.llm.expressions import pack_other_columns
from stallbook.llm.hashing import Windows, Words, run_starts, hash_to_bucket
from stallbook.llm.messages import MESSAGE_DDL, pack_messages, unpack_messages
from stallbook.session import get_shuffle_partitions

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
# Estimated per-row overhead on top of the text, so that blocks of empty texts are bounded too.
_ROW_BYTES = 100

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_COLUMNS = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_key: float = COUNTERS_PER_KEY,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the input, before any removal.

    All rows and columns are preserved. `text` is the remaining text in its original layout; `n_words`, `n_removed` and
    `removed_spans` (zero-based word indexes, end-exclusive) describe the input and overwrite columns of those names.
    A null text stays null and has no words, and a text shorter than a window is unchanged. Rows that share a `doc_id`
    are not deduplicated against each other. Rows with a null `doc_id` are excluded from matching.

    Args:
        block_bytes, counters_per_key: the amount of text a task holds at once, and the width of the sketch. They tune
            memory use and shuffle size and do not affect the result.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = n_partitions * math.ceil(max(n_bytes, 1) / block_bytes / n_partitions)
    stages = _SpanDedupStages(window_words, n_blocks, counters_per_key)

    def group_by(column: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, F.col(column)).groupBy(column)

    # Salting with the partition ID spreads identical rows. It is stable across stages only if the shuffle is reused.
    salt = (
        [F.spark_partition_id()]
        if docs.sparkSession.conf.get("spark.sql.exchange.reuse") == "true"
        else []
    )
    packed = docs.select(
        F.pmod(F.xxhash64("doc_id", "text", *salt), F.lit(n_blocks))
        .cast("int")
        .alias("block"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").alias("text"),
        pack_other_columns(docs, list(_RESULT_COLUMNS)).alias("others"),
    )
    blocks = group_by("block", packed)
    sketches = blocks.applyInArrow(lambda rows: stages.sketch(rows), MESSAGE_DDL)
    estimates = group_by("shard", sketches).applyInArrow(
        lambda messages: stages.estimate(messages), MESSAGE_DDL
    )
    candidates = blocks.cogroup(group_by("block", estimates)).applyInArrow(
        lambda rows, responses: stages.group_suspects(rows, responses), MESSAGE_DDL
    )
    owners = group_by("shard", candidates).applyInArrow(_find_owners, MESSAGE_DDL)
    schema = packed.select(
        "others",
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in _RESULT_COLUMNS.items()
        )
    ).schema
    deduped = blocks.cogroup(group_by("block", owners)).applyInArrow(
        lambda rows, responses: stages.cut(rows, responses), schema
    )
    return deduped.select("others.*", *_RESULT_COLUMNS)


@dataclass(frozen=True)
class _SpanDedupStages:
    """The per-block and per-shard stages. Every stage indexes a block's windows in the same way."""

    window_words: int
    n_shards: int
    counters_per_key: float

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sparse sketch and send its keys and counts to their shards."""
        sketch = SparseSketch(
            Words(rows["text"]).windows(self.window_words).hashes[0], self.n_shards
        )
        return pack_messages(
            rows["block"][0].as_py(), sketch.shards, sketch.keys, sketch.counts
        )

    def estimate(self, sketches: pa.Table) -> pa.Table:
        """Merge a shard's sketches and tell each block, per key, whether the estimated count exceeds one."""
        blocks, keys, counts = unpack_messages(sketches, np.uint32, np.uint8)
        merged = CountMinShard(int(len(keys) * self.counters_per_key))
        merged.merge(keys, counts)
        return _pack_responses(sketches, blocks, merged.estimate(keys) > 1)

    def group_suspects(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Group a block's candidate duplicates and send one entry per distinct window to its shard.

        An entry holds the fingerprint, its minimum `doc_id` in the block, whether it also occurs there with a larger
        `doc_id`, and the window index of one occurrence.
        """
        rows, _, windows = self._read(rows)
        _, is_repeated = unpack_messages(estimates.sort_by("shard"), np.bool_)
        is_candidate = is_repeated[
            SparseSketch(windows.hashes[0], self.n_shards).entry_of_item
        ]
        doc_ids, has_id = _doc_ids(rows)

        indexes = np.flatnonzero(is_candidate & has_id[windows.text])
        high = windows.hashes[0][indexes]
        low = windows.hashes[1][indexes]
        ids = doc_ids[windows.text[indexes]]
        order, starts, sizes = _group(high, low, ids)
        first = order[starts]
        last = order[starts + sizes - 1]
        entries = (
            high[first],
            low[first],
            ids[first],
            ids[first] < ids[last],
            indexes[first].astype(np.uint32),
        )
        return pack_messages(
            rows["block"][0].as_py(),
            hash_to_bucket(high[first], self.n_shards),
            *entries
        )

    def cut(self, rows: pa.Table, owners: pa.Table) -> pa.Table:
        """Remove from a block's texts the windows whose owner has a smaller `doc_id`."""
        rows, words, windows = self._read(rows)
        _, indexes, owner_ids = unpack_messages(owners, np.uint32, np.int64)
        first_words = windows.first_word[
            _find_duplicate_occurrences(windows, *_doc_ids(rows), indexes, owner_ids)
        ]
        texts = rows["text"].cast(pa.binary()).to_pylist()
        spans = [[] for _ in range(len(rows))]
        for text_index, start, end in _merge_spans(
            words, first_words, self.window_words
        ):
            spans[text_index].append((start, end))
        for text_index, removed in enumerate(spans):
            if removed:
                texts[text_index] = _remove_spans(words, text_index, removed)
        return pa.table(
            {
                "others": rows["others"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": pa.array(
                    [sum(end - start for start, end in removed) for removed in spans],
                    pa.int64(),
                ),
                "removed_spans": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _read(self, rows: pa.Table) -> tuple[pa.Table, Words, Windows]:
        # Sort first, because row order after a shuffle is nondeterministic.
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = Words(rows["text"])
        return rows, words, words.windows(self.window_words, n_hashes=2)


def _find_owners(suspects: pa.Table) -> pa.Table:
    """Find each window's minimum `doc_id` in a shard and send it to the blocks that have a duplicate to remove."""
    blocks, high, low, ids, has_later, indexes = unpack_messages(
        suspects, np.uint64, np.uint64, np.int64, np.bool_, np.uint32
    )
    order, starts, sizes = _group(high, low, ids)
    owner_ids = np.empty_like(ids)
    owner_ids[order] = np.repeat(ids[order[starts]], sizes)
    has_duplicate = has_later | (owner_ids < ids)
    return _pack_responses(
        suspects,
        blocks[has_duplicate],
        indexes[has_duplicate],
        owner_ids[has_duplicate],
    )


def _group(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by fingerprint and ID, and the start offset and size of each fingerprint's group."""
    order = np.lexsort((ids, low, high))
    starts = run_starts(high[order], low[order])
    return order, starts, np.diff(starts, append=len(order))


def _doc_ids(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["doc_id"].fill_null(0).to_numpy(), rows["doc_id"].is_valid().to_numpy()


def _find_duplicate_occurrences(
    windows: Windows,
    doc_ids: np.ndarray,
    has_id: np.ndarray,
    indexes: np.ndarray,
    owner_ids: np.ndarray,
) -> np.ndarray:
    """Return the sorted indexes of all occurrences of the given windows in documents later than their owner."""
    high, low = windows.hashes
    matches = np.flatnonzero(np.isin(high, high[indexes]) & has_id[windows.text])
    # Add each owner as an extra occurrence of its window, so that it supplies the group's minimum ID.
    combined = np.concatenate([matches, indexes])
    ids = np.concatenate([doc_ids[windows.text[matches]], owner_ids])
    order, starts, sizes = _group(high[combined], low[combined], ids)
    return np.sort(combined[order][ids[order] > np.repeat(ids[order[starts]], sizes)])


def _merge_spans(
    words: Words, first_words: np.ndarray, size: int
) -> Iterable[tuple[int, int, int]]:
    """Merge overlapping or adjacent windows into (text index, start word, exclusive end word) spans."""
    text_indexes = np.searchsorted(words.bounds, first_words, side="right") - 1
    starts = run_starts(text_indexes, np.cumsum(np.diff(first_words, prepend=0) > size))
    lasts = starts + np.diff(starts, append=len(text_indexes)) - 1
    offsets = first_words - words.bounds[text_indexes]
    return zip(
        text_indexes[starts].tolist(),
        offsets[starts].tolist(),
        (offsets[lasts] + size).tolist(),
        strict=True,
    )


def _remove_spans(words: Words, text_index: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove spans from a text. An interior span becomes a newline if it contains or borders one, else a space."""
    first_word, end_word = words.bounds[text_index : text_index + 2]
    position, text_end = words.byte_bounds[text_index : text_index + 2]
    pieces = []
    for start, end in spans:
        has_before = start > 0
        has_after = first_word + end < end_word
        start_byte = words.ends[first_word + start - 1] if has_before else position
        end_byte = words.starts[first_word + end] if has_after else text_end
        pieces.append(words.data[position:start_byte].tobytes())
        if has_before and has_after:
            pieces.append(
                b"\n" if b"\n" in words.data[start_byte:end_byte].tobytes() else b" "
            )
        position = end_byte
    return b"".join([*pieces, words.data[position:text_end].tobytes()])


def _pack_responses(
    requests: pa.Table, blocks: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    return pack_messages(blocks, requests["shard"][0].as_py(), *fields)

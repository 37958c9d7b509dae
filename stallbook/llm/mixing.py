"""Mix sources by target weight into balanced, shuffled shards.

Each source's documents are concatenated in random order and split into blocks of words. `splitting_tree` assigns the
blocks to shards, and a join maps them back to document spans. Planning shuffles only ids and sizes.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    WHITE_SPACE,
    WORD,
    count_words,
    document_key,
    let,
    extract_words,
)
from stallbook.llm.hashing import counts_to_offsets
from stallbook.llm.splitting_tree import BlockAllocator
from stallbook.operators.ordering import (
    TIEBREAKER,
    with_tiebreaker,
    with_running_totals,
)
from stallbook.session import (
    rebalance_for_write,
    materialize_as_parquet,
    get_shuffle_partitions,
)

BLOCK_WORDS = 1024
SHARD_WORDS = 16_000_000
# Bounds task memory, since every task holds a few values per source.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources into shards.

    Attributes:
        sources: one row per `source`, with its `weight`, and its `source_size` and `target` in words.
        layout: each input row's `key`, `source` and `size`, and its starting word `offset` within the source.
        pieces: the selected document spans: the document's `key`, `source` and `offset`, `first_word` (0-based),
            `n_words`, `epoch` (0-based), `shard`, and `position`, the sort key within the shard.
    """

    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` for each input row."""
        row_key = F.struct("key", "source", "offset").alias("row")
        words_taken = self.pieces.groupBy(row_key).agg(F.sum("n_words").alias("taken"))
        doc_usage = self.layout.select(row_key, "size").join(words_taken, "row", "left")
        enriched = doc_usage.join(
            F.broadcast(self.sources), F.col("row.source").eqNullSafe(F.col("source"))
        )
        return enriched.select(
            "row.key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def shards(self, docs: DataFrame) -> DataFrame:
        """Return the spans with their `doc_id` and `text`, as one sorted partition per shard.

        `docs` must be the documents used to plan the mix. Whitespace within a span is preserved.
        """
        fields = ["shard", "position", "epoch", "first_word", "n_words"]
        doc_spans = self.pieces.groupBy("key", "source", "offset").agg(
            F.collect_list(F.struct(*fields)).alias("pieces")
        )
        texts = docs.select(
            document_key().alias("key"), F.col("text").alias("text")
        ).dropDuplicates(["key"])

        def add_span_text(words: Column, span: Column) -> Column:
            word_indices = F.sequence(
                span["first_word"], span["first_word"] + span["n_words"] - 1
            )
            text = F.concat_ws("", F.transform(word_indices, lambda i: words[i]))
            return span.withField("text", F.rtrim(text, F.lit(WHITE_SPACE)))

        words_with_whitespace = extract_words(F.col("text"), f"{WORD}[{WHITE_SPACE}]*")
        spans = let(
            words_with_whitespace,
            lambda words: F.transform(
                "pieces", lambda span: add_span_text(words, span)
            ),
        )
        span_rows = texts.join(doc_spans.hint("shuffle_hash"), "key").select(
            "key.doc_id", "source", F.inline(spans)
        )
        return span_rows.repartitionById(
            self.n_shards, F.col("shard")
        ).sortWithinPartitions("position")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    n_shards: int | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix that gives each `source` its weighted share of the words, rounded to the nearest word.

    No word is sampled more than `ceil(max_epochs)` times. Sampling is deterministic given the rows and the seed.
    Only `doc_id`, `text` and `source` are read. A null source is treated as its own source, null text has zero words,
    and rows with null or duplicate ids are separate documents. The mix is empty if there are no documents or all of
    them have zero weight.

    Args:
        weights: a mapping from source to weight, or a function that builds one from the sources (sorted by code
            point, nulls last). Missing sources default to a weight of 0.
        total_share: the size of the mix relative to the total input size.
        max_epochs: caps each target at this multiple of its source's size. The excess is redistributed by weight.
        n_shards: defaults to enough shards for `SHARD_WORDS` words each, and at least one per shuffle partition.

    Raises:
        ValueError: a weight is negative, or there are more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    source = F.col("source").cast("string").alias("source")
    size = count_words(F.col("text")).alias("size")
    doc_sizes = materialize_as_parquet(
        rebalance_for_write(docs.select(document_key().alias("key"), source, size))
    )
    totals = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    names = sorted(totals, key=lambda name: (name is None, name))
    weights_by_source = weights(names) if callable(weights) else weights
    sizes = [totals[name] for name in names]
    source_weights = [weights_by_source.get(name, 0) for name in names]
    targets = allocate_source_targets(sizes, source_weights, total_share, max_epochs)
    quotas = np.array([round(target) for target in targets], np.int64)
    n_shards = n_shards or max(
        math.ceil(quotas.sum() / SHARD_WORDS), get_shuffle_partitions(spark)
    )
    allocator = BlockAllocator(
        np.array(sizes, np.int64), quotas, block_words, n_shards, seed
    )

    sources = pa.table(
        {
            "source": pa.array(names, pa.string()),
            "weight": np.array(source_weights, float),
            "source_size": allocator.source_words,
            "target": np.array(targets, float),
        }
    )
    layout = _with_offsets(doc_sizes, seed)
    return Mix(
        spark.createDataFrame(sources),
        layout,
        _build_document_spans(layout, allocator, names),
        n_shards,
    )


def allocate_source_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Compute each source's exact target in one pass, visiting sources in the order they reach the epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    remaining_words = Fraction(str(total_share)) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda j: sizes[j] / exact_weights[j],
    ):
        targets[i] = min(
            remaining_words * exact_weights[i] / remaining_weight,
            Fraction(str(max_epochs)) * sizes[i],
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each row's `offset`. Running totals are computed in slices to avoid sending a whole source to one task."""
    shuffled = with_tiebreaker(doc_sizes, doc_sizes.columns).withColumn(
        "luck", F.xxhash64("key", F.lit(seed))
    )
    cumulative = with_running_totals(
        shuffled, {"end": F.col("size")}, ["luck", "key", TIEBREAKER], ["source"]
    )
    return materialize_as_parquet(
        cumulative.select(
            *doc_sizes.columns, (F.col("end") - F.col("size")).alias("offset")
        )
    )


def _build_document_spans(
    layout: DataFrame, allocator: BlockAllocator, source_names: Sequence[Source]
) -> DataFrame:
    def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = pa.array(source_names, pa.string())
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            draws = allocator.draws(shard)
            shards = np.full(len(draws["block"]), shard, np.int32)
            starts = counts_to_offsets(draws["length"])[:-1]
            yield pa.record_batch(
                draws
                | {
                    "source": sources.take(draws["source"]),
                    "shard": shards,
                    "start": starts,
                }
            )

    spark = layout.sparkSession
    block_words = allocator.block_words
    draws = spark.range(
        0, allocator.n_shards, 1, min(allocator.n_shards, get_shuffle_partitions(spark))
    ).mapInArrow(
        generate_draws,
        "source string, epoch bigint, block bigint, length bigint, shard int, start bigint",
    )
    blocks = F.sequence(
        F.expr(f"offset DIV {block_words}"),
        F.expr(f"(offset + size - 1) DIV {block_words}"),
    )
    doc_blocks = layout.filter(F.col("size") > 0).withColumn("block", F.explode(blocks))
    join_key = F.struct("source", "block")
    # Force a sort-merge join: the optimizer estimates only one row per shard for the draws and would broadcast them.
    keyed_draws = (
        draws.withColumn("place", join_key).drop("source", "block").hint("merge")
    )
    joined = doc_blocks.withColumn("place", join_key).join(keyed_draws, "place")

    block_start = F.col("block") * block_words
    offset = F.col("offset")
    start = F.greatest(offset, block_start)
    end = F.least(offset + F.col("size"), block_start + F.col("length"))
    return joined.filter(start < end).select(
        "key",
        "source",
        "offset",
        (start - offset).alias("first_word"),
        (end - start).alias("n_words"),
        "epoch",
        "shard",
        (F.col("start") + start - block_start).alias("position"),
    )

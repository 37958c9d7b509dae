"""Near-duplicate detection using MinHash LSH buckets and star-graph candidate pairs.

1. Documents with identical shingle sets are linked to the first one, which represents them in later steps.
2. Each bucket member is compared with the bucket's centre (its earliest document) using the full shingle sets, so a
   bucket of n documents costs n - 1 comparisons.
3. A star graph misses pairs that are similar to each other but not to the centre. Documents in buckets that still
   span multiple components are therefore re-bucketed by their rarest shingles, which misses no similar pair (prefix
   and positional filtering: Xiao, Wang, Lin and Yu 2008). Further centres are tried until no bucket can merge two
   components.

Step 3 makes the result equivalent to an all-pairs comparison within each bucket. It also avoids comparing thousands
of documents that only share a long passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.expressions import pack_other_columns
from stallbook.llm.hashing import counts_to_offsets, iter_chunks
from stallbook.llm.minhash import N_BANDS, BandedMinHash, shingle_sets
from stallbook.operators.components import component_roots
from stallbook.operators.ordering import top_rows_per_group
from stallbook.operators.skew import skew_join
from stallbook.session import rebalance_for_write, materialize_as_parquet

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# Number of centres per unresolved bucket in the first pass, and the growth factor for each subsequent pass.
CENTRES_PER_PASS = 32
CENTRE_GROWTH = 8


def near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a shingle counts as
    one shingle. There are no false positives, and a pair exactly at the threshold is missed with a probability of at
    most `minhash.MISS_RATE`.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the component)
    and `kept` (whether `doc_id` equals `component_id`). Only `doc_id` and `text` are read. Null or blank texts match
    nothing. Rows that share a `doc_id` are treated as one document, which can match on any of its texts. A row with a
    null `doc_id` matches nothing, has a null `component_id` and is kept.
    """
    similarity = _SimilarityConfig(Fraction(str(threshold)), shingle_words)
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    # Join key for text lookups. Joining on doc_id alone would multiply comparisons when an ID has many texts.
    docs = docs.withColumn("member", F.xxhash64("doc_id", "text"))
    signatures = _materialise_compacted(_compute_signatures(docs, similarity))
    duplicate_edges, members = _deduplicate_and_bucket(
        signatures.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    )

    # Use a shuffle hash join: candidates grow with the corpus, ruling out a broadcast, and sorting texts is wasteful.
    candidates = members.select("member").distinct().hint("shuffle_hash")
    texts = _materialise_compacted(
        docs.join(candidates, "member", "left_semi").distinct()
    )
    star_edges = members.filter(F.col("member") != F.col("centre"))
    roots = component_roots(
        duplicate_edges.union(_confirm(star_edges, texts, similarity))
    )
    roots = _merge_until_converged(
        members, materialize_as_parquet(roots), texts, similarity
    )

    components = _with_root(
        signatures.select("doc_id", "n_shingles"), roots
    ).withColumnRenamed("root", "component_id")
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with `doc_id`, `text` and all other columns.

    Rows with the same ID and text are deduplicated, keeping the one whose other columns sort first as a string.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, threshold, shingle_words)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    retained_docs = docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
    other_cols = pack_other_columns(retained_docs, ["doc_id", "text"])
    deduplicated = retained_docs.groupBy("doc_id", "text").agg(
        F.min_by(other_cols, other_cols.cast("string")).alias("others")
    )
    return deduplicated.select("doc_id", "text", "others.*")


@dataclass(frozen=True)
class _SimilarityConfig:
    """Jaccard threshold and shingle size used to compare documents."""

    threshold: Fraction
    shingle_words: int

    def is_enough(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets with this overlap and total size meet the threshold, using exact arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )


def _compute_signatures(docs: DataFrame, similarity: _SimilarityConfig) -> DataFrame:
    """Replace each text with `n_shingles`, a 128-bit hash of its shingle set (`set_key`) and its LSH `buckets`."""
    minhash = BandedMinHash(float(similarity.threshold))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            offsets = counts_to_offsets(np.full(len(sets), N_BANDS))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "member": chunk["member"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, minhash.buckets(sets).ravel()
                    ),
                }
            )

    schema = "doc_id bigint, member bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
    return docs.mapInArrow(hash_batches, schema)


def _confirm(
    edges: DataFrame, texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return the document ID pairs of edges (`member`, `centre`) whose exact Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(iter_chunks(batches), "centre_text"):
            encoded_texts = pa.concat_arrays(
                [chunk["text"], chunk["centre_text"]]
            ).dictionary_encode()
            sets = shingle_sets(encoded_texts.dictionary, similarity.shingle_words)
            pairs = [
                (sets[left], sets[right])
                for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T
            ]
            overlaps = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            size_sums = np.array([len(left) + len(right) for left, right in pairs])
            yield chunk.select(["doc_id", "centre_id"]).filter(
                similarity.is_enough(overlaps, size_sums)
            )

    edges = materialize_as_parquet(edges.select("member", "centre").distinct())
    centres = texts.selectExpr(
        "member AS centre", "doc_id AS centre_id", "text AS centre_text"
    )
    pairs = skew_join(edges.join(texts, "member"), centres, ["centre"], keys_like=edges)
    return _materialise_compacted(
        pairs.mapInArrow(verify_pairs, "doc_id bigint, centre_id bigint")
    )


def _prefix_filter_buckets(
    texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Emit a `bucket` for each shingle that could be the rarest one a document shares with a similar document.

    `reach` counts that shingle plus the document's more frequent ones, giving an upper bound on the pair's overlap.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            sizes = np.array([len(hashes) for hashes in sets])
            rows = chunk.select(["doc_id", "member"]).append_column(
                "size", pa.array(sizes)
            )
            repeated = rows.take(np.repeat(np.arange(len(sets)), sizes))
            yield repeated.append_column(
                "bucket", pa.array(np.concatenate(sets).view(np.int64))
            )

    shingles = texts.mapInArrow(
        explode_shingles, "doc_id bigint, member bigint, size bigint, bucket bigint"
    )
    shared_shingles = _materialise_compacted(
        shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    by_frequency = Window.partitionBy("member").orderBy(F.desc("count"), "bucket")
    ranked = skew_join(shingles, shared_shingles, ["bucket"]).withColumn(
        "reach", F.row_number().over(by_frequency)
    )
    max_overlap = F.col("reach").cast("bigint")
    prefix_shingles = ranked.filter(
        similarity.is_enough(max_overlap, F.col("size") + max_overlap)
    )
    return prefix_shingles.select(
        "bucket", "doc_id", "member", "size", max_overlap.alias("reach")
    )


def _deduplicate_and_bucket(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicate sets to their first document, and the members of shared buckets with their `centre`."""
    first_doc = F.min_by(
        F.struct("doc_id", "member", "buckets"), F.struct("doc_id", "member")
    ).alias("first")
    deduplicated = signatures.groupBy("set_key").agg(
        first_doc, F.max("doc_id").alias("last_id")
    )
    unique_sets = materialize_as_parquet(
        deduplicated.select("set_key", "first.*", "last_id")
    )
    duplicated_sets = unique_sets.filter(F.col("doc_id") < F.col("last_id")).select(
        "set_key", F.col("doc_id").alias("first_id")
    )
    duplicate_edges = skew_join(
        signatures.select("doc_id", "set_key"), duplicated_sets, ["set_key"]
    ).select("doc_id", "first_id")

    entries = unique_sets.select(
        F.explode("buckets").alias("bucket"), "doc_id", "member"
    )
    # Edited copies are closer to the original than to each other, and the earliest document is the likeliest original.
    centre = F.min_by("member", "doc_id").alias("centre")
    buckets = entries.groupBy("bucket").agg(centre, F.count("*").alias("n_members"))
    shared_buckets = _materialise_compacted(
        buckets.filter(F.col("n_members") > 1).drop("n_members")
    )
    return duplicate_edges, _materialise_compacted(
        skew_join(entries, shared_buckets, ["bucket"])
    )


def _merge_until_converged(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: _SimilarityConfig,
) -> DataFrame:
    """Merge components until no bucket can link two of them, and return the final roots."""
    labelled = materialize_as_parquet(_with_root(members, roots))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    candidates = skew_join(labelled, mixed_buckets, ["bucket"]).select("member")
    members = _prefix_filter_buckets(
        materialize_as_parquet(texts.join(candidates, "member", "left_semi")),
        similarity,
    )

    n_centres = CENTRES_PER_PASS
    while not (unresolved := _unresolved_members(members, roots, similarity)).isEmpty():
        # The smallest set is the likeliest match. Every cross-component pair has a member outside the largest component.
        eligible = unresolved.filter(F.col("is_smallest") | ~F.col("in_largest_group"))
        order = [F.desc("is_smallest"), "size", "member"]
        centres = materialize_as_parquet(
            top_rows_per_group(eligible, order, ["bucket"], n_centres)
        )
        verified_edges = _confirm(
            _candidate_star_edges(unresolved, centres, similarity), texts, similarity
        )
        if not verified_edges.isEmpty():
            roots = materialize_as_parquet(component_roots(roots.union(verified_edges)))
        members = unresolved.join(centres, ["bucket", "member"], "left_anti").select(
            *members.columns
        )
        n_centres *= CENTRE_GROWTH
    return roots


def _unresolved_members(
    members: DataFrame, roots: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return members of multi-component buckets, excluding those that cannot match even the bucket's smallest set."""
    labelled = _materialise_compacted(_with_root(members, roots))
    component_stats = labelled.groupBy("bucket", "root").agg(
        F.count("*").alias("n_members"),
        F.min(F.struct("size", "member")).alias("smallest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("n_groups"),
        F.min("smallest").alias("smallest"),
        F.max_by("root", F.struct("n_members", "root")).alias("largest_group"),
    )
    with_stats = skew_join(
        labelled,
        materialize_as_parquet(bucket_stats.filter(F.col("n_groups") > 1)),
        ["bucket"],
    )
    return materialize_as_parquet(
        with_stats.filter(
            similarity.is_enough(F.col("reach"), F.col("size") + F.col("smallest.size"))
        ).select(
            *labelled.columns,
            (F.col("member") == F.col("smallest.member")).alias("is_smallest"),
            (F.col("root") == F.col("largest_group")).alias("in_largest_group"),
        )
    )


def _candidate_star_edges(
    members: DataFrame, centres: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Pair each centre with the members of its bucket that are in other components and pass the positional filter."""
    hubs = centres.select(
        "bucket", F.struct("member", "root", "size", "reach").alias("hub")
    )
    can_match = similarity.is_enough(
        F.least("reach", "hub.reach"), F.col("size") + F.col("hub.size")
    )
    edges = skew_join(members, hubs, ["bucket"]).filter(
        (F.col("root") != F.col("hub.root")) & can_match
    )
    return edges.select("member", F.col("hub.member").alias("centre"))


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _materialise_compacted(rows: DataFrame) -> DataFrame:
    return materialize_as_parquet(rebalance_for_write(rows))

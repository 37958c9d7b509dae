"""Exact set similarity self-join that avoids generating candidate pairs from hot elements.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006; Bayardo, Ma and Srikant 2007). Elements are ordered by
ascending frequency. If a set must share k elements with any match, the rarest shared element cannot be among
its k - 1 most frequent ones. These form the set's suffix, which is excluded from candidate generation and checked
during verification, only for the few pairs that can still qualify. The smaller set of a pair needs a higher
overlap, since the other set is at least as large, and so has a longer suffix (Xiao, Wang, Lin and Yu 2008). An
element that occurs in nearly every set, such as a huge basket or a catch-all customer, then produces no pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.merge import union_by_name
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.skew import skew_join, skew_join_all
from stallbook.session import materialize_as_parquet, get_shuffle_partitions

# Only elements that occur in more sets than this are worth moving to the suffix.
HOT_ELEMENT_THRESHOLD = 32
# Sets sharing an element are split into blocks of about this size. Each block pair (tile) is compared independently.
BLOCK_SIZE = 256

# Ties on size are broken by set id: the set with the lower id is the smaller one.
ROLES = ("smaller", "larger")
TILE_KEY = ("element", "smaller_block", "larger_block")


def overlapping_sets(
    memberships: DataFrame,
    least_overlap: Callable[[Column], Column],
    is_enough: Callable[[Column, Column, Column], Column],
    crowded: int = HOT_ELEMENT_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all qualifying pairs as (`set_a`, `set_b`, `size_a`, `size_b`, `overlap`), with `set_a` < `set_b`.

    Args:
        memberships: distinct, non-null rows of (`set_id`, `element`).
        least_overlap: maps a set's size to a positive lower bound on the overlap of any qualifying pair.
        is_enough: whether a pair qualifies, given the overlap and both sizes in either order. Must be non-decreasing
            in the overlap and non-increasing in each size.
        crowded, block_size: hot element threshold and target sets per block. Both affect performance only.
    """
    members = mark_suffix_elements(memberships, least_overlap, is_enough, crowded)
    suffix_stats = materialize_as_parquet(
        members.groupBy("set_id").agg(
            *(_suffix_summary(role).alias(role) for role in ROLES)
        )
    )
    pair_cols = [*ROLES, "smaller_size", "larger_size"]
    sizes = (F.col("smaller_size"), F.col("larger_size"))
    size_filtered = generate_candidate_pairs(members, block_size).filter(
        is_enough(sizes[0], *sizes)
    )
    pairs = materialize_as_parquet(
        size_filtered.groupBy(*pair_cols).agg(F.count("*").alias("overlap"))
    )
    pairs = skew_join_all(
        pairs,
        {
            (role,): suffix_stats.select("set_id", role).toDF(role, f"{role}_held")
            for role in ROLES
        },
    )

    # Any shared elements not yet counted are in whichever suffix starts earlier in the frequency order.
    use_smaller = F.col("larger_held.first").isNull() | (
        F.col("smaller_held.first") < F.col("larger_held.first")
    )

    def choose_side(if_smaller: Column, if_larger: Column) -> Column:
        return F.when(use_smaller, if_smaller).otherwise(if_larger)

    suffix_length = choose_side(F.col("smaller_held.n"), F.col("larger_held.n"))
    candidates = materialize_as_parquet(
        pairs.filter(
            is_enough(F.least(F.col("overlap") + suffix_length, *sizes), *sizes)
        ).select(
            *pair_cols,
            "overlap",
            choose_side(F.lit("smaller"), F.lit("larger")).alias("role"),
            choose_side(F.col("smaller"), F.col("larger")).alias("holder"),
            choose_side(F.col("larger"), F.col("smaller")).alias("set_id"),
        )
    )
    suffix_elements = union_by_name(
        members.filter(f"held_if_{role}").select(
            F.lit(role).alias("role"), F.col("set_id").alias("holder"), "element"
        )
        for role in ROLES
    )
    probes = candidates.join(suffix_elements, ["role", "holder"])
    suffix_matches = probes.join(
        members, ["set_id", "element"], "left_semi"
    ).withColumn("overlap", F.lit(1))
    partial_counts = candidates.select(*pair_cols, "overlap").unionByName(
        suffix_matches.select(*pair_cols, "overlap")
    )
    verified = (
        partial_counts.groupBy(*pair_cols)
        .agg(F.sum("overlap").alias("overlap"))
        .filter(is_enough(F.col("overlap"), *sizes))
    )

    sides = [
        F.struct(F.col(role).alias("set"), F.col(f"{role}_size").alias("size"))
        for role in ROLES
    ]
    ordered_sides = {"a": F.least(*sides), "b": F.greatest(*sides)}
    output_cols = (
        side[field].alias(f"{field}_{name}")
        for field in ("set", "size")
        for name, side in ordered_sides.items()
    )
    return verified.select(*output_cols, "overlap")


def mark_suffix_elements(
    memberships: DataFrame,
    least_overlap: Callable[[Column], Column],
    is_enough: Callable[[Column, Column, Column], Column],
    crowded: int = HOT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Prune memberships that cannot contribute to a match and flag each set's suffix elements.

    Adds the set's `size`, the element's frequency as `n_holders`, and a `held_if_<role>` suffix flag per role.
    """
    size, rank = F.col("size"), F.col("rank")
    sizes = (
        memberships.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(size >= least_overlap(size))
    )
    frequencies = (
        memberships.groupBy("element")
        .agg(F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    members = materialize_as_parquet(
        skew_join_all(memberships, {("element",): frequencies, ("set_id",): sizes})
    )

    is_hot = F.col("n_holders") > crowded
    most_frequent_first = [F.desc("n_holders"), F.desc("element")]
    ranked = with_running_totals(
        members.filter(is_hot), {"rank": F.lit(1)}, most_frequent_first, ["set_id"]
    )
    below_min_overlap = rank < least_overlap(size)
    suffix_flags = {
        "held_if_larger": below_min_overlap,
        "held_if_smaller": below_min_overlap | ~is_enough(rank, size, size),
    }
    flagged = materialize_as_parquet(ranked.withColumns(suffix_flags).drop("rank"))
    return (
        members.filter(~is_hot)
        .withColumns(dict.fromkeys(suffix_flags, F.lit(False)))
        .unionByName(flagged)
    )


def generate_candidate_pairs(
    members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the `smaller` and `larger` set ids and their sizes, once per element shared by both prefixes."""
    n_blocks = (
        F.ceil(F.count_if(~F.col(f"held_if_{role}")) / block_size).alias(
            f"{role}_blocks"
        )
        for role in ROLES
    )
    block_counts = (
        members.filter(F.col("n_holders") > block_size)
        .groupBy("element")
        .agg(*n_blocks)
    )
    prefixes = skew_join(
        members.filter(~F.col("held_if_larger")),
        materialize_as_parquet(block_counts),
        ["element"],
        "left",
    )
    prefixes = prefixes.fillna(1, [f"{role}_blocks" for role in ROLES]).filter(
        F.col("smaller_blocks") > 0
    )

    def assign_tiles(role: str, other_role: str) -> DataFrame:
        """Hash each set to a block and replicate it for every block on the other side of the join."""
        replicated = prefixes.filter(~F.col(f"held_if_{role}")).select(
            "element",
            F.col("set_id").alias(role),
            F.col("size").alias(f"{role}_size"),
            F.pmod(F.xxhash64("set_id"), F.col(f"{role}_blocks")).alias(
                f"{role}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_role}_blocks") - 1)).alias(
                f"{other_role}_block"
            ),
        )
        # Tiles are small but expensive to join, so fix the partition count to stop AQE from coalescing them by size.
        return replicated.repartition(
            get_shuffle_partitions(members.sparkSession), *TILE_KEY
        )

    joined = (
        assign_tiles("smaller", "larger")
        .hint("shuffle_hash")
        .join(assign_tiles("larger", "smaller"), list(TILE_KEY))
    )
    ordered_pairs = joined.filter(
        F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger")
    )
    return ordered_pairs.drop(*TILE_KEY)


def _suffix_summary(role: str) -> Column:
    """Aggregate a set's suffix for the given role into its length and its rarest element."""
    in_suffix = F.col(f"held_if_{role}")
    rarest = F.min(F.when(in_suffix, F.struct("n_holders", "element")))
    return F.struct(F.count_if(in_suffix).alias("n"), rarest.alias("first"))

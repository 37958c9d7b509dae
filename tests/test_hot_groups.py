"""Tests that skew-aware operators return the same results as their naive equivalents."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallbook.models.recommendations import recommend
from stallbook.operators import skew
from stallbook.operators.components import component_roots
from stallbook.operators.ordering import (
    with_previous_row,
    with_row_number,
    with_running_totals,
)
from stallbook.operators.overlap import (
    generate_candidate_pairs,
    overlapping_sets,
    mark_suffix_elements,
)
from stallbook.operators.skew import skew_join, skew_join_all, repeated_lookups
from tests.comparing import assert_same_rows


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with a third of its rows in group 0 and a third in the null group."""
    group_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END AS `group`"
    )
    return spark.range(n_rows).selectExpr("id", group_expr, "hash(id) % 7 AS value")


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_totals_match_window_sum(spark, as_if_large, within):
    df = make_skewed_df(spark, 600)
    order_by = [F.desc("value"), "id"]
    expected_df = df.withColumn(
        "sum", F.sum("value").over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(
        with_running_totals(df, {"sum": F.col("value")}, order_by, within), expected_df
    )


def test_previous_row_matches_window_lag(spark, as_if_large):
    df = make_skewed_df(spark, 600).withColumn("value", F.nullifzero("value"))
    expected_df = df.withColumn(
        "before",
        F.lag(F.struct("value")).over(Window.partitionBy("group").orderBy("id")),
    )
    assert_same_rows(
        with_previous_row(df, "before", ["value"], ["id"], ["group"]), expected_df
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, as_if_large):
    numbered_df = with_row_number(
        spark.range(4000).select(F.lit("copy").alias("text")), "n", ["text"]
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4001))
    assert max_partition_share(numbered_df.filter(F.col("n") > 0)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(60).selectExpr("id % 40 AS `group`", "id AS found")
    assert_same_rows(
        skew_join(df, lookup_df, ["group"], how),
        df.join(lookup_df, "group", how).select(*df.columns, "found"),
    )


def test_skew_join_distributes_hot_keys_even_for_duplicate_rows(
    spark, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    df = make_skewed_df(spark, 300_000).select("group")
    joined_df = skew_join(
        df,
        spark.range(50).selectExpr("id AS `group`", "id AS found"),
        ["group"],
        "left",
    )
    assert max_partition_share(joined_df) < 0.2


def test_repeated_lookups_match_plain_join_and_shuffle_only_lookup_table(spark, capsys):
    df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(60).selectExpr("id % 40 AS `group`", "id AS found")
    with repeated_lookups(df, ["group"]) as join:
        join(lookup_df).explain()
        assert_same_rows(join(lookup_df), df.join(lookup_df, "group"))
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize(
    ("least_overlap", "is_enough"),
    [
        pytest.param(
            lambda size: F.lit(3),
            lambda overlap, size_a, size_b: overlap >= 3,
            id="three shared",
        ),
        pytest.param(
            lambda size: F.ceil(size / 5),
            lambda overlap, size_a, size_b: overlap * 5 >= size_a + size_b - overlap,
            id="a fifth shared",
        ),
    ],
)
def test_overlapping_sets_match_brute_force_comparison(spark, least_overlap, is_enough):
    rng = Random(3)
    sets = {
        f"set {i}": {
            int(rng.paretovariate(0.4)) % 90
            for _ in range(rng.choice([1, 2, 4, 9, 30, 90]))
        }
        for i in range(70)
    }
    memberships_df = spark.createDataFrame(
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "set_id string, element int",
    )
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    assert_same_rows(
        overlapping_sets(
            memberships_df, least_overlap, is_enough, crowded=4, block_size=5
        ),
        [
            (a, b, size_a, size_b, overlap)
            for a, b, size_a, size_b, overlap in pairs
            if is_enough(overlap, size_a, size_b)
        ],
    )


def test_element_shared_by_all_sets_generates_no_pairs(spark):
    # A self-join on the common element would produce five billion rows.
    memberships_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1, id div 2)) AS element"
    )
    assert (
        overlapping_sets(
            memberships_df,
            lambda size: F.lit(2),
            lambda overlap, size_a, size_b: overlap >= 2,
        ).count()
        == 50_000
    )


def test_connected_components_match_dfs_on_chains_hubs_and_cycles(spark):
    rng = Random(4)
    nodes = rng.sample(range(1000), 1000)
    edges = list(zip(nodes[:300], nodes[1:301])) + [
        (nodes[400], node) for node in nodes[400:600]
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(250)]

    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]

    actual_df = component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_candidate_pairs_exclude_small_sets_that_cannot_reach_jaccard_threshold(spark):
    five_element_sets_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array_append(sequence(4 * id, 4 * id + 3), -1))"
    )
    memberships_df = five_element_sets_df.union(
        spark.createDataFrame([(-1, -1)], "a bigint, b bigint")
    ).toDF("set_id", "element")
    jaccard_criteria = (
        lambda size: F.ceil(size / 5),
        lambda overlap, size_a, size_b: overlap * 5 >= size_a + size_b - overlap,
    )
    assert (
        generate_candidate_pairs(
            mark_suffix_elements(memberships_df, *jaccard_criteria)
        ).count()
        == 100_000
    )
    assert (
        overlapping_sets(memberships_df, *jaccard_criteria).filter("set_a = -1").count()
        == 100_000
    )


def test_hot_values_for_multiple_join_keys_are_detected_in_one_pass(
    spark, as_if_large, monkeypatch
):
    calls = []
    original_frequent_values = skew.frequent_values
    monkeypatch.setattr(
        skew,
        "frequent_values",
        lambda *args: calls.append(args) or original_frequent_values(*args),
    )
    df = make_skewed_df(spark, 30_000)
    groups_df, values_df = (
        spark.range(-6, 50).selectExpr(f"int(id) AS `{key}`")
        for key in ("group", "value")
    )
    joined_df = skew_join_all(df, {("group",): groups_df, ("value",): values_df})
    assert_same_rows(joined_df, df.dropna())
    assert len(calls) == 1


def test_salting_hot_customer_does_not_change_recommendations(spark, monkeypatch):
    facts_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 50)) AS customer_id",
        "string(nullifzero(id % 7)) AS seller_id",
        "string(pmod(hash(id), 300)) AS product_id",
    )
    unsalted_rows = recommend(facts_df).collect()
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 50)
    assert (
        facts_df.filter(skew.salt_count(facts_df, ["customer_id"]) > 1).count() == 300
    )
    assert len(unsalted_rows) == 510
    assert_same_rows(recommend(facts_df), unsalted_rows)

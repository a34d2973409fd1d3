"""Tests comparing generic operators with brute-force results, mostly on the code paths for large and skewed data."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderloom.operators.centrality import page_rank
from tenderloom.operators.components import connected_components
from tenderloom.operators.dependencies import (
    Dependency,
    compute_cardinalities,
    score_dependencies,
)
from tenderloom.operators.first_rows import keep_first, keep_last
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.operators.ordering import (
    cumulative_counts,
    quantile_columns,
    add_running_total,
    assign_surrogate_keys,
)
from tenderloom.operators.sampling import stratified_sample
from tenderloom.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tenderloom.operators.versions import build_version_history
from tenderloom.session import BROADCAST_BYTES, ROWS_PER_TASK
from tenderloom.storage.scratch import stage
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    get_shuffle_partition_bytes,
    to_sorted_tuples,
)


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    records = [("a", 2, "x"), ("a", 1, None), (None, 4, None), (None, 3, "y")]
    input_df = frame(spark, records, "key string, at int, name string")
    assert to_sorted_tuples(keep_first(input_df, ["key"], ["at"])) == [
        ("a", 1, None),
        (None, 3, "y"),
    ]
    assert to_sorted_tuples(keep_last(input_df, ["key"], ["at"])) == [
        ("a", 2, "x"),
        (None, 4, None),
    ]


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, configure):
    table = LookupTable(
        spark.range(10).selectExpr("id", "repeat('x', 100000) AS compresses_well")
    )
    assert table.byte_size >= 1_000_000
    assert "SortMergeJoin" not in get_physical_plan(table.join(spark.range(5), ["id"]))
    configure({BROADCAST_BYTES: "999999"})
    assert "SortMergeJoin" in get_physical_plan(table.join(spark.range(5), ["id"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_does_not_drop_or_duplicate_rows(spark, as_if_huge, how):
    ids_by_key = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    rows = list(
        enumerate(
            ["hot"] * 200
            + [None] * 50
            + ["hot but unknown"] * 50
            + ["cold", "", "unknown"]
        )
    )
    expected = {
        "left": [(n, key, ids_by_key.get(key)) for n, key in rows],
        "inner": [(n, key, ids_by_key[key]) for n, key in rows if key in ids_by_key],
        "left_semi": [(n, key) for n, key in rows if key in ids_by_key],
        "left_anti": [(n, key) for n, key in rows if key not in ids_by_key],
    }
    dimension_df = frame(spark, ids_by_key.items(), "key string, id int")
    joined_df = lookup(
        frame(spark, rows, "n int, key string"), dimension_df, ["key"], how
    )
    assert_same_rows(joined_df, expected[how])


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(4000).selectExpr("id AS n", "if(id < 3000, 0, id) AS id")
    partition_sizes_df = (
        lookup(skewed_df, spark.range(4000), ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1000


def test_running_totals_are_correct_across_block_boundaries(spark):
    rng = random.Random(1)
    positions = {
        rng.randrange(-9, 9) * 2**scale + n
        for scale in (0, 20, 42)
        for n in range(-9, 9)
    }
    positions |= {-(2**63), 2**63 - 1}
    rows = sorted(
        (group, position, rng.randrange(5)) for group in "ab" for position in positions
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        prefix_sums = list(accumulate((weight for *_, weight in group_rows), initial=0))
        expected += [
            (*row, weight_before, prefix_sums[-1])
            for row, weight_before in zip(group_rows, prefix_sums)
        ]
    rng.shuffle(rows)
    totals_df = add_running_total(
        frame(spark, rows, "g string, at bigint, w bigint"),
        ["at"],
        F.col("w"),
        by=["g"],
    )
    assert_same_rows(
        totals_df.select("g", "at", "w", "weight_before", "group_weight"), expected
    )


def test_surrogate_keys_follow_first_occurrence_and_continue_existing_sequence(spark):
    schema = "at bigint, name string"
    first_batch_df = frame(
        spark, [(2**50, "a"), (5, "z"), (7, None), (9, ""), (8, "z")], schema
    )
    existing_keys_df = assign_surrogate_keys(first_batch_df, ["name"], "id", ["at"])
    new_keys_df = assign_surrogate_keys(
        frame(spark, [(1, None), (3, "b"), (2, "c")], schema),
        ["name"],
        "id",
        ["at"],
        existing_keys_df,
    )
    assert to_sorted_tuples(existing_keys_df) == [
        (1, "z"),
        (2, None),
        (3, ""),
        (4, "a"),
    ]
    assert to_sorted_tuples(new_keys_df) == [(5, "c"), (6, "b")]


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(
            rng.randrange(-5, 5) * 10 ** rng.randrange(15) for _ in range(size)
        )
        for size in (1, 2, 10, 333)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    counts_df = cumulative_counts(
        frame(spark, rows, "size int, value bigint"), ["size"], "value", F.col("value")
    )
    quantiles_df = counts_df.groupBy("size").agg(
        *quantile_columns("value", {"low": 10, "median": 50, "top": 100})
    )
    expected = [
        (
            size,
            *(values[math.ceil(size * percent / 100) - 1] for percent in (10, 50, 100)),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(quantiles_df, expected)


def test_stratified_sample_selects_smallest_hashes(spark):
    strata = {
        size: [f"{size}-{n}" for n in range(size)] for size in (1, 10, 11, 20_000)
    }
    input_df = frame(
        spark,
        [(size, name) for size, names in strata.items() for name in names],
        "size bigint, name string",
    )
    expected = []
    for size, names in strata.items():
        sample_size = -(-size * 3 // 10)
        sampled_names = sorted(
            names, key=lambda name: hashlib.sha256(name.encode()).digest()
        )[:sample_size]
        expected += [(size, name, size, size / sample_size) for name in sampled_names]
    assert_same_rows(
        stratified_sample(input_df, "size", F.col("name"), Fraction(3, 10)), expected
    )


def test_stratified_sample_avoids_partition_skew(spark, as_if_huge, configure):
    configure({ROWS_PER_TASK: "500"})
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        F.lit("hot").alias("stratum"), F.col("id").cast("string")
    )
    sample_df = stratified_sample(
        stage(skewed_df), "stratum", F.col("id"), Fraction(1, 100)
    )
    assert len(sample_df.collect()) == 400
    largest_shuffle = max(get_shuffle_partition_bytes(sample_df), key=sum)
    assert sum(largest_shuffle) > 40_000
    assert (
        max(map(max, get_shuffle_partition_bytes(sample_df))) < sum(largest_shuffle) / 3
    )


def test_version_history_handles_hot_keys(spark, as_if_huge):
    rng = random.Random(3)
    runs = (
        [rng.choice(["a", "b", "", None])] * rng.choice([1, 1, 14]) for _ in range(30)
    )
    values_by_key = {
        "hot": [value for run in runs for value in run],
        "also hot": ["a"] * 20,
        "cold": ["a", "b", "a"],
    }
    rows = [
        (key, n // 3, n, value)
        for key, values in values_by_key.items()
        for n, value in enumerate(values)
    ]
    expected = []
    for key, values in values_by_key.items():
        version_starts = [
            n for n, value in enumerate(values) if n == 0 or value != values[n - 1]
        ]
        for version, (n, next_start) in enumerate(
            zip(version_starts, [*version_starts[1:], None]), 1
        ):
            expected.append(
                (
                    key,
                    n // 3,
                    n,
                    values[n],
                    "value" if n else "",
                    version,
                    next_start and next_start // 3,
                )
            )
    input_df = frame(
        spark,
        rng.sample(rows, len(rows)) + rows[:40],
        "key string, time int, n int, value string",
    )
    assert_same_rows(
        build_version_history(input_df, "key", ["time", "n"], ["value"]), expected
    )


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(
    spark, configure
):
    rng = random.Random(4)
    chain = rng.sample([f"chain {n}" for n in range(1500)], 1500)
    components = [chain, [f"spoke {n}" for n in range(500)], ["alone"], ["", "é"]]
    edges = [*zip(chain, chain[1:]), *(("spoke 77", spoke) for spoke in components[1])]
    edges += [("alone", "alone"), ("é", ""), ("", "é")]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    result_df = connected_components(
        frame(spark, rng.sample(edges, len(edges)), "a string, b string")
    )
    assert_same_rows(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


@pytest.mark.parametrize("with_hubs", [False, True])
def test_page_rank_matches_exact_solution_within_tolerance(spark, request, with_hubs):
    if with_hubs:
        request.getfixturevalue("as_if_huge")
    hub_edges = [(0, n) for n in range(1, 150)]
    chain_edges = [(n, n + 1) for n in range(149, 190)]
    edges = hub_edges + chain_edges + [(1, 0), (5, 191), (192, 193)] * 200
    num_nodes = 194
    weights = np.zeros((num_nodes, num_nodes))
    np.add.at(weights, tuple(zip(*edges)), 1)
    weights += weights.T
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranks = page_rank(frame(spark, edges, "a int, b int")).orderBy("node").collect()

    assert [rank.link_weight for rank in ranks] == list(weights.sum(axis=0))
    assert [rank.score for rank in ranks] == pytest.approx(exact_scores, rel=0.01)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    token_sets = [set(), set()]
    for size in (1, 2, 3, 4, 5, 10, 30, 90, 100, 110, 300):
        base_tokens = rng.sample(range(2 * size + 3), size)
        for _ in range(20):
            num_retained = size - rng.randrange(size // 4 + 1)
            num_added = rng.randrange(size // 5 + 2)
            token_sets.append(
                {
                    *rng.sample(base_tokens, num_retained),
                    *rng.sample(range(400), num_added),
                }
            )
    rows = [
        (n, n % 2 or None, [str(token) for token in tokens])
        for n, tokens in enumerate(token_sets)
    ]
    expected = [
        (m, n, len(left & right) / len(left | right))
        for (m, left), (n, right) in combinations(enumerate(token_sets), 2)
        if m % 2 == n % 2
        and left & right
        and len(left & right) >= threshold * len(left | right)
    ]
    pairs_df = find_similar_pairs(
        frame(spark, rows, "n int, side int, tokens array<string>"),
        threshold,
        block="side",
    )
    assert any(similarity == float(threshold) for *_, similarity in expected)
    assert_same_rows(
        pairs_df.select(
            F.least("one.n", "other.n"), F.greatest("one.n", "other.n"), "similarity"
        ),
        expected,
    )


def test_candidate_pairs_are_unique_across_shared_signatures(spark):
    variants = [
        (n, 0, [str(token) for token in (*range(size), -n)])
        for n, size in enumerate([60] * 9 + [150] * 9, 1)
    ]
    token_sets_df = frame(spark, variants, "id int, block int, tokens array<string>")
    candidates = to_sorted_tuples(
        generate_candidate_pairs(token_sets_df, Fraction(3, 5))
    )
    assert len(candidates) == len(set(candidates)) == 2 * math.comb(9, 2)


def test_scores_functional_dependencies_with_zero_to_two_determinant_columns(spark):
    rng = random.Random(6)
    rows = [{name: rng.choice([None, "", "x"]) for name in "abc"} for _ in range(25)]
    candidates = [
        Dependency(tuple(lhs), rhs)
        for lhs, rhs in (("", "a"), ("a", "b"), ("b", "a"), ("ca", "b"))
    ]
    expected = []
    for lhs, rhs in candidates:
        rhs_counts_by_lhs = {}
        for row in rows:
            rhs_counts_by_lhs.setdefault(tuple(row[name] for name in lhs), Counter())[
                row[rhs]
            ] += 1
        counters = rhs_counts_by_lhs.values()
        violation_counts = [
            counter.total() - max(counter.values()) for counter in counters
        ]
        expected.append(
            (
                list(lhs),
                rhs,
                len(counters),
                sum(map(len, counters)),
                sum(map(bool, violation_counts)),
                sum(violation_counts),
            )
        )
    assert_same_rows(
        score_dependencies(
            frame(spark, rows, "a string, b string, c string"), candidates
        ),
        expected,
    )


def test_classifies_all_cardinalities_and_empty_relationship(spark):
    relationships = {
        "1:1": F.expr("array(id, id)"),
        "N:1": F.expr("array('x')"),
        "1:N": F.expr("array(id, id || id)"),
        "M:N": F.expr("array('x', id)"),
        "none": F.expr("array('')"),
    }
    cardinalities_df = compute_cardinalities(
        frame(spark, ["a", "b"], "id string"), "id", relationships
    )
    assert to_sorted_tuples(cardinalities_df) == [
        ("1:1", 2, 2, 2, 1, 1, "1:1"),
        ("1:N", 4, 2, 4, 2, 1, "1:N"),
        ("M:N", 4, 2, 3, 2, 2, "M:N"),
        ("N:1", 2, 2, 1, 1, 2, "N:1"),
        ("none", 0, 0, 0, 0, 0, "1:1"),
    ]

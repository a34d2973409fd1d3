"""Test that functional dependency counts are exact under any partitioning and do not copy rows per column set."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tenderloom.operators.agreement import AgreementCounts, EncodedTable
from tenderloom.operators.dependencies import Dependency, score_dependencies
from tenderloom.operators.discovery import Structure, find_structure
from tenderloom.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import frame, staged_tables, to_sorted_tuples


def compute_reference_agreement(rows, lhs, rhs, null_lefts):
    rhs_counts_by_key = {}
    for row in rows:
        key = tuple(row[name] for name in lhs)
        if null_lefts or None not in key:
            rhs_counts_by_key.setdefault(key, Counter())[row[rhs]] += 1
    group_stats = [
        (counts.total(), max(counts.values()), len(counts))
        for counts in rhs_counts_by_key.values()
    ]
    metrics = [
        (size > 1, size - 1, max_freq - 1, size - distinct, max_freq > 1, distinct > 1)
        for size, max_freq, distinct in group_stats
    ]
    return AgreementCounts(*map(sum, zip(*metrics)))


@pytest.mark.parametrize(
    "settings", [{}, {ROWS_PER_TASK: "40", BROADCAST_BYTES: "1000"}]
)
def test_counts_are_exact_for_frequent_rare_unique_and_null_values(
    spark, configure, settings
):
    configure(settings)
    rng = random.Random(7)
    rows = [
        {
            name: rng.choice([None, "", "hot", str(rng.randrange(cardinality))])
            for name, cardinality in cardinalities
        }
        for cardinalities in [[("a", 3), ("b", 8), ("c", 30), ("d", 500)]] * 600
    ]
    rows += rows[:60]
    determinants = [
        lhs for num_columns in range(4) for lhs in combinations("abcd", num_columns)
    ]
    candidates = [
        (lhs, rhs) for lhs in determinants for rhs in "abcd" if rhs not in lhs
    ]

    table = EncodedTable(frame(spark, rows, "a string, b string, c string, d string"))

    for null_lefts in (False, True):
        expected = [
            compute_reference_agreement(rows, *candidate, null_lefts)
            for candidate in candidates
        ]
        assert table.agreement(candidates, null_lefts=null_lefts) == expected


def test_rows_with_null_determinants_can_be_scored_separately(spark):
    df = frame(
        spark,
        [(None, 1), (None, 2), (None, 2), (1, 1), (1, 1), (2, None)],
        "a int, b int",
    )
    assert to_sorted_tuples(
        score_dependencies(
            df, [Dependency(("a",), "b"), Dependency((), "b")], nulls_apart=True
        )
    ) == [
        (["a"], "b", False, 2, 2, 0, 0, 3),
        (["a"], "b", True, 1, 2, 1, 1, 3),
        ([], "b", False, 1, 3, 1, 3, 6),
    ]


def test_dependency_discovery_does_not_copy_rows_per_column_set(spark):
    df = spark.range(20_000).selectExpr(
        "id", *(f"pmod(xxhash64(id, {n}), 4) AS trait_{n}" for n in range(7))
    )

    with staged_tables() as staged_dfs:
        assert find_structure(df, tolerance=0.25) == Structure(("id",), {})

    assert (
        sum(
            file.stat().st_size
            for path in staged_dfs
            for file in path.glob("*.parquet")
        )
        < 20_000 * 8 * 8
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", ["x", "x", "X", "x "]),
        ("double", [0.0, -0.0, float("nan"), 1.0]),
        ("array<string>", [["x", "y"], ["x", "y"], ["x, y"], [None]]),
    ],
)
def test_values_are_matched_across_batches(spark, configure, kind, values):
    configure({ROWS_PER_TASK: "2", "spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    first, same_as_first, second, third = values
    rows = [
        (first, first),
        (second, third),
        (same_as_first, same_as_first),
        (None, None),
        (second, second),
        (third, None),
    ]
    table = EncodedTable(frame(spark, rows, f"a {kind}, b {kind}").coalesce(1))

    assert table.row_count == 6
    assert table.agreement([("a", "b")], null_lefts=True) == [
        AgreementCounts(2, 2, 1, 1, 1, 1)
    ]

"""Test the shuffle volume of pairwise dependency scoring relative to the size of the descriptive columns."""

import pytest

from tenderloom.operators.dependencies import Dependency, score_dependencies
from tenderloom.operators.first_rows import keep_first
from tenderloom.quality.design import DESCRIPTIVE_COLUMNS, score_pairwise_dependencies
from tenderloom.session import BROADCAST_BYTES
from tests.support import (
    LARGE_SCALE_CONF,
    frame,
    get_physical_plan,
    get_shuffle_partition_bytes,
    staged_tables,
    to_sorted_tuples,
)


def test_text_values_are_not_shuffled_per_column_pair(spark):
    text_exprs = (
        f"sha2(concat(id, '{name}'), 512) AS {name}" for name in DESCRIPTIVE_COLUMNS
    )
    df = spark.range(1, 2001).selectExpr(
        "id AS src_ord", "string(id) AS idcontrato", *text_exprs
    )

    with staged_tables() as staged_dfs:
        scores_df = score_pairwise_dependencies(df)

    assert [score[2:] for score in to_sorted_tuples(scores_df)] == [(2000, 0, 0)] * 72
    shuffle_bytes = 0
    for output_df in (*staged_dfs.values(), scores_df):
        if "Exchange" in get_physical_plan(output_df):
            output_df.collect()
            shuffle_bytes += sum(map(sum, get_shuffle_partition_bytes(output_df)))
    assert shuffle_bytes < 3 * 2000 * len(DESCRIPTIVE_COLUMNS) * 128


def make_long_text_rows(spark, num_rows, variety):
    """Generate rows with `variety` distinct long strings per column. Every 100th row duplicates a contract ID."""
    text_exprs = (
        f"sha2(concat(id % {variety}, '{name}'), 512) AS {name}"
        for name in DESCRIPTIVE_COLUMNS
    )
    id_expr = "string(if(id % 100 = 0, id - 1, id)) AS idcontrato"
    return spark.range(1, num_rows + 1, numPartitions=2).selectExpr(
        "id AS src_ord", id_expr, *text_exprs
    )


def measure_disk_and_shuffle_bytes(staged_dfs):
    """Return the on-disk size of the staged tables plus the bytes shuffled to compute them."""
    total_bytes = sum(
        file.stat().st_size for path in staged_dfs for file in path.glob("*.parquet")
    )
    for df in staged_dfs.values():
        if "Exchange" in get_physical_plan(df):
            df.collect()
            total_bytes += sum(map(sum, get_shuffle_partition_bytes(df)))
    return total_bytes


def test_text_values_of_unique_contracts_are_not_shuffled_per_row(spark):
    with staged_tables() as staged_dfs:
        scores_df = score_pairwise_dependencies(
            make_long_text_rows(spark, 20_000, variety=499)
        )

    assert [score[2:] for score in to_sorted_tuples(scores_df)] == [(499, 0, 0)] * 72
    assert (
        measure_disk_and_shuffle_bytes(staged_dfs)
        < 20_000 * len(DESCRIPTIVE_COLUMNS) * 128 / 4
    )


def test_values_above_broadcast_threshold_are_not_shuffled_per_row(spark, configure):
    configure({BROADCAST_BYTES: "0"})
    df = make_long_text_rows(spark, 20_000, variety=499).select("adjudicante", "cpv")

    with staged_tables() as staged_dfs:
        scores_df = score_dependencies(df, [Dependency(("adjudicante",), "cpv")])

    assert to_sorted_tuples(scores_df) == [(["adjudicante"], "cpv", 499, 499, 0, 0)]
    assert measure_disk_and_shuffle_bytes(staged_dfs) < 20_000 * 2 * 128 / 4


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_wide_row_deduplication_handles_exact_duplicates_and_null_keys(
    spark, configure, settings
):
    configure(settings)
    # Hashing skips nulls, so the keys ("b", None) and (None, "b") collide.
    expected = [
        ("a", "a", 1, None),
        ("b", None, 3, "x"),
        (None, "b", 4, "y"),
        (None, None, 5, "z"),
        ("c", "c", 7, ""),
    ]
    duplicates = [("a", "a", 2, "later"), (None, None, 6, None), expected[0]]
    df = frame(
        spark, duplicates + expected, "key string, part string, place int, text string"
    )
    assert to_sorted_tuples(
        keep_first(df, ["key", "part"], ["place"], wide=True)
    ) == to_sorted_tuples(expected)

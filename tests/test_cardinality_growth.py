"""Test how the relationship cardinality computation is partitioned as the number of key-value pairs grows."""

import pytest
from pyspark.sql import functions as F

from tenderloom.operators.dependencies import compute_cardinalities
from tenderloom.session import ROWS_PER_TASK
from tests.support import (
    frame,
    get_physical_plan,
    get_shuffle_partition_bytes,
    to_sorted_tuples,
)


def test_partition_size_stays_bounded_as_pair_count_grows(spark, configure):
    configure({ROWS_PER_TASK: "2000", "spark.sql.shuffle.partitions": "2"})

    def measure_max_partition_bytes(num_rows):
        df = spark.range(num_rows).select(F.col("id").cast("string"))
        result_df = compute_cardinalities(df, "id", {"tag": F.expr("array('hot', id)")})
        assert to_sorted_tuples(result_df) == [
            ("tag", 2 * num_rows, num_rows, num_rows + 1, 2, num_rows, "M:N")
        ]
        return max(map(max, get_shuffle_partition_bytes(result_df)))

    num_rows = 2000 * spark.sparkContext.defaultParallelism
    assert measure_max_partition_bytes(
        5 * num_rows
    ) < 2.5 * measure_max_partition_bytes(num_rows)


def test_keys_are_shuffled_once_for_all_relationships(spark):
    def measure_shuffle_bytes(relationship_names):
        df = spark.range(20_000).selectExpr("md5(string(id)) AS id")
        result_df = compute_cardinalities(
            df, "id", {name: F.array(F.lit(name)) for name in relationship_names}
        )
        assert to_sorted_tuples(result_df) == [
            (name, 20_000, 20_000, 1, 1, 20_000, "N:1") for name in relationship_names
        ]
        assert "Broadcast" not in get_physical_plan(result_df)
        return list(map(sum, get_shuffle_partition_bytes(result_df)))

    assert sum(measure_shuffle_bytes("abcd")) < 1.5 * max(measure_shuffle_bytes("a"))


def test_hot_key_pairs_are_balanced_across_partitions(spark, configure):
    configure({ROWS_PER_TASK: "1000"})
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS id", "md5(string(id)) AS tag"
    )
    result_df = compute_cardinalities(
        df, "id", {"tag": F.array("tag"), "none": F.expr("array('')")}
    )
    assert to_sorted_tuples(result_df) == [
        ("none", 0, 0, 0, 0, 0, "1:1"),
        ("tag", 20_000, 10_001, 20_000, 10_000, 1, "1:N"),
    ]
    partition_bytes = max(get_shuffle_partition_bytes(result_df), key=sum)
    assert max(partition_bytes) < 2 * sum(partition_bytes) / len(partition_bytes)


def test_hot_pairs_are_deduplicated_before_sorting(spark, configure):
    configure({ROWS_PER_TASK: "1000"})
    df = spark.range(5000).selectExpr("string(id % 2) AS id")
    result_df = compute_cardinalities(df, "id", {"tag": F.array("id")})
    assert to_sorted_tuples(result_df) == [("tag", 2, 2, 2, 1, 1, "1:1")]
    assert (
        "HashAggregate"
        in get_physical_plan(result_df).partition("Sort")[2].partition("Exchange")[0]
    )


@pytest.mark.parametrize(
    "rows_per_task", ["200000", "24", "2"], ids=["none_hot", "one_hot", "all_hot"]
)
def test_handles_null_keys_null_arrays_and_duplicate_pairs(
    spark, configure, rows_per_task
):
    configure({ROWS_PER_TASK: rows_per_task})
    records = [
        *[("a", ["x", "", "y", "x"], ["x"])] * 2,
        ("a", [None, "z"], None),
        ("b", None, ["", "x"]),
        ("c", [], [None]),
        (None, ["x"], []),
        (None, ["x", "y"], ["w"]),
    ]
    df = frame(spark, records, "id string, tags array<string>, sites array<string>")
    relationships = {"tag": F.col("tags"), "site": F.col("sites")}
    assert to_sorted_tuples(compute_cardinalities(df, "id", relationships)) == [
        ("site", 3, 3, 2, 1, 2, "N:1"),
        ("tag", 5, 2, 3, 3, 2, "M:N"),
    ]
    assert to_sorted_tuples(
        compute_cardinalities(df.limit(0), "id", relationships)
    ) == [(name, 0, 0, 0, 0, 0, "1:1") for name in sorted(relationships)]

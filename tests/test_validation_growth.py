"""Tests for how model validation is partitioned across tasks as tables grow."""

from tenderloom.plans.model import Table
from tenderloom.quality.validation import violations
from tenderloom.session import ROWS_PER_TASK
from tests.support import get_shuffle_partition_bytes, to_sorted_tuples


def test_validation_partition_size_grows_sublinearly_with_table_size(spark, configure):
    configure({ROWS_PER_TASK: "1000", "spark.sql.shuffle.partitions": "2"})
    shops = Table("shops", ("id",))
    sales = Table("sales", ("id",), ("shop",), parents={"shop": shops})

    def get_max_partition_bytes(row_count):
        tables = {
            "shops": spark.range(10),
            "sales": spark.range(row_count).selectExpr("id", "id % 2 * 10 AS shop"),
        }
        violations_df = violations(tables, (shops, sales))
        assert to_sorted_tuples(violations_df) == [
            ("sales", "foreign_key", "shop", "10", row_count // 2)
        ]
        return max(map(max, get_shuffle_partition_bytes(violations_df)))

    base_row_count = 2000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_bytes(5 * base_row_count) < 2.5 * get_max_partition_bytes(
        base_row_count
    )

"""Compute running totals, dense IDs and exact quantiles without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.operators.lookup import null_safe_join

# Split a 64-bit sort key into blocks of 2^20 values and groups of 2^22 blocks, leaving at most 2^22 groups.
_BLOCK_BITS = (20, 22)


def add_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add `weight_before`, the exclusive running total of `weight` per `by` group, and `group_weight`, the group total.

    The first `order_by` column must be an integer with few duplicates per group; the others break ties. Neither it nor
    the `by` columns may be null. Rows are summed within blocks of adjacent sort key values, and the block sums are
    accumulated recursively. Each window covers at most about four million sort key values, whatever their distribution.
    """
    return _accumulate(
        df.withColumn("_weight", weight.cast("bigint")), order_by, by, _BLOCK_BITS
    ).drop("_weight")


def assign_surrogate_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Assign IDs 1 to N to distinct `key_cols` values by first occurrence in `order_by`. Nulls compare equal.

    If `existing_df` holds an earlier result, only new keys are returned and their IDs continue after its maximum ID.
    """
    if len(order_by) == 1:
        keys_df = df.groupBy(*key_cols).agg(F.min(order_by[0]).alias(order_by[0]))
    else:
        keys_df = (
            df.groupBy(*key_cols)
            .agg(F.min(F.struct(*order_by)).alias("_first"))
            .select(*key_cols, "_first.*")
        )
    max_id = 0
    if existing_df is not None:
        max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
        keys_df = null_safe_join(
            keys_df, existing_df.select(*key_cols), key_cols, "left_anti"
        )
    numbered_df = add_running_total(keys_df, order_by, F.lit(1))
    return numbered_df.select(
        (F.col("weight_before") + (max_id + 1)).alias(id_col), *key_cols
    )


def cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str, sort_key: Column
) -> DataFrame:
    """Return each group's distinct non-null values with their `count` and its running total. See `quantile_columns`.

    `sort_key` must map each value to an integer with the same sort order.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .count()
        .withColumn("_sort_key", sort_key)
    )
    return add_running_total(counts_df, ["_sort_key"], F.col("count"), by).drop(
        "_sort_key"
    )


def quantile_columns(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Build aggregate expressions for exact nearest-rank percentiles over the output of `cumulative_counts`."""
    scaled_cumulative_count = (F.col("weight_before") + F.col("count")) * 100
    return [
        F.min(
            F.when(
                scaled_cumulative_count >= F.col("group_weight") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]


def _accumulate(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], block_bits: Sequence[int]
) -> DataFrame:
    if not block_bits:
        group_total = F.sum("_weight").over(Window.partitionBy(*by))
        return df.withColumns(
            {"weight_before": _sum_preceding(by, order_by), "group_weight": group_total}
        )
    block_col = f"_block_{len(block_bits)}"
    block_key = [*by, block_col]
    # A nullable block column would make the join add a different filter to each branch, and Spark would then compute
    # the input once per branch instead of reusing its shuffle.
    sort_key = F.coalesce(F.col(order_by[0]).cast("bigint"), F.lit(0))
    blocked_df = df.withColumn(block_col, F.shiftright(sort_key, block_bits[0]))
    block_sums_df = blocked_df.groupBy(*block_key).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = _accumulate(block_sums_df, [block_col], by, block_bits[1:]).drop(
        "_weight"
    )
    joined_df = blocked_df.withColumn(
        "_in_block", _sum_preceding(block_key, order_by)
    ).join(offsets_df, block_key)
    return joined_df.withColumn(
        "weight_before", F.col("weight_before") + F.col("_in_block")
    ).drop(block_col, "_in_block")


def _sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_weight").over(window) - F.col("_weight")

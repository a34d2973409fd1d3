"""Deduplicate and select rows using an explicit sort order, since DataFrames are unordered."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, concat_matching_labels
from tenderloom.operators.lookup import LookupTable
from tenderloom.storage.scratch import stage


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    wide: bool = False,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row by `order_by`, including its null values.

    `dropDuplicates` would keep an arbitrary row. This uses an aggregate, so partial aggregation reduces each key to
    one row per task before the shuffle, regardless of skew.

    Set `wide` for rows that cost more to sort and shuffle than to read again. Key hashes are counted first, and only
    rows with a duplicate hash are aggregated, unless those hashes exceed the broadcast threshold. In this mode the
    input is read more than once, so it must be deterministic.
    """
    if wide:
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
        duplicate_hashes = LookupTable(
            hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
        )
        if duplicate_hashes.fits_broadcast():
            unique_df, duplicates_df = (
                hashed_df.join(
                    F.broadcast(duplicate_hashes.frame), "_key_hash", how
                ).drop("_key_hash")
                for how in ("anti", "semi")
            )
            return _keep_one(duplicates_df, keys, order_by, F.min_by).unionByName(
                unique_df
            )
    return _keep_one(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire last row by `order_by`."""
    return _keep_one(df, keys, order_by, F.max_by)


def find_first_occurrences(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]], order_col: str
) -> dict[str, DataFrame]:
    """Return each named column set's distinct values with their minimum `order_col`. Null counts as a value.

    All sets are computed in one pass. The staged output is partitioned by set, so reads benefit from partition pruning.
    """
    columns = sorted(set(chain(*column_sets.values())))
    grouped_by = concat_matching_labels(
        {column: F.grouping(column) == 0 for column in columns}
    ).alias("grouped_by")
    groups = df.groupingSets(list(column_sets.values()), *columns)
    first_occurrences_df = stage(
        groups.agg(F.min(order_col).alias(order_col), grouped_by),
        partition_by="grouped_by",
    )
    return {
        name: first_occurrences_df.filter(
            F.col("grouped_by") == ",".join(sorted(set_cols))
        ).select(*set_cols, order_col)
        for name, set_cols in column_sets.items()
    }


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> LookupTable:
    """Return each duplicate key with its `row_count` and its minimum `order_col` as `first_<order_col>`."""
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.min(order_col).alias(f"first_{order_col}")
    )
    return LookupTable(counts_df.filter(F.col("row_count") > 1))


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add `is_repeat`, which is true for every row after the first of its key. `order_col` must be unique.

    Only the key and order columns are aggregated. Full rows are not shuffled if the duplicate keys can be broadcast.
    """
    joined_df = find_duplicate_keys(df, keys, order_col).join(
        df, keys, spread_by=[order_col]
    )
    is_duplicate = F.coalesce(
        F.col(order_col) > F.col(f"first_{order_col}"), F.lit(False)
    )
    return joined_df.select(*df.columns, is_duplicate.alias("is_repeat"))


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    row_number_col: str = "row_no",
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1. Each task emits only its local top `limit` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by).limit(limit).select(row_number.alias(row_number_col), "*")
    )


def _keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )

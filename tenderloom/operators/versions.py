"""Build SCD Type 2 version history with validity periods from repeated publications of a record."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.text import concat_matching_labels
from tenderloom.operators.lookup import LookupTable
from tenderloom.session import rows_per_task
from tenderloom.storage.scratch import stage


def build_version_history(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that start a new version of their key, with `version_no`, `valid_to` and `changed_columns`.

    A row starts a version if it is the first for its key by `order_by` or differs from the previous row in a tracked
    column. The first `order_by` column is the valid-from time. Hot keys, which have too many rows for one task, are
    range-partitioned into time slices to handle the skew.
    """
    max_rows = rows_per_task(df.sparkSession)
    hot_keys = LookupTable(df.groupBy(key).count().filter(F.col("count") > max_rows))
    if not hot_keys.row_count:
        return _build_unsliced_history(df, key, order_by, tracked_cols)
    num_slices = math.ceil(hot_keys.frame.agg(F.sum("count")).first()[0] / max_rows)
    regular_history = _build_unsliced_history(
        hot_keys.join(df, [key], "left_anti"), key, order_by, tracked_cols
    )
    hot_key_history = _build_sliced_history(
        hot_keys.join(df, [key], "left_semi").distinct(),
        key,
        order_by,
        tracked_cols,
        num_slices,
    )
    return regular_history.union(hot_key_history.select(*regular_history.columns))


def _build_unsliced_history(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order_by)
    version_starts = _filter_version_starts(
        df, tracked_cols, F.lag(F.struct(*tracked_cols)).over(window)
    )
    return version_starts.withColumns(
        {
            "version_no": F.row_number().over(window).cast("bigint"),
            "valid_to": F.lead(order_by[0]).over(window),
        }
    )


def _build_sliced_history(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Build the history per slice, using one summary row per slice to carry state across slice boundaries."""
    sliced_df = stage(
        df.repartitionByRange(num_slices, key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = [key, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy("_slice")

    tracked_values = F.struct(*tracked_cols)
    last_per_slice = sliced_df.groupBy(*slice_key).agg(
        F.max_by(tracked_values, F.struct(*order_by)).alias("_last")
    )
    carryover_df = last_per_slice.select(
        *slice_key, F.lag("_last").over(key_window).alias("_carried")
    )
    previous_values = F.coalesce(F.lag(tracked_values).over(slice_window), "_carried")
    version_starts = stage(
        _filter_version_starts(
            sliced_df.join(carryover_df, slice_key), tracked_cols, previous_values
        )
    )

    slice_stats = version_starts.groupBy(*slice_key).agg(
        F.count("*").alias("_opened"), F.min(order_by[0]).alias("_first_time")
    )
    slice_boundaries = slice_stats.select(
        *slice_key,
        (F.sum("_opened").over(key_window) - F.col("_opened")).alias("_opened_before"),
        F.lead("_first_time").over(key_window).alias("_next_time"),
    )
    return version_starts.join(slice_boundaries, slice_key).withColumns(
        {
            "version_no": F.col("_opened_before") + F.row_number().over(slice_window),
            "valid_to": F.coalesce(
                F.lead(order_by[0]).over(slice_window), "_next_time"
            ),
        }
    )


def _filter_version_starts(
    df: DataFrame, tracked_cols: Sequence[str], previous_values: Column
) -> DataFrame:
    is_first = F.isnull("_previous")
    changed_cols = concat_matching_labels(
        {name: ~F.equal_null(name, f"_previous.{name}") for name in tracked_cols}
    )
    lagged_df = df.withColumn("_previous", previous_values)
    diff_df = lagged_df.withColumn(
        "changed_columns", F.when(is_first, "").otherwise(changed_cols)
    )
    return diff_df.filter(is_first | (F.col("changed_columns") != "")).drop("_previous")

"""Partition high-cardinality aggregations into tasks of bounded size.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. Narrow rows
compress so well that one task can hold gigabytes of groups. Here the partition count is based on row count instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName
from tenderloom.session import rows_per_task

SLICE = "_slice"

_KEY_BUCKETS = 4096
# Several keys just below the hot key threshold can share a task, so each may use only part of its capacity.
_LARGE_KEYS_PER_TASK = 4


class KeyWeights(NamedTuple):
    """Key skew statistics: the total row weight, whether any key is too hot for one slice, and a hot key predicate."""

    total: int
    any_hot: bool
    is_hot: Column


def repartition_into_slices(
    df: DataFrame, num_partitions: int, partition_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Hash-partition rows on `partition_by` (all columns by default), adding the partition ID as column `SLICE`.

    An aggregation that groups by this column needs no further shuffle and emits one row per task even for hot keys.
    """
    partition_id = F.pmod(
        F.xxhash64(*(partition_by or df.columns)), num_partitions
    ).cast("int")
    return df.withColumn(SLICE, partition_id).repartitionById(num_partitions, SLICE)


def compute_key_weights(df: DataFrame, key: str, weight: Column) -> KeyWeights:
    """Sum `weight` over all rows and detect hot values of `key` in a single pass.

    Weights are aggregated into a fixed number of hash buckets to bound the data collected to the driver. If a bucket
    is well above the minimum bucket weight, all its keys are treated as hot.
    """
    bucket = F.pmod(F.xxhash64(key), _KEY_BUCKETS)
    bucket_weights = dict(df.groupBy(bucket).agg(F.sum(weight)).collect())
    min_weight = min(
        bucket_weights.get(bucket_id, 0) for bucket_id in range(_KEY_BUCKETS)
    )
    hot_threshold = min_weight + rows_per_task(df.sparkSession) // _LARGE_KEYS_PER_TASK
    hot_buckets = [
        bucket_id
        for bucket_id, total in bucket_weights.items()
        if total > hot_threshold
    ]
    return KeyWeights(
        sum(bucket_weights.values()), bool(hot_buckets), bucket.isin(hot_buckets)
    )

"""Lookup joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tenderloom.session import get_broadcast_threshold, rows_per_task
from tenderloom.storage.scratch import stage_with_metrics

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
_BYTES_PER_FIELD = 16
_SAMPLES_PER_SALT = 30
_MAX_HOT_KEY_COPIES = 4096


class LookupTable:
    """A table that is materialized once and picks its join strategy from the size measured during the write.

    Up to `spark.tenderloom.broadcastBytes`, it is broadcast and the other side is not shuffled. Larger tables use a
    shuffle join, with each hot key salted across as many tasks as it needs.
    """

    def __init__(self, df: DataFrame) -> None:
        self.frame, metrics = stage_with_metrics(
            df, rows=F.count("*"), text=F.sum(_variable_width_bytes(df.schema))
        )
        self.row_count = metrics["rows"]
        self.byte_size = (metrics["text"] or 0) + self.row_count * len(
            self.frame.columns
        ) * _BYTES_PER_FIELD

    def fits_broadcast(self) -> bool:
        """Return whether the measured size is within the session's broadcast threshold."""
        return self.byte_size <= get_broadcast_threshold(self.frame.sparkSession)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to this table on `keys` using null-safe equality.

        `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Hot keys are salted by hashing the `spread_by` columns,
        which must distinguish rows with the same key. Pass a narrow row ID if available: the default, all columns,
        prevents column pruning.
        """
        if self.fits_broadcast():
            return null_safe_join(df, F.broadcast(self.frame), keys, how)
        return salted_join(
            df, self.frame, keys, how, rows_per_task(df.sparkSession), spread_by
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `LookupTable`."""
    return LookupTable(lookup_df).join(df, keys, how, spread_by)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int,
    spread_by: Sequence[str] = (),
    join: Callable[
        [DataFrame, DataFrame, Sequence[str], str], DataFrame
    ] = null_safe_join,
) -> DataFrame:
    """Run `join` as a shuffle join, salting each hot key into buckets of about `rows_per_salt` rows.

    Only lookup rows with hot keys are replicated. The salt is a row hash rather than a random number, so a retried
    task sends each row to the same partition.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = LookupTable(
        _estimate_salt_counts(df.select(key_hash.alias("_key_hash")), rows_per_salt)
    )
    if not hot_keys.row_count:
        return join(df, lookup_df.hint("merge"), keys, how)
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*(spread_by or df.columns))
    # Each hot key has more rows than this, so its replicas never outnumber its rows.
    num_replicas = min(_MAX_HOT_KEY_COPIES, rows_per_salt)

    def add_salt(
        side_df: DataFrame, distribution_hash: Column, salt: Column
    ) -> DataFrame:
        with_counts_df = _with_salt_counts(
            side_df.withColumn("_key_hash", key_hash),
            hot_keys,
            distribution_hash,
            num_replicas,
        )
        return with_counts_df.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, row_hash, F.pmod(row_hash, num_salts))
    replicated_df = add_salt(
        lookup_df,
        F.xxhash64(*lookup_df.columns),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    return join(salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: LookupTable, distribution_hash: Column, num_replicas: int
) -> DataFrame:
    """Add `_salts`. If `hot_keys` cannot be broadcast, replicate it and pick a replica by `distribution_hash`."""
    if hot_keys.fits_broadcast():
        return df.join(F.broadcast(hot_keys.frame), "_key_hash", "left")
    replicated_df = hot_keys.frame.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    return df.withColumn("_copy", F.pmod(distribution_hash, num_replicas)).join(
        replicated_df.hint("merge"), ["_key_hash", "_copy"], "left"
    )


def _variable_width_bytes(schema: StructType) -> Column:
    variable_width_cols = (
        field.name for field in schema if not isinstance(field.dataType, _FIXED_WIDTH)
    )
    return F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in variable_width_cols))
    )


def _estimate_salt_counts(key_hashes_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the hot keys and the number of salts each one needs.

    Key frequencies are estimated from a sample. They affect only how work is distributed, not the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts")
    return (
        key_hashes_df.sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(num_salts)
        .filter(F.col("_salts") > 1)
    )

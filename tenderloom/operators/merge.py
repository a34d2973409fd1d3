"""Compute upserts against a keyed table so that only changed rows need to be stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.storage.scratch import stage_with_metrics
from tenderloom.storage.store import RowFilter, Store


def stage_with_key_filter(
    incoming_df: DataFrame, key: str
) -> tuple[DataFrame, RowFilter]:
    """Stage the incoming rows and return them with a function that filters a stored table to their keys.

    The key range predicate enables Parquet file skipping. Small key sets are broadcast, so the semi join avoids a shuffle.
    """
    staged_df, key_bounds = stage_with_metrics(
        incoming_df, low=F.min(key), high=F.max(key)
    )
    in_range = F.col(key).between(F.lit(key_bounds["low"]), F.lit(key_bounds["high"]))
    return staged_df, lambda stored_df: stored_df.filter(in_range).join(
        staged_df.select(key), key, "left_semi"
    )


def get_upsert_rows(
    incoming_df: DataFrame, store: Store, table: str, key: str, update_condition: Column
) -> DataFrame:
    """Return the incoming rows to insert or update, with any existing row in the `replaced` struct.

    Both sides must have one row per key. `update_condition` may reference the incoming columns and `replaced`. Rows
    identical to the stored row are skipped, which makes the merge idempotent.
    """
    incoming_df, key_filter = stage_with_key_filter(incoming_df, key)
    existing_df = store.read(table, only=key_filter)
    row_struct = F.struct(*incoming_df.columns)
    joined_df = incoming_df.join(
        existing_df.select(key, row_struct.alias("replaced")), key, "left"
    )
    return joined_df.filter(
        F.isnull("replaced") | (update_condition & (row_struct != F.col("replaced")))
    )


def to_signed_deltas(upserts_df: DataFrame) -> DataFrame:
    """Convert `get_upsert_rows` output to deltas for incremental sums: `sign` is 1 if upserted, -1 if replaced."""
    added_df = upserts_df.drop("replaced").withColumn("sign", F.lit(1))
    removed_df = upserts_df.filter(F.isnotnull("replaced")).select(
        "replaced.*", F.lit(-1).alias("sign")
    )
    return added_df.unionByName(removed_df)

"""Queries that report the result of each cleaning step on the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.cleaning import garbled_text, quarantine, torn_records, types
from tenderloom.sources.tables import read_rows, read_rows_repartitioned
from tenderloom.storage.store import Store


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed dates, price, duration and flag, and the columns that failed to parse."""
    return types.cast_columns(
        read_rows(spark, data_dir).select(
            "src_ord", "idcontrato", *types.DEFAULT_PARSERS
        )
    )


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and repaired value of every cell that contains mojibake."""
    return garbled_text.garbled_cells(read_rows_repartitioned(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined rows to separate tables, and return the quarantined rows with their reasons."""
    store = Store.scratch(spark, "screening")
    quarantine.store_screened(read_rows(spark, data_dir), store)
    return store.read("quarantined").select("src_ord", "idcontrato", "reasons")


def rejoin_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble and return the records that were split across rows by line breaks."""
    return torn_records.rejoin(read_rows(spark, data_dir))

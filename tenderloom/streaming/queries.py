"""Run the streaming jobs over a data folder. Each query processes all available input and returns its stored table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tenderloom.sources.tables import stream_table
from tenderloom.storage.store import Store
from tenderloom.streaming import cards, contracts, ingest
from tenderloom.streaming.sinks import run_available_now


def stream_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files as a stream and return each record's route: accepted, quarantined or skipped."""
    store = Store.scratch(spark, "ingested")
    run_available_now(
        ingest.ingest_files(stream_table(spark, data_dir, "extract_files"), store)
    )
    records_df = reduce(DataFrame.union, map(store.read, ingest.ROUTES))
    return records_df.select(
        "file_id", "record_no", "field_count", "idcontrato", "objectocontrato", "route"
    )


def stream_first_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming rows, keeping each contract's first row in file order."""
    store = Store.scratch(spark, "first-contracts")
    run_available_now(
        contracts.maintain_first_contracts(
            stream_table(spark, data_dir, "contract_rows"), store
        )
    )
    return contracts.counted_contracts(store)


def stream_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly KPI cards for total value, active buyers and average value."""
    store = Store.scratch(spark, "cards")
    run_available_now(
        cards.maintain_cards(stream_table(spark, data_dir, "contract_rows"), store)
    )
    return store.read(cards.CARDS)


def stream_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to places as rows stream in."""
    store = Store.scratch(spark, "place-keys")
    run_available_now(
        contracts.maintain_place_keys(
            stream_table(spark, data_dir, "contract_rows"), store
        )
    )
    return store.read(contracts.PLACES)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows over sliding seven-day windows of arrival time."""
    store = Store.scratch(spark, "quality")
    run_available_now(
        ingest.monitor_quality(stream_table(spark, data_dir, "contract_rows"), store)
    )
    return store.read(ingest.WINDOWS)


def stream_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming corrections to original records received up to 30 days earlier and compute the price change."""
    rows_df, updates_df = (
        stream_table(spark, data_dir, name)
        for name in ("contract_rows", "contract_updates")
    )
    store = Store.scratch(spark, "matches")
    run_available_now(contracts.match_updates(rows_df, updates_df, store))
    return store.read(contracts.MATCHES)

"""Ingest source text files as they arrive and monitor the feed's data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tenderloom.functions.records import TAB_AUTODETECT, Dialect
from tenderloom.functions.values import as_flag, as_price, is_contract_id
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources.delimited import (
    split_records,
    repartition_by_block,
    with_fields,
)
from tenderloom.storage.store import Upsert, Store, Writer
from tenderloom.streaming.sinks import commit_each_batch

ROUTES = ("accepted", "quarantined", "skipped")
WINDOWS = "quality_windows"


def route_records(files: DataFrame, dialect: Dialect = TAB_AUTODETECT) -> DataFrame:
    """Parse each record into fields and assign its `route`. Records that are not accepted retain their raw text."""
    records_df = repartition_by_block(split_records(files, dialect)).drop("block")
    parsed_df = with_fields(
        records_df.withColumn("field_count", dialect.field_count("record")), dialect
    )
    has_extra_fields = F.col("field_count") > len(SOURCE_COLUMNS)
    is_complete = is_contract_id("idcontrato") & F.isnotnull("procedimentocentralizado")
    route = (
        F.when(has_extra_fields, "skipped")
        .when(is_complete, "accepted")
        .otherwise("quarantined")
    )
    return parsed_df.withColumn("route", route).withColumn(
        "record", F.when(F.col("route") != "accepted", F.col("record"))
    )


def ingest_files(
    files: DataFrame, store: Store, dialect: Dialect = TAB_AUTODETECT
) -> DataStreamWriter:
    """Append each record exactly once to the table for its route: `accepted`, `quarantined` or `skipped`."""

    def write_by_route(batch_df: DataFrame, write: Writer) -> None:
        routed_df = route_records(batch_df, dialect).persist()
        try:
            write(
                {
                    route: Upsert(routed_df.filter(F.col("route") == route))
                    for route in ROUTES
                }
            )
        finally:
            routed_df.unpersist()

    return commit_each_batch(files, store, write_by_route)


def monitor_quality(rows: DataFrame, store: Store, days: int = 7) -> DataStreamWriter:
    """Count rows and invalid IDs, prices and flags over sliding windows of `days` days, starting at each midnight.

    The streaming state is one row per arrival date. Daily counts are rolled up into windows afterwards, which avoids
    replicating each input row per window.
    """
    metrics = {
        "row_count": F.count("*"),
        "bad_ids": F.count_if(~is_contract_id("idcontrato")),
        "bad_prices": F.count_if(as_price("precocontratual").isNull()),
        "bad_flags": F.count_if(as_flag("procedimentocentralizado").isNull()),
    }
    by_day = rows.groupBy(F.to_date("received_at").alias("day"))
    daily_df = by_day.agg(*(metric.alias(name) for name, metric in metrics.items()))

    def write_windows(all_days_df: DataFrame, write: Writer) -> None:
        exploded_df = all_days_df.withColumn(
            "lead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        by_window = exploded_df.groupBy(F.date_sub("day", "lead").alias("window_start"))
        write({WINDOWS: by_window.agg(*(F.sum(name).alias(name) for name in metrics))})

    return commit_each_batch(daily_df, store, write_windows).outputMode("complete")

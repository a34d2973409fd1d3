"""Consolidation of deliveries sent as a text file, a workbook or both into a single extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.records import TAB_AUTODETECT
from tenderloom.jobs.extract_load import ROWS_TABLE
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.sources.delimited import (
    split_records,
    number_valid_records,
    with_fields,
)
from tenderloom.sources.workbooks import read_sheets, get_sheet_rows, unreadable_files
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

FALLBACKS_TABLE = "fallbacks"


def consolidate(text_files: DataFrame, workbook_files: DataFrame, store: Store) -> None:
    """Overwrite the `rows` table with each delivery's workbook records, falling back to its text file if there are none.

    A delivery is identified by `file_id`. Workbooks are preferred because they have no split records or mojibake.
    Rows are numbered by `file_id` and position, and include their `source_form`. The `fallbacks` table lists every
    delivery not loaded from a workbook, with its `outcome` ('text' or 'no_records') and its `workbook` status
    ('absent', 'unreadable' or 'empty').
    """
    sheets_df = stage(read_sheets(workbook_files))
    workbook_records_df = get_sheet_rows(sheets_df).withColumnRenamed(
        "sheet_row", "record_no"
    )
    loaded_workbook_ids = LookupTable(workbook_records_df.select("file_id").distinct())
    fallback_files_df = loaded_workbook_ids.join(text_files, ["file_id"], "left_anti")
    text_records_df = split_records(fallback_files_df, TAB_AUTODETECT).filter(
        TAB_AUTODETECT.field_count("record") <= len(SOURCE_COLUMNS)
    )
    numbered_df = number_valid_records(
        workbook_records_df.unionByName(
            with_fields(text_records_df, TAB_AUTODETECT).drop("record")
        ),
        F.lit(True),
    )

    def select_metadata(files_df: DataFrame, source_format: str) -> DataFrame:
        return files_df.select(
            "file_id", "received_at", F.lit(source_format).alias("source_form")
        )

    workbook_metadata_df = select_metadata(
        loaded_workbook_ids.join(workbook_files, ["file_id"], "left_semi"), "workbook"
    )
    enriched_df = lookup(
        numbered_df,
        workbook_metadata_df.union(select_metadata(fallback_files_df, "text")),
        ["file_id"],
        spread_by=["row_no"],
    )
    rows_df = enriched_df.select(
        F.col("row_no").alias("src_ord"),
        "received_at",
        *SOURCE_COLUMNS,
        "file_id",
        "source_form"
    )
    with store.transaction() as write:
        formats_df = (
            write({ROWS_TABLE: rows_df})[ROWS_TABLE]
            .select("file_id", "source_form")
            .distinct()
        )
        write(
            {
                FALLBACKS_TABLE: _find_fallbacks(
                    text_files, workbook_files, unreadable_files(sheets_df), formats_df
                )
            }
        )


def _find_fallbacks(
    text_files: DataFrame,
    workbook_files: DataFrame,
    unreadable_df: DataFrame,
    formats_df: DataFrame,
) -> DataFrame:
    workbook_status = (
        F.when(F.isnotnull("problem"), "unreadable")
        .otherwise("empty")
        .alias("workbook")
    )
    workbooks_df = (
        workbook_files.select("file_id")
        .join(unreadable_df, "file_id", "left")
        .select("file_id", workbook_status)
    )
    deliveries_df = (
        text_files.select("file_id")
        .join(workbooks_df, "file_id", "full")
        .join(formats_df, "file_id", "left")
    )
    fallbacks_df = deliveries_df.fillna(
        {"source_form": "no_records", "workbook": "absent"}
    ).filter("source_form <> 'workbook'")
    return fallbacks_df.select(
        "file_id", F.col("source_form").alias("outcome"), "workbook"
    )

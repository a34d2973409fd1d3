"""Load files with differing layouts by matching columns on their header names."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.records import TAB_LATIN_1, Dialect
from tenderloom.jobs.extract_load import ROWS_TABLE
from tenderloom.layout import HEADER_NAMES, SOURCE_COLUMNS
from tenderloom.operators.lookup import lookup
from tenderloom.sources.delimited import split_records, scan_records
from tenderloom.sources.folders import Folder, format_file_names
from tenderloom.sources.headers import infer_file_layouts, align_columns_by_name
from tenderloom.sources.workbooks import read_sheet_fields, get_sheet_rows
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = "refused"


def load_folder_by_header(
    input_folder: str, store: Store, dialect: Dialect = TAB_LATIN_1
) -> None:
    """Load a folder of text files and `.xlsx` workbooks into `rows`, matching columns by header name.

    Files with missing columns are rejected and listed in `refused` with the missing names. So are empty, hidden and
    corrupt files, whose headers cannot be read. All headers are validated before anything is stored.
    """
    folder = Folder(store.spark, input_folder)
    is_workbook = F.lower("file_name").endswith(".xlsx")
    records = _parse_fields(
        scan_records(folder, dialect, with_headers=True, only=~is_workbook), dialect
    )
    if folder.has_files(is_workbook):
        sheets = stage(get_sheet_rows(read_sheet_fields(folder.files(is_workbook))))
        sheet_records = sheets.select(
            "file_id", (F.col("sheet_row") - 1).alias("record_no"), "fields"
        )
        records = records.unionByName(sheet_records, allowMissingColumns=True)
    excluded_files = folder.report_left_out().withColumn(
        "missing", F.lit(list(HEADER_NAMES))
    )
    _load(folder.listing.frame, records, store, excluded_files)


def load_by_header(
    files: DataFrame, store: Store, dialect: Dialect = TAB_LATIN_1
) -> None:
    """Load a DataFrame of text files, matching columns by header name. See `load_folder_by_header`."""
    _load(
        files,
        _parse_fields(split_records(files, dialect, with_headers=True), dialect),
        store,
    )


def build_load_report(store: Store) -> DataFrame:
    """Return all loaded rows, plus one row per rejected file with `record_no` 0 and a `missing_names` count."""
    rows = store.read(ROWS_TABLE).selectExpr(
        "file_id", "record_no", "0L AS missing_names", *SOURCE_COLUMNS
    )
    rejected_files = store.read(REJECTED_FILES_TABLE).selectExpr(
        "file_id", "0L AS record_no", "bigint(size(missing)) AS missing_names"
    )
    return rows.unionByName(rejected_files, allowMissingColumns=True)


def _parse_fields(records: DataFrame, dialect: Dialect) -> DataFrame:
    fields = {
        "fields": dialect.fields("record"),
        "field_count": dialect.field_count("record"),
    }
    return records.withColumns(fields).drop("record")


def _load(
    files: DataFrame,
    records: DataFrame,
    store: Store,
    excluded_files: DataFrame | None = None,
) -> None:
    layouts = infer_file_layouts(files, records)
    incomplete_layouts = layouts.frame.filter(F.size("missing") > 0).select(
        "file_id", "missing"
    )
    rejected_files = files.select("file_id", "file_name").join(
        incomplete_layouts, "file_id"
    )
    if excluded_files is not None:
        rejected_files = rejected_files.unionByName(
            excluded_files, allowMissingColumns=True
        )
    timestamped_rows = lookup(
        align_columns_by_name(records, layouts),
        files.select("file_id", "received_at"),
        ["file_id"],
    )
    order_columns = (F.col("row_no").alias("src_ord"), "received_at")
    rows = timestamped_rows.select(
        *order_columns,
        *SOURCE_COLUMNS,
        "file_id",
        F.col("no_in_file").alias("record_no"),
    )
    store.commit({ROWS_TABLE: rows, REJECTED_FILES_TABLE: rejected_files})
    if file_names := format_file_names(store.read(REJECTED_FILES_TABLE)):
        log.warning("Files that lack columns were refused: %s", file_names)

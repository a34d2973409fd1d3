"""Validate input file headers and resolve columns by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.records import Dialect
from tenderloom.layout import HEADER_NAMES, SOURCE_COLUMNS
from tenderloom.operators.lookup import LookupTable
from tenderloom.sources.delimited import (
    WHOLE_FILE_BYTES,
    number_valid_records,
    scan_records,
)
from tenderloom.sources.folders import Folder, format_file_names
from tenderloom.sources.workbooks import read_sheet_fields


class LayoutError(ValueError):
    """Raised when the input does not have the tables or columns that the job expects."""


def read_validated_records(
    folder: Folder,
    dialect: Dialect,
    expected_columns: Column | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder's records after checking that every header lists `expected_columns` in order, ignoring case.

    `expected_columns` is an array that may depend on `file_name` and defaults to the source columns. Files for which
    it is null are skipped. Any mismatch, such as swapped columns or a non-text file, raises `LayoutError` eagerly.
    """
    expected_columns = (
        F.lit(list(SOURCE_COLUMNS)) if expected_columns is None else expected_columns
    )
    records_df = scan_records(
        folder,
        dialect,
        whole_file_bytes,
        with_headers=True,
        only=F.isnotnull(expected_columns),
    )
    headers_df = records_df.filter(F.col("record_no") == 0).select(
        "file_id", dialect.texts(F.lower("record")).alias("names")
    )
    files_df = folder.listing.frame.filter(F.isnotnull(expected_columns)).join(
        headers_df, "file_id", "left"
    )
    _raise_on_invalid_headers(
        files_df.filter(~F.col("names").eqNullSafe(expected_columns))
    )
    return records_df.filter(F.col("record_no") > 0)


def validate_workbook_headers(files_df: DataFrame) -> DataFrame:
    """Return the input if every readable workbook starts with the source columns in order, or raise `LayoutError`."""
    headers_df = files_df.select("file_id", "file_name").join(
        read_sheet_fields(files_df, last_row=1), "file_id", "left"
    )
    names = F.transform(F.slice("fields", 1, len(SOURCE_COLUMNS)), F.lower)
    _raise_on_invalid_headers(
        headers_df.filter(
            F.isnull("problem") & ~names.eqNullSafe(F.lit(list(SOURCE_COLUMNS)))
        )
    )
    return files_df


def infer_file_layouts(files_df: DataFrame, records_df: DataFrame) -> LookupTable:
    """Build a lookup from `file_id` to header `width`, source column `positions` and `missing` column names.

    `records_df` must have a `fields` column, with headers as record 0. Each column resolves to the first header field
    that matches its name exactly.
    """
    headers_df = files_df.select("file_id").join(
        records_df.filter(F.col("record_no") == 0), "file_id", "left"
    )
    fields = F.coalesce("fields", F.array().cast("array<string>"))
    names = F.lit(list(HEADER_NAMES))
    positions = F.transform(
        names, lambda name: F.array_position(fields, name).cast("int") - 1
    )
    layout = {
        "width": F.size(fields),
        "positions": positions,
        "missing": F.array_except(names, fields),
    }
    return LookupTable(
        headers_df.select(
            "file_id", *(value.alias(name) for name, value in layout.items())
        )
    )


def align_columns_by_name(records_df: DataFrame, layouts: LookupTable) -> DataFrame:
    """Select the source columns from files that have all of them, and number the rows with `number_valid_records`.

    Records whose `field_count` exceeds the header width are skipped, and shorter ones are padded with nulls.
    """
    joined_df = layouts.join(
        records_df.filter(F.col("record_no") > 0), ["file_id"], spread_by=["record_no"]
    )
    columns = (
        F.get("fields", F.col("positions")[index]).alias(name)
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    valid_df = joined_df.filter(
        (F.size("missing") == 0)
        & (F.coalesce("field_count", "width") <= F.col("width"))
    )
    return number_valid_records(
        valid_df.select("file_id", "record_no", *columns), F.lit(True)
    )


def _raise_on_invalid_headers(invalid_files_df: DataFrame) -> None:
    if file_names := format_file_names(invalid_files_df):
        raise LayoutError(
            f"The header does not list the expected columns in their order in {file_names}"
        )

"""Record-level reconciliation of each delivery's text file and workbook, ignoring row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.records import TAB_AUTODETECT
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources.delimited import split_records, parse_valid_rows
from tenderloom.sources.workbooks import read_sheets, get_sheet_rows

_COUNT_COLUMNS = ("in_both", "only_text", "only_workbook")


def compare_extracts(text_df: DataFrame, workbook_df: DataFrame) -> DataFrame:
    """For each distinct record per `file_id`, count its occurrences in both formats and in only one.

    A single aggregation replaces the three needed for an intersection and two differences.
    """
    record_cols = ("file_id", *SOURCE_COLUMNS)
    tagged_df = text_df.select(*record_cols, F.lit(True).alias("is_text")).union(
        workbook_df.select(*record_cols, F.lit(False))
    )
    text_count = F.count_if("is_text")
    workbook_count = F.count_if(~F.col("is_text"))
    matched_count = F.least(text_count, workbook_count)
    return tagged_df.groupBy(*record_cols).agg(
        matched_count.alias("in_both"),
        (text_count - matched_count).alias("only_text"),
        (workbook_count - matched_count).alias("only_workbook"),
    )


def compare_deliveries(text_files: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Report which formats were received for each delivery, with matched and unmatched record counts."""
    combined_df = _compare_file_records(text_files, workbook_files).select(
        "file_id", *_COUNT_COLUMNS
    )
    for flag_col, files_df in (
        ("has_text", text_files),
        ("has_workbook", workbook_files),
    ):
        combined_df = combined_df.unionByName(
            files_df.select("file_id", F.lit(True).alias(flag_col)),
            allowMissingColumns=True,
        )
    return combined_df.groupBy("file_id").agg(
        *(
            (F.count(flag_col) > 0).alias(flag_col)
            for flag_col in ("has_text", "has_workbook")
        ),
        *(
            F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
            for count_col in _COUNT_COLUMNS
        ),
    )


def find_mismatched_records(
    text_files: DataFrame, workbook_files: DataFrame
) -> DataFrame:
    """Return records that occur more often in one format, with that format (`side`) and the difference (`surplus`)."""
    side = F.when(F.col("only_text") > 0, "text").otherwise("workbook")
    unmatched_count = F.col("only_text") + F.col("only_workbook")
    mismatched_df = _compare_file_records(text_files, workbook_files).filter(
        unmatched_count > 0
    )
    return mismatched_df.select(
        "file_id", side.alias("side"), unmatched_count.alias("surplus"), *SOURCE_COLUMNS
    )


def _compare_file_records(
    text_files: DataFrame, workbook_files: DataFrame
) -> DataFrame:
    text_df = parse_valid_rows(split_records(text_files, TAB_AUTODETECT))
    return compare_extracts(text_df, get_sheet_rows(read_sheets(workbook_files)))

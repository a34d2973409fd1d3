"""Queries that read and inspect the delivered files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.deliveries import inspection, reconciliation
from tenderloom.operators.first_rows import get_top_rows
from tenderloom.sources import delimited, workbooks
from tenderloom.sources.tables import read_rows, read_table


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all text files into one ordered table, skipping records with too many fields and padding short ones."""
    return delimited.parse_numbered_rows(_read_text_records(spark, data_dir))


def skipped_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records skipped for having too many fields, with their source file, for reporting to the sender."""
    return delimited.get_skipped_records(_read_text_records(spark, data_dir))


def audit_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text file's detected encoding, malformed record counts, and whether it duplicates an earlier file."""
    return inspection.audit_files(read_table(spark, data_dir, "extract_files"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each text file and flag schema drift between files."""
    return inspection.infer_schemas(
        delimited.parse_valid_rows(_read_text_records(spark, data_dir))
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every readable workbook into one table, with cells as strings."""
    return workbooks.get_sheet_rows(
        workbooks.read_sheets(read_table(spark, data_dir, "workbook_files"))
    )


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrupt workbooks that yield no rows, with the error for each."""
    return workbooks.unreadable_files(
        workbooks.read_sheets(read_table(spark, data_dir, "workbook_files"))
    )


def compare_text_and_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's records found in both formats, only in the text file, and only in the workbook."""
    return reconciliation.compare_deliveries(
        *_read_text_and_workbook_files(spark, data_dir)
    )


def differing_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that differ between a delivery's text file and workbook, labelled by side."""
    return reconciliation.find_mismatched_records(
        *_read_text_and_workbook_files(spark, data_dir)
    )


def preview_first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows of the extract in file order."""
    return get_top_rows(
        read_rows(spark, data_dir).drop("received_at"), ["src_ord"], count
    )


def _read_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.split_records(read_table(spark, data_dir, "extract_files"))


def _read_text_and_workbook_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "extract_files"), read_table(
        spark, data_dir, "workbook_files"
    )

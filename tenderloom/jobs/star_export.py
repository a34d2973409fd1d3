"""Main job: read delimited extract files and export the eight star schema tables as CSV."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenderloom.functions.encoding import UTF_8
from tenderloom.functions.records import TAB_LATIN_1, Dialect
from tenderloom.plans.model import FACT
from tenderloom.plans.star import build_star
from tenderloom.sources.delimited import parse_numbered_rows, scan_records
from tenderloom.sources.folders import Folder
from tenderloom.sources.headers import read_validated_records
from tenderloom.storage.csv_export import SEPARATOR, write_csv_tables
from tenderloom.storage.scratch import stage_with_metrics

log = logging.getLogger(__name__)

EXPORT_DIALECT = Dialect(SEPARATOR, UTF_8)


class ExportReport(NamedTuple):
    """Counts of source rows read and fact rows written."""

    rows_read: int
    fact_rows: int


def export_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    dialect: Dialect = TAB_LATIN_1,
) -> ExportReport:
    """Normalise a folder's extract files in path order and export the star schema.

    The job fails if a header does not list the source columns in order, leaving any previous export intact.
    """
    folder = Folder(spark, input_folder)
    folder.report_left_out()
    return export_star(read_validated_records(folder, dialect), output_folder, dialect)


def export_star(
    records: DataFrame, output_folder: str, dialect: Dialect = TAB_LATIN_1
) -> ExportReport:
    """Normalise delimited records and export the star schema, overwriting any previous export.

    All input is read before the first table is written, so unreadable input leaves the output untouched.
    """
    numbered_rows = parse_numbered_rows(records, dialect).withColumnRenamed(
        "row_no", "src_ord"
    )
    rows, input_metrics = stage_with_metrics(numbered_rows, rows=F.count("*"))
    tables = build_star(rows)
    fact_observation = Observation()
    tables[FACT.name] = tables[FACT.name].observe(
        fact_observation, F.count("*").alias("rows")
    )
    write_csv_tables(records.sparkSession, tables, output_folder)
    report = ExportReport(input_metrics["rows"], fact_observation.get["rows"])
    log.info("Read %d rows and wrote %d facts to %s", *report, output_folder)
    return report


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's raw data records as `table_name` and `record_text`."""
    files = Folder(spark, folder, "part-*.csv")
    records = files.listing.join(scan_records(files, EXPORT_DIALECT), ["file_id"])
    table_name = F.substring_index(F.substring_index("file_name", "/", -2), "/", 1)
    return records.select(
        table_name.alias("table_name"), F.col("record").alias("record_text")
    )

"""Load Excel extracts into a flat contract table, three dimension tables and a bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import code_of
from tenderloom.layout import MISSING_KEY
from tenderloom.operators.first_rows import get_top_rows
from tenderloom.plans.model import BUYER, CPV, SUPPLIER, SUPPLIER_BRIDGE
from tenderloom.plans.star import get_first_name_per_code, flatten
from tenderloom.sources.folders import Folder
from tenderloom.sources.headers import validate_workbook_headers
from tenderloom.sources.workbooks import (
    WORKBOOK_GLOB,
    read_sheets,
    get_sheet_rows,
    unreadable_files,
)
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

FLAT_CONTRACTS_TABLE = "flat_contracts"
UNREADABLE_FILES_TABLE = "unreadable_files"
PREVIEW_ROWS = 5


def split_folder(folder: str, store: Store) -> dict[str, DataFrame]:
    """Split a folder's `.xlsx` files, in path order, into a flat table and its dimension and bridge tables.

    The job fails before anything is stored if a workbook's header does not list the source columns in order.
    """
    workbooks = Folder(store.spark, folder, WORKBOOK_GLOB)
    workbooks.report_left_out()
    return split_workbooks(validate_workbook_headers(workbooks.files()), store)


def split_workbooks(files: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Store the flat model and the list of unreadable files, and return the first rows of each model table."""
    sheets = stage(read_sheets(files))
    tables = _build_flat_model(get_sheet_rows(sheets))
    unreadable = files.select("file_id", "file_name").join(
        unreadable_files(sheets), "file_id"
    )
    store.commit(
        {
            **{name: table.drop("position") for name, table in tables.items()},
            UNREADABLE_FILES_TABLE: unreadable,
        }
    )
    return {
        name: get_top_rows(table, ["position"], PREVIEW_ROWS).drop("position")
        for name, table in tables.items()
    }


def _build_flat_model(rows: DataFrame) -> dict[str, DataFrame]:
    """Build the five model tables, with the `position` of each row's first occurrence.

    A missing buyer, category or place defaults to the 'nan' member. Rows without suppliers produce no bridge rows.
    """
    filled = rows.fillna(MISSING_KEY, ["adjudicante", "cpv", "localexecucao"])
    rows_with_position = filled.withColumn("position", F.struct("file_id", "sheet_row"))
    rows_with_suppliers = rows_with_position.filter(F.isnotnull("adjudicatarios"))
    bridge_groups = rows_with_suppliers.groupBy(
        "idcontrato", code_of("adjudicatarios").alias("idadjudicatario")
    )
    return {
        FLAT_CONTRACTS_TABLE: flatten(
            rows_with_position, ["file_id", "sheet_row", "position"]
        ),
        BUYER.name: get_first_name_per_code(
            rows_with_position, "adjudicante", BUYER, "position"
        ),
        CPV.name: get_first_name_per_code(rows_with_position, "cpv", CPV, "position"),
        SUPPLIER.name: get_first_name_per_code(
            rows_with_suppliers, "adjudicatarios", SUPPLIER, "position"
        ),
        SUPPLIER_BRIDGE.name: bridge_groups.agg(F.min("position").alias("position")),
    }

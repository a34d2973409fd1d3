"""Load and repair extracts to produce the Parquet input for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.cleaning.garbled_text import garbled_cells, repair_text
from tenderloom.cleaning.torn_records import repair_split_records
from tenderloom.functions.records import TAB_LATIN_1, Dialect
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources.delimited import parse_numbered_rows, get_skipped_records
from tenderloom.sources.folders import Folder
from tenderloom.sources.headers import read_validated_records
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

ROWS_TABLE = "rows"
SKIPPED_TABLE = "skipped"
EXCLUDED_TABLE = "left_out"
MOJIBAKE_CELLS_TABLE = "garbled_cells"


def load_extracts(
    input_folder: str, store: Store, dialect: Dialect = TAB_LATIN_1
) -> None:
    """Load a folder of delimited files into `rows`, routing records with too many fields to `skipped`.

    Rows are numbered in file path order, and `received_at` is the file's modification time.
    A header mismatch fails the job before anything is stored. Empty and hidden files are listed in `left_out`.
    """
    folder = Folder(store.spark, input_folder)
    records = read_validated_records(folder, dialect)
    rows = folder.listing.join(parse_numbered_rows(records, dialect), ["file_id"])
    skipped = folder.listing.join(get_skipped_records(records, dialect), ["file_id"])
    store.commit(
        {
            ROWS_TABLE: rows.select(
                F.col("row_no").alias("src_ord"), "received_at", *SOURCE_COLUMNS
            ),
            SKIPPED_TABLE: skipped.select(
                "file_name", "record_no", "field_count", "record"
            ),
            EXCLUDED_TABLE: folder.report_left_out(),
        }
    )


def repair_rows(rows: DataFrame, store: Store) -> None:
    """Repair mojibake and split records, store the result as `rows`, and report the mojibake in `garbled_cells`.

    Text is repaired first because a continuation row is detected by its flag, which may itself contain mojibake.
    """
    store.commit(
        {
            ROWS_TABLE: repair_split_records(stage(repair_text(rows))),
            MOJIBAKE_CELLS_TABLE: garbled_cells(rows),
        }
    )

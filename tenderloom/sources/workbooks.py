"""Read Excel workbooks into rows of strings."""

import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, takewhile
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderloom.layout import MISSING_TOKENS, SOURCE_COLUMNS
from tenderloom.sources.tables import ensure_parallelism
from tenderloom.sources.xlsx import Sheet

Cells = dict[int, str]

WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"

_LEADING_FIELDS = {
    "file_id": pa.int64(),
    "sheet_row": pa.int64(),
    "problem": pa.string(),
}
_ROWS_PER_BATCH = 10_000
_MISSING = frozenset(MISSING_TOKENS)

# Errors raised by truncated, encrypted or malformed workbooks. Any other error, such as out of memory, fails the task.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    OSError,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_sheets(
    files_df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, sheet: int = 0
) -> DataFrame:
    """Read one sheet of each workbook in `file_bytes`. Split the result with `get_sheet_rows` and `unreadable_files`.

    Workbooks are read in parallel, each in one task; the format limits a sheet to about a million rows.
    """
    fields = dict.fromkeys(columns, pa.string())
    return _read_workbooks(
        files_df,
        sheet,
        range(2, sys.maxsize),
        fields,
        lambda cells: _get_cell_values(cells, len(columns)),
    )


def read_sheet_fields(
    files_df: DataFrame, sheet: int = 0, last_row: int = sys.maxsize
) -> DataFrame:
    """Like `read_sheets`, but read from the header through `last_row` and put each row's cells in a `fields` array."""
    fields = {"fields": pa.list_(pa.string())}
    return _read_workbooks(
        files_df,
        sheet,
        range(1, last_row + 1),
        fields,
        lambda cells: [_get_cell_values(cells, max(cells) + 1)],
    )


def get_sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of readable workbooks, with `file_id`, `sheet_row` and the columns as strings."""
    return sheets_df.where(F.isnull("problem")).drop("problem")


def unreadable_files(sheets_df: DataFrame) -> DataFrame:
    """Return `file_id` and `problem` for files that could not be fully read and so produced no rows."""
    return sheets_df.where(F.isnotnull("problem")).select("file_id", "problem")


def _read_workbooks(
    files_df: DataFrame,
    sheet: int,
    row_range: range,
    fields: dict[str, pa.DataType],
    get_values: Callable[[Cells], list],
) -> DataFrame:
    schema = pa.schema(_LEADING_FIELDS | fields)

    def read_workbook(file_id: int, content: bytes) -> list[pa.RecordBatch]:
        """Return all rows, or a single error row. A file that fails midway must not produce partial results."""
        try:
            raw_rows = takewhile(
                lambda row: row[0] < row_range.stop, Sheet(content, sheet).rows()
            )
            rows = (
                (file_id, row_no, None, *get_values(cells))
                for row_no, cells in raw_rows
                if row_no in row_range and cells
            )
            chunks = batched(rows, _ROWS_PER_BATCH)
            return [
                pa.record_batch([*zip(*chunk, strict=True)], schema=schema)
                for chunk in chunks
            ]
        except _CORRUPT_FILE_ERRORS as error:
            return [
                pa.RecordBatch.from_pylist(
                    [{"file_id": file_id, "problem": repr(error)}], schema
                )
            ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["file_bytes"], strict=True
            ):
                yield from read_workbook(file_id, content.as_py())

    return ensure_parallelism(
        files_df.select("file_id", "file_bytes"), "file_id"
    ).mapInArrow(read_partition, from_arrow_schema(schema))


def _get_cell_values(cells: Cells, num_columns: int) -> list[str | None]:
    return [
        None if text in _MISSING else text
        for text in map(cells.get, range(num_columns))
    ]

"""Detect and repair mojibake caused by decoding UTF-8 as Latin-1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenderloom.functions.encoding import is_mojibake, ungarble
from tenderloom.layout import SOURCE_COLUMNS


def repair_text(rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Return all rows with mojibake repaired in `columns`. The operation is idempotent."""
    return rows.withColumns({name: ungarble(name) for name in columns})


def garbled_cells(
    rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return one row per cell that `repair_text` would change: `src_ord`, `column_name`, `original` and `repaired`."""
    cells = rows.unpivot("src_ord", list(columns), "column_name", "original")
    return cells.filter(is_mojibake("original")).withColumn(
        "repaired", ungarble("original")
    )

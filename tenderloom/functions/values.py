"""Strict parsers for typed values. Each returns null for invalid input and never fails a job.

Spark's casts trim, round and accept partial dates, which would hide malformed data, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, as_column, fully_matches
from tenderloom.layout import NO, YES

PRICE_TYPE = "decimal(18,2)"

# Accepted formats for each value type.
CONTRACT_ID_PATTERN = "[1-9][0-9]*"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PRICE_PATTERN = "-?[0-9]{1,16}(?:[.,][0-9]{1,2})?"
WHOLE_NUMBER_PATTERN = "-?[0-9]{1,18}(?:[.]0+)?"


def is_contract_id(cell: ColumnOrName) -> Column:
    """Check whether the cell is a valid contract id: digits without a leading zero. Return false for null."""
    return F.isnotnull(cell) & fully_matches(cell, CONTRACT_ID_PATTERN)


def as_date(cell: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(fully_matches(cell, DATE_PATTERN), as_column(cell).try_cast("date"))


def as_price(cell: ColumnOrName) -> Column:
    """Parse an amount with up to two decimal places and a point or comma as the decimal separator."""
    normalised = F.replace(cell, F.lit(","), F.lit("."))
    return F.when(fully_matches(cell, PRICE_PATTERN), normalised.try_cast(PRICE_TYPE))


def as_whole_number(cell: ColumnOrName) -> Column:
    """Parse an integer, also accepting the `30.0` format that spreadsheets export."""
    return F.when(
        fully_matches(cell, WHOLE_NUMBER_PATTERN),
        F.substring_index(cell, ".", 1).try_cast("bigint"),
    )


def as_flag(cell: ColumnOrName, *, yes: str = YES, no: str = NO) -> Column:
    """Parse a boolean from an exact match of `yes` or `no`."""
    cell = as_column(cell)
    return F.when(cell == yes, True).when(cell == no, False)


def division_of(cpv: ColumnOrName) -> Column:
    """Extract a procurement category's division: the first two digits of its CPV code."""
    prefix = F.substring(cpv, 1, 2)
    return F.when(fully_matches(prefix, "[0-9]{2}"), prefix)


def to_cents(price: ColumnOrName) -> Column:
    """Convert a price to exact integer cents, preserving sort order."""
    return (as_column(price) * 100).cast("bigint")

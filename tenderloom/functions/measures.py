"""Aggregates and ratios shared by the reports. Money is summed as decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,2)"


def total(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum of the amounts, or 0 if there are none."""
    return F.coalesce(
        F.sum(as_column(amount).cast(TOTAL_TYPE)), F.lit(0).cast(TOTAL_TYPE)
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def trunc_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")

"""Cast the date, price, duration and flag columns, and report values that fail to parse."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import concat_matching_labels
from tenderloom.functions.values import as_date, as_flag, as_price, as_whole_number

ColumnParsers = Mapping[str, Callable[[str], Column]]

DEFAULT_PARSERS: ColumnParsers = {
    "datapublicacao": as_date,
    "datacelebracaocontrato": as_date,
    "precocontratual": as_price,
    "prazoexecucao": as_whole_number,
    "procedimentocentralizado": as_flag,
}


def typed_columns(parsers: ColumnParsers = DEFAULT_PARSERS) -> dict[str, Column]:
    """Return cast expressions by column name, for `DataFrame.withColumns`. Pass custom `parsers` for other formats."""
    return {name: parse(name) for name, parse in parsers.items()}


def cast_columns(
    rows: DataFrame, parsers: ColumnParsers = DEFAULT_PARSERS
) -> DataFrame:
    """Cast the columns and add `bad_columns`, which lists those whose non-empty value failed to parse."""
    parsed = rows.withColumns(
        {f"_typed_{name}": column for name, column in typed_columns(parsers).items()}
    )
    parse_failures = {
        name: (F.col(name) != "") & F.isnull(f"_typed_{name}") for name in parsers
    }
    output_columns = (
        F.col(f"_typed_{name}").alias(name) if name in parsers else name
        for name in rows.columns
    )
    return parsed.select(
        *output_columns, concat_matching_labels(parse_failures).alias("bad_columns")
    )


def unreadable_values(
    rows: DataFrame, parsers: ColumnParsers = DEFAULT_PARSERS
) -> DataFrame:
    """Return one row per non-empty cell that fails to parse: `src_ord`, `idcontrato`, `column_name`, `value`."""
    unparsed = [
        F.when(column.isNull(), F.col(name)).alias(name)
        for name, column in typed_columns(parsers).items()
    ]
    cells = rows.select("src_ord", "idcontrato", *unparsed).unpivot(
        ["src_ord", "idcontrato"], None, "column_name", "value"
    )
    return cells.filter(F.col("value") != "")

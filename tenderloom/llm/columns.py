"""Column expressions and pass-through column helpers shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols`, plus every column under a `carried` alias that cannot collide with working columns."""
    return df.select(*input_cols, "*").toDF(*input_cols, *carried(df))


def carried(df: DataFrame) -> list[str]:
    """Return the positional aliases that `stash_columns` assigns to the columns of `df`."""
    return [f"_{position}" for position in range(len(df.columns))]


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the stashed columns of `original_df` and append `result_cols`, which replace any of the same name."""
    name_pairs = zip(carried(original_df), original_df.columns, strict=True)
    return working_df.select(
        *(
            F.col(stashed).alias(name)
            for stashed, name in name_pairs
            if name.lower() not in result_cols
        ),
        *result_cols,
    )


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst may inline an ordinary column's expression into a later filter, or into a lambda, where it is evaluated
    once per element. It never moves an expression out of a generator.
    """
    return df.select(
        "*",
        F.inline_outer(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )


def append_struct_fields(
    df: DataFrame, input_cols: Sequence[str], struct_col: Column
) -> DataFrame:
    """Append the fields of `struct_col` to `df`, evaluating it once per row from `input_cols`."""
    working_df = stash_columns(df, *input_cols).select(
        *carried(df), F.inline_outer(F.array(struct_col))
    )
    return restore_columns(working_df, df, working_df.columns[len(df.columns) :])


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)

"""Validate primary key, not-null and foreign key constraints before import.

The checks run on an *export*: a single DataFrame holding the rows of all tables in a model as `row_id`, `table_name`
and `cells`, a string array in column order. This lets one pass check every table, however many the model has.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.first_rows import find_duplicate_keys
from tenderloom.operators.lookup import lookup
from tenderloom.plans.model import Model, Table

TABLE_KEY = ("table_name", "key_1", "key_2")


def per_table(tables: Iterable[Table], build_expr: Callable[[Table], Column]) -> Column:
    """Select the expression for each row's table, or null if that table is not in `tables`."""
    table_name = F.col("table_name")
    return F.coalesce(
        *(F.when(table_name == table.name, build_expr(table)) for table in tables)
    )


def cell(table: Table, column: str) -> Column:
    """Extract a table column from the `cells` array of an export row."""
    return F.get("cells", table.columns.index(column))


def matches_layout(model: Model) -> Column:
    """Check whether a row belongs to a table in the model and matches that table's column count."""
    return F.size("cells").eqNullSafe(
        per_table(model, lambda table: F.lit(len(table.columns)))
    )


def with_key(export_df: DataFrame, model: Model) -> DataFrame:
    """Add each row's primary key as `key_1` and `key_2`. For single-column keys, `key_2` is ''."""
    has_composite_key = F.col("table_name").isin(
        [table.name for table in model if len(table.key) > 1]
    )
    return export_df.withColumns(
        {
            "key_1": F.get("cells", 0),
            "key_2": F.when(has_composite_key, F.get("cells", 1)).otherwise(""),
        }
    )


def find_key_conflicts(export_df: DataFrame, model: Model) -> DataFrame:
    """Return each duplicate primary key with its `row_count`, number of distinct `versions` and `first_row_id`.

    Keys containing a null are ignored. Keys are counted first, so only rows with duplicate keys are compared.
    """
    keyed_df = with_key(export_df, model).dropna(subset=TABLE_KEY)
    duplicate_keys = find_duplicate_keys(keyed_df, TABLE_KEY, "row_id")
    duplicate_rows = duplicate_keys.join(keyed_df, TABLE_KEY, "inner")
    conflicts = duplicate_rows.groupBy(*duplicate_keys.frame.columns).agg(
        F.count_distinct("cells").alias("versions")
    )
    return conflicts.select(*TABLE_KEY, "row_count", "versions", "first_row_id")


def count_nulls(export_df: DataFrame, model: Model) -> DataFrame:
    """Return `row_count`, `null_count` and the first null's row id per required column, including for empty tables."""

    def build_required_map(table: Table) -> Column:
        return F.create_map(
            *(
                part
                for column in table.required
                for part in (F.lit(column), cell(table, column))
            )
        )

    required_values = per_table(
        (table for table in model if table.required), build_required_map
    )
    counts = (
        export_df.select(
            "row_id",
            "table_name",
            F.explode(required_values).alias("column_name", "value"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.min(F.when(F.isnull("value"), F.col("row_id"))).alias("first_row_id"),
        )
    )
    required_cols = [
        {"table_name": table.name, "column_name": column}
        for table in model
        for column in table.required
    ]
    required_df = export_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(required_cols)
    )
    return required_df.join(F.broadcast(counts), required_df.columns, "left").fillna(
        0, ["row_count", "null_count"]
    )


def find_missing_parents(export_df: DataFrame, model: Model) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the `row_count` of referencing rows.

    Both sides are deduplicated before the join, so hot keys do not cause skew.
    """
    by_foreign_key = _extract_foreign_keys(export_df, model).groupBy(
        "table_name", "column_name", "parent_table", "missing_key"
    )
    parent_names = sorted(
        {parent.name for table in model for parent in table.parents.values()}
    )
    parents = export_df.filter(F.col("table_name").isin(parent_names))
    parent_keys = (
        parents.select("table_name", F.get("cells", 0))
        .toDF("parent_table", "missing_key")
        .distinct()
    )
    return by_foreign_key.agg(F.count("*").alias("row_count")).join(
        parent_keys, parent_keys.columns, "left_anti"
    )


def find_orphans(export_df: DataFrame, model: Model) -> DataFrame:
    """Return one row per orphaned foreign key reference. Nulls are allowed; '' and '0' are treated as regular keys."""
    missing_keys = find_missing_parents(export_df, model).drop("row_count")
    return lookup(
        _extract_foreign_keys(export_df, model),
        missing_keys,
        missing_keys.columns,
        "left_semi",
    )


def _extract_foreign_keys(export_df: DataFrame, model: Model) -> DataFrame:
    def build_foreign_key_array(table: Table) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(parent.name).alias("parent_table"),
                    cell(table, column).alias("missing_key"),
                )
                for column, parent in table.parents.items()
            )
        )

    child_tables = (table for table in model if table.parents)
    foreign_keys = export_df.select(
        "row_id",
        "table_name",
        F.inline(per_table(child_tables, build_foreign_key_array)),
    )
    return foreign_keys.filter(F.isnotnull("missing_key")).select(
        "row_id", "column_name", "table_name", "parent_table", "missing_key"
    )

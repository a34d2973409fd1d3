"""Validate a model's tables against its constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.slices import SLICE, repartition_into_slices
from tenderloom.plans.model import Model, Table
from tenderloom.session import run_concurrently, estimate_task_count
from tenderloom.storage.scratch import stage_with_metrics

_GROUP_COLUMNS = ("table_name", "null_column", "key_1", "key_2")


def violations(
    tables: Mapping[str, DataFrame],
    model: Model,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return all constraint violations: `table_name`, `rule`, `column_name`, the offending `value` and its `row_count`.

    The rule is 'primary_key', 'not_null' or 'foreign_key'. Each row emits an entry for its primary key and for each
    key it references. A single aggregation over all tables then finds duplicate and missing keys. Only constrained
    columns are read, and hot keys are pre-aggregated to one row per slice before the final shuffle.
    The task count scales with the number of entries, so memory per task does not grow with table size.

    If `row_counts` is given, the stored tables are read in place. Otherwise each is staged and counted in one pass.
    """
    foreign_keys = [(table, column) for table in model for column in table.parents]
    spark = tables[model[0].name].sparkSession

    def count_entries(table: Table) -> tuple[DataFrame, int]:
        df = tables[table.name].select(
            *dict.fromkeys((*table.key, *table.parents, *table.required))
        )
        if row_counts is None:
            df, metrics = stage_with_metrics(df, rows=F.count("*"))
            row_count = metrics["rows"]
        else:
            row_count = row_counts[table.name]
        entry_count = row_count * (1 + len(table.parents))
        entries_df = _extract_keys_and_nulls(
            repartition_into_slices(df, estimate_task_count(spark, entry_count)),
            table,
            foreign_keys,
        )
        return (
            entries_df.groupBy(SLICE, *_GROUP_COLUMNS, "foreign_key")
            .count()
            .drop(SLICE),
            entry_count,
        )

    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    partial_counts, sizes = zip(
        *run_concurrently(spark, count_entries, model), strict=True
    )
    entries_df = reduce(DataFrame.union, partial_counts).repartition(
        estimate_task_count(spark, sum(sizes)), *_GROUP_COLUMNS
    )
    fk_counts = F.array(
        *(
            sum_counts(F.col("foreign_key") == fk_index)
            for fk_index in range(len(foreign_keys))
        )
    )
    counts_df = entries_df.groupBy(*_GROUP_COLUMNS).agg(
        sum_counts(F.isnull("foreign_key")).alias("holders"), fk_counts.alias("users")
    )

    occurrences = F.col("holders")
    is_null = F.isnotnull("null_column")
    table_name = F.col("table_name")
    key_names = F.create_map(
        *(F.lit(text) for table in model for text in (table.name, ",".join(table.key)))
    )
    orphans = (
        _build_finding(table.name, "foreign_key", column, F.get("users", fk_index))
        for fk_index, (table, column) in enumerate(foreign_keys)
    )
    findings = (
        F.when(
            is_null,
            F.array(
                _build_finding(
                    table_name, "not_null", F.col("null_column"), occurrences
                )
            ),
        )
        .when(
            occurrences > 1,
            F.array(
                _build_finding(
                    table_name, "primary_key", key_names[table_name], occurrences
                )
            ),
        )
        .otherwise(F.array(*orphans))
    )
    value = F.when(~is_null, F.concat_ws(",", "key_1", "key_2")).alias("value")
    findings_df = counts_df.filter(is_null | (occurrences != 1)).select(
        F.inline(findings), value
    )
    return findings_df.filter(F.col("row_count") > 0).select(
        "table_name", "rule", "column_name", "value", "row_count"
    )


def _extract_keys_and_nulls(
    df: DataFrame, table: Table, foreign_keys: list[tuple[Table, str]]
) -> DataFrame:
    """Unpivot each row into entries for its primary key, its foreign keys and any nulls in required columns."""

    def build_key_entry(
        target: Table, key_columns: tuple[str, ...], fk_index: int | str = "NULL"
    ) -> str:
        key_1, key_2 = (
            f"CAST({column} AS STRING)" for column in (*key_columns, "NULL")[:2]
        )
        is_complete = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        return f"{is_complete}, '{target.name}', NULL, {key_1}, {key_2}, {fk_index}"

    entries = [
        build_key_entry(table, table.key),
        *(
            build_key_entry(parent, (column,), foreign_keys.index((table, column)))
            for column, parent in table.parents.items()
        ),
        *(
            f"{column} IS NULL, '{table.name}', '{column}', NULL, NULL, NULL"
            for column in table.required
        ),
    ]
    aliases = "applies, table_name, null_column, key_1, key_2, foreign_key"
    return df.selectExpr(
        SLICE, f"stack({len(entries)}, {', '.join(entries)}) AS ({aliases})"
    ).filter("applies")


def _build_finding(
    table: Column | str, rule: str, column: Column | str, row_count: Column
) -> Column:
    fields = {
        "table_name": table,
        "rule": rule,
        "column_name": column,
        "row_count": row_count,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

"""Reassemble records that were split across rows by unquoted line breaks in the description.

A reader parses such a record as consecutive rows: a head that ends at the description column, a middle row for each
intermediate line of text, and a tail that has the last line of the description in the id column and all remaining
fields shifted left.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import null_to_blank
from tenderloom.functions.values import is_contract_id
from tenderloom.layout import NO, SOURCE_COLUMNS, YES
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.ordering import add_running_total
from tenderloom.storage.scratch import stage

_SPLIT_COLUMN_INDEX = SOURCE_COLUMNS.index("objectocontrato")
_COLUMNS_BEFORE_SPLIT = SOURCE_COLUMNS[:_SPLIT_COLUMN_INDEX]
_COLUMNS_AFTER_SPLIT = SOURCE_COLUMNS[_SPLIT_COLUMN_INDEX + 1 :]
_TAIL_COLUMN_MAP = {
    name: SOURCE_COLUMNS[SOURCE_COLUMNS.index(name) - _SPLIT_COLUMN_INDEX]
    for name in _COLUMNS_AFTER_SPLIT
}


def rejoin(rows: DataFrame) -> DataFrame:
    """Return one reassembled record per complete head-to-tail sequence, with the number of `fragments` merged.

    A digits-only line matches both the head and middle patterns. It is treated as a middle row if it continues an
    earlier record.
    """
    fragment_count = (F.size("later_fragments") + 1).cast("bigint")
    return _reassemble_records(rows).select(
        "src_ord", *SOURCE_COLUMNS, fragment_count.alias("fragments")
    )


def repair_split_records(rows: DataFrame) -> DataFrame:
    """Return all rows, replacing each split record's head with the full record and dropping its other fragments."""
    records = stage(_reassemble_records(rows))
    merged_fragments = records.select(F.explode("later_fragments").alias("src_ord"))
    replacements = records.select("src_ord", F.struct(*SOURCE_COLUMNS).alias("cells"))
    remaining = rows.join(merged_fragments, "src_ord", "left_anti").join(
        replacements, "src_ord", "left"
    )
    repaired = remaining.withColumn(
        "cells", F.coalesce("cells", F.struct(*SOURCE_COLUMNS))
    )
    return repaired.select(
        *(f"cells.{name}" if name in SOURCE_COLUMNS else name for name in rows.columns)
    )


def _reassemble_records(rows: DataFrame) -> DataFrame:
    """Return the reassembled records, with the `src_ord` of their middle and tail rows in `later_fragments`."""
    fragments = _assign_fragment_runs(rows)
    heads = fragments.filter(F.isnotnull("head")).select("run", "src_ord", "head.*")
    tails = fragments.filter(F.isnotnull("tail")).selectExpr(
        "run - 1 AS run", "src_ord AS tail_ord", "tail.*"
    )
    split_records = keep_first(heads, ["run"], ["src_ord"]).join(tails, "run")

    # Collect only runs that belong to a record, so each array is bounded by the size of the resulting description.
    middles = fragments.filter(F.isnotnull("middle")).join(
        split_records.select("run"), "run", "left_semi"
    )
    lines = middles.groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("src_ord", "middle"))).alias("lines")
    )
    middle_lines = F.filter(
        F.coalesce("lines", F.array()), lambda line: line["src_ord"] > F.col("src_ord")
    )
    return split_records.join(lines, "run", "left").select(
        "src_ord",
        *_COLUMNS_BEFORE_SPLIT,
        F.concat_ws("\n", "first_line", middle_lines["middle"], "last_line").alias(
            "objectocontrato"
        ),
        *_COLUMNS_AFTER_SPLIT,
        F.array_append(middle_lines["src_ord"], F.col("tail_ord")).alias(
            "later_fragments"
        ),
    )


def _assign_fragment_runs(rows: DataFrame) -> DataFrame:
    """Return the fragments with a `run` id, computed as the running count of non-middle rows.

    A head and its middle rows share a run, and the tail starts the next one. Well-formed rows are included in the
    count but carry only their position.
    """
    has_id = is_contract_id("idcontrato")
    head = F.struct(
        *_COLUMNS_BEFORE_SPLIT, null_to_blank("objectocontrato").alias("first_line")
    )
    realigned_columns = (
        F.col(source).alias(name) for name, source in _TAIL_COLUMN_MAP.items()
    )
    tail = F.struct(null_to_blank("idcontrato").alias("last_line"), *realigned_columns)
    has_shifted_flag = F.col(_TAIL_COLUMN_MAP["procedimentocentralizado"]).isin(YES, NO)
    classified = rows.select(
        "src_ord",
        F.when(_all_null(_COLUMNS_AFTER_SPLIT) & has_id, head).alias("head"),
        F.when(_all_null(SOURCE_COLUMNS[1:]), null_to_blank("idcontrato")).alias(
            "middle"
        ),
        F.when(has_shifted_flag & ~has_id, tail).alias("tail"),
    )
    run_start_flag = F.isnull("middle").cast("bigint")
    with_running_total = add_running_total(
        stage(classified), ["src_ord"], run_start_flag
    )
    fragments = with_running_total.filter(
        F.isnotnull("head") | F.isnotnull("middle") | F.isnotnull("tail")
    )
    return stage(
        fragments.select(
            *classified.columns, (F.col("weight_before") + run_start_flag).alias("run")
        )
    )


def _all_null(columns: Sequence[str]) -> Column:
    return F.coalesce(*columns).isNull()

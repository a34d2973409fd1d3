"""Profile functional dependencies and relationship cardinalities."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, sub
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.text import blank_to_null
from tenderloom.operators.agreement import AgreementCounts, EncodedTable
from tenderloom.operators.slices import (
    SLICE,
    repartition_into_slices,
    compute_key_weights,
)
from tenderloom.session import estimate_task_count
from tenderloom.storage.scratch import stage


class Dependency(NamedTuple):
    """A functional dependency in which the `left` columns determine the `right` column."""

    left: tuple[str, ...]
    right: str


def score_dependencies(
    data: DataFrame | EncodedTable,
    candidates: Sequence[Dependency],
    *,
    nulls_apart: bool = False,
) -> DataFrame:
    """Compute violation counts for each candidate. All columns must have the same type; null counts as a value.

    The result has `left_columns`, `right_column`, `left_values` (distinct left values), `combinations` (distinct
    left-right pairs), `violating_values` (left values with multiple right values) and `violating_rows` (rows to remove
    for the dependency to hold). Values are losslessly encoded first; pass an `EncodedTable` to reuse the encoding.
    With `nulls_apart`, scores are split by `left_has_null`, and each group has its own `row_count`.
    """
    table = (
        data
        if isinstance(data, EncodedTable)
        else EncodedTable(stage(data) if nulls_apart else data)
    )
    overall_counts = table.agreement(candidates, null_lefts=True)
    if nulls_apart and table.row_count:
        non_null_aggs = (
            F.count_if(reduce(and_, map(F.isnotnull, left), F.lit(True)))
            for left, _ in candidates
        )
        sizes = table.frame.agg(*non_null_aggs).first()
        non_null_counts = table.agreement(candidates, null_lefts=False)
        scores = []
        for candidate, overall, size, non_null in zip(
            candidates, overall_counts, sizes, non_null_counts, strict=True
        ):
            scores.append(_build_score_row(candidate, non_null, size, has_null=False))
            scores.append(
                _build_score_row(
                    candidate,
                    AgreementCounts(*map(sub, overall, non_null)),
                    table.row_count - size,
                    has_null=True,
                )
            )
        scores = [score for score in scores if score["row_count"]]
    else:
        scores = [
            _build_score_row(dep, overall, table.row_count)
            for dep, overall in zip(candidates, overall_counts, strict=True)
        ]
    schema = (
        "left_columns array<string>, right_column string, left_has_null boolean, left_values bigint, "
        "combinations bigint, violating_values bigint, violating_rows bigint, row_count bigint"
    )
    scores_df = table.frame.sparkSession.createDataFrame(
        pa.Table.from_pylist(scores), schema
    )
    return scores_df if nulls_apart else scores_df.drop("left_has_null", "row_count")


def find_dependency_violations(
    df: DataFrame, dependencies: Mapping[str, tuple[Column, Column]], weight: str
) -> DataFrame:
    """Return left values that map to multiple right values, with their distinct right value and row counts.

    Each dependency is a pair of equal-length arrays, since a row may contain multiple left and right values. Null left
    values are ignored; null right values are counted. The `weight` column is the number of rows each row represents.
    """
    dependency_structs = (
        F.struct(
            F.lit(name).alias("dependency"),
            left_array.alias("lefts"),
            right_array.alias("rights"),
        )
        for name, (left_array, right_array) in dependencies.items()
    )
    arrays_df = df.select(weight, F.inline(F.array(*dependency_structs)))
    exploded_df = arrays_df.select(
        "*", F.posexplode("lefts").alias("position", "left_value")
    )
    is_first_in_row = (
        F.array_position("lefts", F.col("left_value")) == F.col("position") + 1
    )
    return (
        exploded_df.filter(F.isnotnull("left_value"))
        .groupBy("dependency", "left_value", F.get("rights", "position"))
        .agg(F.sum(F.when(is_first_in_row, F.col(weight))).alias("row_count"))
        .groupBy("dependency", "left_value")
        .agg(F.count("*").alias("right_values"), F.sum("row_count").alias("row_count"))
        .filter(F.col("right_values") > 1)
    )


def compute_cardinalities(
    df: DataFrame, owner_col: str, relationships: Mapping[str, Column]
) -> DataFrame:
    """Classify the relationship between `owner_col` and each array column's members as '1:1', 'N:1', '1:N' or 'M:N'.

    The result also has distinct counts of `pairs`, `owners` and `members`, the maximum members per owner
    (`max_members`) and the maximum owners per member (`max_owners`). Null and empty members are ignored.

    Each owner's pairs are ranked within one partition, so rank 1 counts the owner and the highest rank is its member
    count. Only members and hot owners span multiple partitions, so only their counts need a second shuffle.
    """
    member_arrays = {
        name: F.coalesce(members, F.array()) for name, members in relationships.items()
    }
    member_count, any_hot, is_hot = compute_key_weights(
        df, owner_col, sum(map(F.size, member_arrays.values()))
    )
    num_partitions = estimate_task_count(df.sparkSession, 2 * member_count)
    members_df = _explode_and_slice_members(
        df, owner_col, member_arrays, is_hot, num_partitions
    )
    if any_hot:
        # Deduplicate first: a hot owner can repeat a pair without bound, and the sort would have to hold every copy.
        members_df = members_df.distinct()
    owner_window = Window.partitionBy(owner_col, "relationship", SLICE).orderBy(
        "member"
    )
    ranked_df = members_df.withColumns(
        {
            "pair_no": F.dense_rank().over(owner_window),
            "previous": F.lag("member", default="").over(owner_window),
        }
    )
    pairs_df = ranked_df.filter(F.col("member") != F.col("previous"))

    # Unlike `unpivot`, `inline` preserves the partitioning by slice.
    side_structs = (
        F.struct(F.lit(side).alias("side"), F.col(side).alias("value"))
        for side in (owner_col, "member")
    )
    is_owner = F.col("side") == owner_col
    is_member = F.col("side") == "member"
    group_cols = ["relationship", "side", "value"]
    unpivoted_df = pairs_df.select("*", F.inline(F.array(*side_structs))).filter(
        is_member | is_hot
    )
    slice_counts_df = unpivoted_df.groupBy(SLICE, *group_cols).agg(
        F.count("*").alias("count"),
        F.count_if((F.col("pair_no") == 1) & ~is_hot).alias("first_pairs"),
        F.max("pair_no").alias("pair_no"),
    )
    degrees_df = (
        slice_counts_df.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            F.sum("first_pairs").alias("first_pairs"),
            F.max("pair_no").alias("pair_no"),
        )
    )
    relationships_df = df.sparkSession.createDataFrame(
        pa.table({"relationship": list(relationships)})
    )

    members_per_owner = (
        F.when(is_owner, F.col("count")).when(is_member, F.col("pair_no")).otherwise(0)
    )
    owners_per_member = F.when(is_member, F.col("count")).otherwise(0)
    many_members = F.max(members_per_owner) > 1
    many_owners = F.max(owners_per_member) > 1
    cardinality = (
        F.when(many_members & many_owners, "M:N")
        .when(many_owners, "N:1")
        .when(many_members, "1:N")
        .otherwise("1:1")
    )
    return (
        degrees_df.unionByName(relationships_df, allowMissingColumns=True)
        .groupBy("relationship")
        .agg(
            F.sum(owners_per_member).alias("pairs"),
            F.sum(
                F.when(is_owner, 1).when(is_member, F.col("first_pairs")).otherwise(0)
            ).alias("owners"),
            F.count_if(is_member).alias("members"),
            F.max(members_per_owner).alias("max_members"),
            F.max(owners_per_member).alias("max_owners"),
            cardinality.alias("kind"),
        )
    )


def _explode_and_slice_members(
    df: DataFrame,
    owner_col: str,
    member_arrays: Mapping[str, Column],
    is_hot: Column,
    num_partitions: int,
) -> DataFrame:
    """Explode non-empty members per `relationship`, partitioned by owner and, for hot owners, also by `member`."""
    # Zip the relationships before the shuffle so the owner is not repeated for each one.
    member_cols = {f"member_{index}": name for index, name in enumerate(member_arrays)}
    zipped_df = df.select(
        owner_col, F.inline(F.arrays_zip(*member_arrays.values())).alias(*member_cols)
    )
    # Split a hot owner's rows into one per relationship, since its members go to different partitions.
    zipped_df = zipped_df.withColumn(
        "only", F.explode_outer(F.when(is_hot, F.lit(list(member_cols))))
    )
    masked_cols = {
        column: F.when(
            F.isnull("only") | (F.col("only") == column), blank_to_null(column)
        )
        for column in member_cols
    }
    zipped_df = (
        zipped_df.withColumns(masked_cols)
        .drop("only")
        .dropna("all", subset=list(member_cols))
    )
    partitioned_df = repartition_into_slices(
        zipped_df, num_partitions, [owner_col, F.when(is_hot, F.coalesce(*member_cols))]
    )
    member_structs = (
        F.struct(F.lit(name).alias("relationship"), F.col(column).alias("member"))
        for column, name in member_cols.items()
    )
    return partitioned_df.select(
        SLICE, owner_col, F.inline(F.array(*member_structs))
    ).filter(F.isnotnull("member"))


def _build_score_row(
    candidate: Dependency,
    counts: AgreementCounts,
    row_count: int,
    has_null: bool | None = None,
) -> dict:
    return {
        "left_columns": list(candidate.left),
        "right_column": candidate.right,
        "left_has_null": has_null,
        "left_values": row_count - counts.tested,
        "combinations": row_count - counts.copies,
        "violating_values": counts.violated,
        "violating_rows": counts.violations,
        "row_count": row_count,
    }

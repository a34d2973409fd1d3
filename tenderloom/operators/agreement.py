"""Compute exact agreement counts for thousands of candidate functional dependencies at once.

Each row is shuffled once per column rather than once per candidate. Values are dictionary-encoded, and a row is
replicated to one partition for each of its *cold* values: those that repeat, but within the per-task row limit. A group
with a cold left-hand side (LHS) value is fully contained in one partition of the first such column, the *pivot*, and is
counted there. Groups with only *hot* LHS values can be arbitrarily large, so Spark merges their partial counts.

Raw values are never shuffled with their rows. The table is split into *chunks* of bounded size, and only each chunk's
distinct values, its dictionary *entries*, are written and shuffled to assign global codes.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.session import rows_per_task, estimate_task_count
from tenderloom.storage.scratch import stage, stage_with_metrics

# Hot values have odd codes, and null is treated as hot. All values that occur only once share a single code.
_UNIQUE, _NULL = 0, 1
# Partitions without a pivot together contain every row once, retaining only its hot values.
_NO_PIVOT = -1
# Flush chunks of long strings early so they fit in a task's memory.
_CHUNK_BYTES = 96 << 20
_BLOCK_SCHEMA = "pivot bigint, bucket bigint, block binary"


class AgreementCounts(NamedTuple):
    """Dependency statistics over LHS groups with more than one row. `repeated` is the number of such groups.

    `tested` counts the rows after the first in each group. Of those, `agreeing` have the group's most frequent
    right-hand side (RHS) value, and `copies` duplicate an RHS value already seen in the group. A group is
    `confirmed` if any two of its rows share an RHS value, and `violated` if any two differ.
    """

    repeated: int = 0
    tested: int = 0
    agreeing: int = 0
    copies: int = 0
    confirmed: int = 0
    violated: int = 0

    @property
    def violations(self) -> int:
        """The minimum number of rows to remove for the dependency to hold."""
        return self.tested - self.agreeing

    @property
    def rate(self) -> float:
        """The fraction of tested rows that violate the dependency, or 1 if none were tested."""
        return self.violations / self.tested if self.tested else 1.0


# A partial result holds either additive counts, or partial row counts for a hot LHS (`rows`) and one RHS (`alike`).
_PARTIAL_COUNT_FIELDS = ("number", "right", "rows", "alike", *AgreementCounts._fields)


class _CandidatePlan(NamedTuple):
    """The plan for evaluating a candidate in one partition. `path` lists the LHS as `(column, hot_only)` pairs."""

    path: tuple[tuple[int, bool], ...]
    right: int
    number: int
    is_whole: bool


class EncodedTable:
    """A table with a common column type, encoded and partitioned once to evaluate any number of candidates."""

    def __init__(self, rows: DataFrame) -> None:
        limit = rows_per_task(rows.sparkSession)
        num_columns = len(rows.columns)
        chunks_df, metrics = stage_with_metrics(
            _build_chunk_dictionaries(rows, limit),
            cells=F.sum("count"),
            entries=F.count("entry"),
        )
        self.frame = rows
        self.row_count = (metrics["cells"] or 0) // num_columns
        num_buckets = self.row_count // limit + 1
        num_tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism, 3 * num_buckets
        )
        by_chunk = (
            _encode_chunks(chunks_df, metrics["entries"], limit, num_buckets)
            .repartition(num_tasks, "chunk")
            .groupBy("chunk")
        )
        blocks_df = by_chunk.applyInArrow(
            lambda chunk: _partition_chunk(chunk, num_columns, num_buckets),
            _BLOCK_SCHEMA,
        )
        by_partition = blocks_df.repartition(num_tasks, "pivot", "bucket").groupBy(
            "pivot", "bucket"
        )
        self._shares = stage(by_partition.agg(F.collect_list("block").alias("blocks")))

    def agreement(
        self, candidates: Sequence[tuple[Sequence[str], str]], *, null_lefts: bool
    ) -> list[AgreementCounts]:
        """Return counts for each (LHS, RHS) candidate. Null is a value on the RHS, and on the LHS if `null_lefts`."""
        column_index = self.frame.columns.index
        plans: dict[int, list[_CandidatePlan]] = {
            pivot: [] for pivot in range(_NO_PIVOT, len(self.frame.columns))
        }
        for candidate_id, (lhs_names, rhs_name) in enumerate(candidates):
            lhs, rhs = sorted(set(map(column_index, lhs_names))), column_index(rhs_name)
            for pivot in lhs:
                path = (
                    (pivot, False),
                    *((column, column < pivot) for column in lhs if column != pivot),
                )
                plans[pivot].append(
                    _CandidatePlan(path, rhs, candidate_id, is_whole=True)
                )
            for pivot in (_NO_PIVOT, rhs):
                plans[pivot].append(
                    _CandidatePlan(
                        tuple((column, True) for column in lhs),
                        rhs,
                        candidate_id,
                        is_whole=False,
                    )
                )
        schema = ", ".join(
            (
                "left array<bigint>",
                *(f"{name} bigint" for name in _PARTIAL_COUNT_FIELDS),
            )
        )
        partials_df = self._shares.mapInArrow(
            partial(_count_partitions, plans=plans, null_lefts=null_lefts), schema
        )
        totals = {
            candidate_id: AgreementCounts(*counts)
            for candidate_id, *counts in _merge_partial_counts(partials_df).collect()
        }
        return [
            totals.get(candidate_id, AgreementCounts())
            for candidate_id in range(len(candidates))
        ]


def _build_chunk_dictionaries(rows: DataFrame, limit: int) -> DataFrame:
    """Dictionary-encode each chunk into one row per entry (`value`, `count`) and one row of indices (`cells`)."""
    names = [f"cell_{position}" for position in range(len(rows.columns))]
    rows = rows.toDF(*names)
    value_type = rows.select(F.array(*names)).schema[0].dataType.elementType
    schema = StructType.fromDDL(
        "chunk bigint, cells binary, position bigint, entry bigint, count bigint"
    )
    cast_df = rows.select(*(F.col(name).cast(value_type) for name in names))
    return cast_df.mapInArrow(
        partial(_dictionary_encode_batches, limit=limit),
        schema.add("value", value_type).toNullable(),
    )


def _encode_chunks(
    chunks_df: DataFrame, entry_count: int, limit: int, num_buckets: int
) -> DataFrame:
    """Replace dictionary values with a global `code`, dropping entries for non-null values that occur only once."""
    entries_df = chunks_df.filter(F.isnotnull("entry")).withColumn(
        "bucket", F.pmod(F.xxhash64("value"), num_buckets)
    )
    # Double the size estimate because each task sorts its entries twice.
    partitioned_df = entries_df.repartition(
        estimate_task_count(chunks_df.sparkSession, 2 * entry_count),
        "position",
        "bucket",
    )
    totals_df = partitioned_df.withColumn(
        "total", F.sum("count").over(Window.partitionBy("position", "bucket", "value"))
    )
    value_rank = (
        F.dense_rank()
        .over(Window.partitionBy("position", "bucket").orderBy("total", "value"))
        .cast("bigint")
    )
    code = 2 * (value_rank * num_buckets + F.col("bucket")) + (
        F.col("total") > limit
    ).cast("int")
    codes_df = totals_df.filter("total > 1 OR value IS NULL").select(
        "chunk",
        "position",
        "entry",
        F.when(F.isnull("value"), _NULL).otherwise(code).alias("code"),
    )
    return codes_df.unionByName(
        chunks_df.filter(F.isnull("entry")).select("chunk", "cells"),
        allowMissingColumns=True,
    )


def _merge_partial_counts(partials_df: DataFrame) -> DataFrame:
    """Merge the partial counts of hot LHS groups and combine them with each candidate's additive counts."""
    aggs = {name: F.sum(name) for name in _PARTIAL_COUNT_FIELDS[2:]}
    per_pair_df = partials_df.groupBy("number", "left", "right").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    duplicates = F.greatest(F.col("alike") - 1, F.lit(0))
    aggs |= {"alike": F.max("alike"), "copies": F.sum(F.col("copies") + duplicates)}
    per_lhs_df = per_pair_df.groupBy("number", "left").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    tested = F.greatest(F.col("rows") - 1, F.lit(0))
    hot_counts = AgreementCounts(
        tested > 0, tested, duplicates, F.lit(0), duplicates > 0, duplicates < tested
    )._asdict()
    return per_lhs_df.groupBy("number").agg(
        *(F.sum(F.col(name) + expr.cast("bigint")) for name, expr in hot_counts.items())
    )


def _dictionary_encode_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for chunk_index, table in enumerate(_iter_chunks(batches, limit)):
        cells = np.empty((table.num_columns, table.num_rows), np.int64)
        dictionaries = []
        for position, values in enumerate(
            column.combine_chunks() for column in table.columns
        ):
            # Arrow cannot hash nested values.
            keys = (
                pa.array(map(repr, values.to_pylist()))
                if pa.types.is_nested(values.type)
                else values
            )
            cells[position] = keys.dictionary_encode(
                null_encoding="encode"
            ).indices.to_numpy()
            entries, first_indices, counts = np.unique(
                cells[position], return_index=True, return_counts=True
            )
            fields = {
                "position": np.full_like(entries, position),
                "entry": entries,
                "count": counts,
            }
            dictionaries.append(
                pa.table(fields | {"value": values.take(first_indices)})
            )
        chunk = pa.concat_tables(
            [pa.table({"cells": [_pack_codes(cells)]}), *dictionaries],
            promote_options="default",
        )
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        yield from chunk.add_column(
            0, "chunk", pa.repeat(chunk_id, chunk.num_rows)
        ).to_batches()


def _iter_chunks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing once the buffer reaches `limit` rows or `_CHUNK_BYTES` bytes."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= limit or num_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _partition_chunk(chunk: pa.Table, num_columns: int, num_buckets: int) -> pa.Table:
    """Distribute an encoded chunk's rows into one compressed block per target partition."""
    entries = _unpack_codes(chunk["cells"].drop_null()[0].as_buffer(), num_columns)
    position, entry, code = (
        chunk[name].drop_null().to_numpy() for name in ("position", "entry", "code")
    )
    dictionary = np.full((num_columns, entries.max() + 1), _UNIQUE, np.int64)
    dictionary[position, entry] = code
    codes = np.take_along_axis(dictionary, entries, axis=1)
    blocks = [(_NO_PIVOT, chunk["chunk"][0].as_py(), _pack_codes(codes * (codes & 1)))]
    for pivot, cells in enumerate(codes):
        cold_rows = np.flatnonzero((cells != _UNIQUE) & (cells & 1 == 0))
        bucket_ids = (cells >> 1) % num_buckets
        cold_rows = cold_rows[np.lexsort((cells[cold_rows], bucket_ids[cold_rows]))]
        for start, size in zip(*_find_runs(bucket_ids[cold_rows]), strict=True):
            blocks.append(
                (
                    pivot,
                    int(bucket_ids[cold_rows[start]]),
                    _pack_codes(codes[:, cold_rows[start : start + size]]),
                )
            )
    return pa.table(
        list(map(pa.array, zip(*blocks, strict=True))),
        names=["pivot", "bucket", "block"],
    )


def _pack_codes(codes: np.ndarray) -> bytes:
    """Compress codes with zstd, byte-shuffling them first because most high-order bytes are zero."""
    return pa.compress(
        codes.ravel().view(np.uint8).reshape(-1, 8).T.copy(), "zstd", asbytes=True
    )


def _unpack_codes(block: pa.Buffer, num_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(block, compression="zstd").read(), np.uint8
    ).reshape(8, -1)
    return np.stack(list(byte_planes), axis=1).view(np.int64).reshape(num_columns, -1)


def _count_partitions(
    batches: Iterable[pa.RecordBatch],
    plans: dict[int, list[_CandidatePlan]],
    null_lefts: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pivot, blocks in zip(
            batch["pivot"].to_pylist(), batch["blocks"], strict=True
        ):
            if not plans[pivot]:
                continue
            codes = np.hstack(
                [
                    _unpack_codes(block.as_buffer(), len(plans) - 1)
                    for block in blocks.values
                ]
            )
            if partials := list(
                _compute_partial_counts(codes, pivot, sorted(plans[pivot]), null_lefts)
            ):
                widths = np.concatenate(
                    [[0], *(np.full(len(lhs), lhs.shape[1]) for lhs, _ in partials)]
                )
                lhs_keys = pa.ListArray.from_arrays(
                    widths.cumsum(),
                    np.concatenate([lhs.ravel() for lhs, _ in partials]),
                )
                fields = np.hstack([counts for _, counts in partials])
                yield pa.record_batch(
                    [lhs_keys, *fields], names=["left", *_PARTIAL_COUNT_FIELDS]
                )


def _compute_partial_counts(
    codes: np.ndarray,
    pivot: int,
    sorted_plans: Sequence[_CandidatePlan],
    null_lefts: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute one partition's partial counts for each candidate, as LHS values and their `_PARTIAL_COUNT_FIELDS`."""
    code_bits = int(codes.max()).bit_length()
    # Keep single-row groups only in partitions without a pivot, where matching rows may exist in other partitions.
    min_group_size = 1 if pivot == _NO_PIVOT else 2
    min_code = _NULL if null_lefts else _NULL + 1

    def refine_groups(
        plans: Iterable[_CandidatePlan], rows: np.ndarray, sizes: np.ndarray, depth: int
    ) -> Iterator:
        """Split row groups of the given `sizes` one column at a time, sharing work across common path prefixes."""
        group_keys = np.repeat(np.arange(len(sizes)) << code_bits, sizes)
        for step, branch in groupby(
            plans, key=lambda plan: plan.path[depth : depth + 1]
        ):
            if not step:
                for plan in branch:
                    yield from count_agreement(
                        plan, rows, sizes, np.sort(group_keys | codes[plan.right][rows])
                    )
                continue
            column, hot_only = step[0]
            cells = codes[column][rows]
            eligible = np.flatnonzero((cells >= min_code) & (cells & 1 >= hot_only))
            keys = group_keys[eligible] | cells[eligible]
            order = np.argsort(keys)
            _, subgroup_sizes = _find_runs(keys[order])
            if (mask := subgroup_sizes >= min_group_size).any():
                yield from refine_groups(
                    branch,
                    rows[eligible[order[np.repeat(mask, subgroup_sizes)]]],
                    subgroup_sizes[mask],
                    depth + 1,
                )

    def count_agreement(
        plan: _CandidatePlan, rows: np.ndarray, sizes: np.ndarray, pair_keys: np.ndarray
    ) -> Iterator:
        def build_additive_counts(
            counts: AgreementCounts,
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                np.empty((1, 0), np.int64),
                np.array([plan.number, 0, 0, 0, *counts])[:, None],
            )

        def build_hot_group_counts(
            groups: np.ndarray, *values: np.ndarray | int
        ) -> tuple[np.ndarray, np.ndarray]:
            fields = np.zeros((len(_PARTIAL_COUNT_FIELDS), len(groups)), np.int64)
            fields[0], fields[1], fields[2], fields[3] = plan.number, *values
            representative_rows = rows[sizes.cumsum()[groups] - 1]
            return (
                codes[
                    np.ix_([column for column, _ in plan.path], representative_rows)
                ].T,
                fields,
            )

        starts, pair_counts = _find_runs(pair_keys)
        group_ids = pair_keys[starts] >> code_bits
        rhs_codes = pair_keys[starts] & ((1 << code_bits) - 1)
        if pivot == _NO_PIVOT:
            yield build_hot_group_counts(
                group_ids, rhs_codes, pair_counts, pair_counts * (rhs_codes != _UNIQUE)
            )
            return
        repeated_pairs = np.flatnonzero((pair_counts > 1) & (rhs_codes != _UNIQUE))
        mode_counts = np.ones_like(sizes)
        np.maximum.at(
            mode_counts, group_ids[repeated_pairs], pair_counts[repeated_pairs]
        )
        agreeing = mode_counts.sum() - len(mode_counts)
        duplicates = pair_counts[repeated_pairs].sum() - len(repeated_pairs)
        confirmed = np.flatnonzero(mode_counts > 1)
        if plan.is_whole:
            violated = np.count_nonzero(mode_counts < sizes)
            yield build_additive_counts(
                AgreementCounts(
                    len(sizes),
                    len(rows) - len(sizes),
                    agreeing,
                    duplicates,
                    len(confirmed),
                    violated,
                )
            )
        elif duplicates:
            # Any pivot code distinguishes this partition's most frequent RHS values from those of other partitions.
            yield build_hot_group_counts(
                confirmed, codes[pivot, 0], 0, mode_counts[confirmed]
            )
            yield build_additive_counts(AgreementCounts(copies=duplicates - agreeing))

    return refine_groups(
        sorted_plans, np.arange(codes.shape[1]), np.array([codes.shape[1]]), 0
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]

"""Hamming distance self-join for 64-bit fingerprints, using a grid range join on per-segment popcounts.

Each fingerprint is split into segments and embedded as the vector of their popcounts. Flipping a bit changes one
count by one, so the Manhattan distance between two vectors is a lower bound on the fingerprints' Hamming distance.

The coordinates are divided into `g` groups. Vectors within distance `d` differ in at most `d` groups, so they share a
cell in at least one of the unit grids built over each combination of `g - d` groups. This is applied at two levels.
Spark shuffles by coarse grids, just fine enough for a cell to fit in a task. Each task builds fine grids over the
remaining coordinates and, within each cell, checks the Manhattan bound and then the exact distance. The choice of
grids does not affect which fingerprints are linked.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.batches import mix64
from tenderloom.llm.columns import with_columns_evaluated_once
from tenderloom.operators.components import union_components
from tenderloom.operators.lookup import lookup
from tenderloom.session import rows_per_task

_FINGERPRINT_BITS = 64
_MAX_BLOCK_ROWS = 4096
_CHUNK_ROWS = 50_000


def find_spanning_edges(
    df: DataFrame, fingerprint_count: int, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return edges `a`-`b` over distinct `fingerprint`s with the same connectivity as all pairs within `max_distance`.

    Each task merges its matching pairs into connected components and emits one edge per non-root member, so the edge
    count for a cluster of near-duplicates is linear rather than quadratic. `fingerprint_count` only tunes the grids.
    Popcounts lose less information on shorter segments, so a `segment_bits` of 2 gives the finest cells.
    """
    if (
        segment_bits not in (2, 4, 8, 16)
        or not 0 <= max_distance < _FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError(
            "segment_bits must be 2, 4, 8 or 16 and leave more segments than max_distance."
        )
    block_rows = min(_MAX_BLOCK_ROWS, rows_per_task(df.sparkSession))
    coarse_masks, fine_masks = grid_masks(
        fingerprint_count / block_rows, max_distance, segment_bits
    )
    embedding = popcount_embedding(F.col("fingerprint"), segment_bits)
    masks = F.posexplode(
        F.array(*(F.lit(mask).cast("bigint") for mask in coarse_masks.tolist()))
    ).alias("grid", "mask")
    exploded_df = with_columns_evaluated_once(
        df.select("fingerprint"), embedding=embedding
    ).select("*", masks)
    cell_id = F.xxhash64("grid", F.col("embedding").bitwiseAND(F.col("mask")))
    tiles_df = _assign_tiles(
        exploded_df.select(cell_id.alias("cell"), "grid", "fingerprint"), block_rows
    )
    partitioned_df = (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("embedding", embedding)
    )
    return partitioned_df.mapInArrow(
        lambda batches: _link_within_tiles(batches, fine_masks, max_distance),
        "a bigint, b bigint",
    )


def popcount_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    This packs the vector into one integer, and the Manhattan distance between two vectors is the popcount of their XOR.
    """

    def encode_segment(shift: int) -> Column:
        segment = F.shiftright(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.bit_count(segment))
            - 1,
            shift,
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(encode_segment, range(0, _FINGERPRINT_BITS, segment_bits)),
    )


def grid_masks(
    num_blocks: float, max_distance: int, segment_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding bitmask of each coarse grid, and one row of fine-grid bitmasks per coarse grid.

    The coarse grids are chosen to minimise the rows shuffled for an input of `num_blocks` blocks.
    """
    segments = [
        ((1 << segment_bits) - 1) << shift
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    ]
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_replication(num_groups: int) -> float:
        blocks_per_cell = num_blocks * collision_prob ** (
            len(segments) * (num_groups - max_distance) / num_groups
        )
        return comb(num_groups, max_distance) * max(1.0, blocks_per_cell)

    coarse_masks = _enumerate_grid_masks(
        segments,
        min(range(max_distance + 1, len(segments) + 1), key=estimate_replication),
        max_distance,
    )
    fine_masks = [
        _enumerate_grid_masks(
            [segment for segment in segments if not segment & mask],
            max_distance + 2,
            max_distance,
        )
        for mask in coarse_masks
    ]
    return np.array(coarse_masks, np.uint64).view(np.int64), np.array(
        fine_masks, np.uint64
    ).view(np.int64)


def _enumerate_grid_masks(
    segments: Sequence[int], num_groups: int, max_distance: int
) -> list[int]:
    group_masks = [sum(segments[group::num_groups]) for group in range(num_groups)]
    return [
        sum(masks) for masks in combinations(group_masks, num_groups - max_distance)
    ]


def _assign_tiles(cells_df: DataFrame, block_rows: int) -> DataFrame:
    """Split skewed cells into blocks and assign a `tile` to each pair of blocks. Every other cell is a single tile."""
    block_counts_df = cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    joined_df = lookup(
        cells_df, block_counts_df.filter(F.col("blocks") > 2), ["cell"]
    ).fillna({"blocks": 1})
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block = F.col("other")
    num_blocks = F.col("blocks")
    paired_df = joined_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_id = F.xxhash64(
        "cell", F.least(block, other_block), F.greatest(block, other_block)
    )
    return paired_df.filter((other_block != block) | (num_blocks == 1)).select(
        tile_id.alias("tile"), "grid", "fingerprint"
    )


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], fine_masks: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tile_ids, grid_ids, fingerprints, embeddings in _iter_tile_chunks(batches):
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for masks in fine_masks.T:
            cell_ids = tile_ids.view(np.uint64) + mix64(
                (embeddings & masks[grid_ids]).view(np.uint64)
            )
            for left, right in _iter_candidate_pairs(cell_ids, roots[node_ids]):
                candidates = _filter_by_hamming_distance(
                    embeddings, left, right, max_distance
                )
                left, right = _filter_by_hamming_distance(
                    fingerprints, *candidates, max_distance
                )
                if len(left):
                    roots = union_components(roots, node_ids[left], node_ids[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _iter_candidate_pairs(
    cell_ids: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that share a cell, at most one per row at a time, skipping cells that are already connected."""
    order = np.argsort(cell_ids)
    starts = np.flatnonzero(np.append(True, np.diff(cell_ids[order]) > 0))
    sizes = np.diff(starts, append=len(order))
    has_multiple_roots = np.minimum.reduceat(
        roots[order], starts
    ) < np.maximum.reduceat(roots[order], starts)
    rows = np.flatnonzero(np.repeat(has_multiple_roots, sizes))
    cell_ends = np.repeat(starts + sizes, sizes)
    for offset in count(1):
        if not len(rows := rows[rows + offset < cell_ends[rows]]):
            return
        yield order[rows], order[rows + offset]


def _filter_by_hamming_distance(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose values differ in at most `limit` bits."""
    matches = np.flatnonzero(
        np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= limit
    )
    return left[matches], right[matches]


def _iter_tile_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by tile into non-empty columnar chunks, never splitting a tile across chunks."""
    buffer = np.zeros((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack((buffer, [column.to_numpy() for column in batch.columns]))
        if buffer.shape[1] >= _CHUNK_ROWS and buffer[0, 0] != buffer[0, -1]:
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_tiles
    if buffer.size:
        yield buffer

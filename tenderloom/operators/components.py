"""Connected components by iterative graph contraction, based on Bögeholz, Brand and Todor (ICDE 2020).

In each pass, every task finds its local components and proposes a leader for each. Each node takes its lowest-ranked
proposal, and edge endpoints are relabelled with their leaders. Ranks come from a hash that is reseeded on each pass, so
the graph shrinks by a constant factor regardless of topology, and even a long chain takes O(log n) passes.
Edges can be partitioned arbitrarily, so the edges of a high-degree node never have to fit in a single task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.storage.scratch import stage_with_metrics

_MAX_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges `a`-`b` with its component's `smallest` node and `size`.

    Pass isolated nodes as self-loops.
    """
    leaders_df = find_component_leaders(edges).frame
    components_df = leaders_df.groupBy("leader").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup(leaders_df, components_df, ["leader"]).drop("leader")


def find_component_leaders(edges: DataFrame) -> LookupTable:
    """Map each string or numeric `node` of the edges `a`-`b` to a `leader` that uniquely identifies its component."""
    leaders_by_pass: list[LookupTable] = []
    while True:
        leaders = LookupTable(_elect_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        contracted_edges = _relabel_endpoint(
            _relabel_endpoint(edges, "a", leaders), "b", leaders
        ).filter(F.col("a") != F.col("b"))
        distinct_edges = contracted_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges, metrics = stage_with_metrics(distinct_edges, edges=F.count("*"))
        if not metrics["edges"]:
            break

    final_leaders = leaders_by_pass.pop()
    for pass_leaders in reversed(leaders_by_pass):
        final_leaders = LookupTable(
            _relabel_endpoint(
                pass_leaders.frame.toDF("a", "b"), "b", final_leaders
            ).toDF("node", "leader")
        )
    return final_leaders


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots after adding the edges `left`-`right`. A root is its component's smallest node."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, leaders: LookupTable
) -> DataFrame:
    """Replace the given endpoint of each edge with its leader, if it has one."""
    joined_df = leaders.join(edges.withColumn("node", F.col(endpoint)), ["node"])
    return joined_df.withColumn(endpoint, F.coalesce("leader", endpoint)).select(
        "a", "b"
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    proposals_df = ranked_edges.mapInArrow(
        _propose_local_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return keep_first(proposals_df, ["node"], ["rank", "leader"]).drop("rank")


def _propose_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propose each node's lowest-ranked reachable node as its leader, within a bounded chunk of the task's edges."""
    for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        leaders = rank_order[
            union_components(np.arange(len(nodes)), *np.split(positions[indices], 2))[
                positions
            ]
        ]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(leaders), "rank": ranks[leaders]}
        )

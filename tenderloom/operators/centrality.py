"""PageRank on a weighted, undirected graph, with a guaranteed relative error bound."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.lookup import LookupTable
from tenderloom.session import rows_per_task
from tenderloom.storage.scratch import stage

_MAX_STEPS_PER_CYCLE = 14
_MAX_CYCLES = 30


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each `node` with its `link_weight` and PageRank `score`.

    Each input row `a`-`b` adds one unit of weight to the edge between two different nodes.

    Every score has a relative error of at most `tolerance`. The transition matrix of an undirected graph has real
    eigenvalues, so Chebyshev acceleration applies and needs under a third of the steps of power iteration. After each
    cycle, the scores are materialized and their error bound determines the number of steps in the next cycle.
    """
    graph = _TransitionGraph(edges, damping)
    scores_df = graph.first_guess()
    num_steps = _MAX_STEPS_PER_CYCLE
    for _ in range(_MAX_CYCLES):
        for step in range(num_steps):
            scores_df = graph.step(
                scores_df,
                size=1 / (1 - damping * math.cos(math.pi * (step + 0.5) / num_steps)),
            )
        result_df, error = graph.assess(scores_df)
        if error <= tolerance:
            return result_df.select("node", "link_weight", "score")
        scores_df = result_df
        num_steps = min(
            _MAX_STEPS_PER_CYCLE,
            math.ceil(math.acosh(error / tolerance) / math.acosh(1 / damping)),
        )
    raise ArithmeticError(f"PageRank did not reach a relative accuracy of {tolerance}")


class _TransitionGraph:
    """A graph with integer node ids and a transition probability (`share`) on each edge.

    Edges of high-degree nodes are sharded to avoid task skew. Each node also has a self-loop with a null `share` that
    carries its previous score, so each step reads the scores only once and the query plan grows linearly.
    """

    def __init__(self, edges: DataFrame, damping: float) -> None:
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        weights_df = stage(directed_edges.groupBy("node", "neighbour").count())
        num_shards = F.ceil(F.count("*") / rows_per_task(edges.sparkSession))
        totals_df = weights_df.groupBy("node").agg(
            F.sum("count").alias("link_weight"), num_shards.alias("shards")
        )
        nodes = LookupTable(totals_df.withColumn("id", F.monotonically_increasing_id()))
        self._nodes = nodes.frame
        self._damping = damping
        self._teleport = (1 - damping) / max(nodes.row_count, 1)
        self._total_weight, self._has_hubs = nodes.frame.agg(
            F.sum("link_weight"), F.max("shards") > 1
        ).first()

        transitions_df = nodes.join(weights_df, ["node"]).select(
            F.col("id").alias("source"),
            F.pmod(F.xxhash64("neighbour"), "shards").alias("shard"),
            (F.col("count") / F.col("link_weight")).alias("share"),
            F.col("neighbour").alias("node"),
        )
        out_edges = nodes.join(transitions_df, ["node"]).selectExpr(
            "source AS id", "shard", "id AS target", "share"
        )
        self_loops = nodes.frame.selectExpr(
            "id", "0 AS shard", "id AS target", "shards"
        )
        all_edges = stage(out_edges.unionByName(self_loops, allowMissingColumns=True))
        self._link_key = ["id", "shard"] if self._has_hubs else ["id"]
        # Repartition by the join key so all steps in a cycle reuse one shuffle of the edges.
        self._links = all_edges.repartition(*self._link_key)

    def first_guess(self) -> DataFrame:
        """Initialize scores from the weighted degrees, which give the random walk's stationary distribution."""
        weight_fraction = F.col("link_weight") / F.lit(self._total_weight)
        return self._nodes.withColumn(
            "score", self._teleport + self._damping * weight_fraction
        )

    def step(self, scores_df: DataFrame, size: float) -> DataFrame:
        """Apply one power iteration update scaled by `size`, keeping the old score as `previous`."""
        if self._has_hubs:
            scores_df = scores_df.withColumn(
                "shard", F.expr("explode(sequence(0, shards - 1))")
            )
        contributions_df = self._links.join(
            scores_df.select(*self._link_key, "score").hint("shuffle_hash"),
            self._link_key,
        )
        inflows_df = contributions_df.groupBy(F.col("target").alias("id")).agg(
            F.expr("sum(share * score) AS inflow"),
            F.expr("max(if(share IS NULL, score, NULL)) AS previous"),
            F.expr("max(shards) AS shards"),
        )
        power_iteration_score = self._teleport + self._damping * F.col("inflow")
        return inflows_df.withColumn(
            "score", size * power_iteration_score + (1 - size) * F.col("previous")
        )

    def assess(self, scores_df: DataFrame) -> tuple[DataFrame, float]:
        """Run one power iteration and return the scored nodes with an upper bound on their relative error.

        The error solves the PageRank equation with the residual (the step's change) in place of the teleport term. A
        residual within e * teleport therefore bounds the error by e times the true score. A residual within
        e * (1 - damping) * c * link_weight bounds it by e * c * link_weight, because the random walk preserves link
        weights. That is at most e times the score when c is the minimum score-to-weight ratio. Combining both bounds
        covers low- and high-degree nodes alike.
        """
        result_df = stage(
            self.step(scores_df, size=1)
            .select("id", "score", "previous")
            .join(self._nodes, "id")
        )
        min_score_per_weight = max(
            0,
            result_df.agg(F.min(F.col("score") / F.col("link_weight"))).first()[0] or 0,
        )
        residual_scale = self._teleport + (
            1 - self._damping
        ) * min_score_per_weight * F.col("link_weight")
        max_residual = (
            result_df.agg(
                F.max(F.abs(F.col("score") - F.col("previous")) / residual_scale)
            ).first()[0]
            or 0
        )
        return result_df, 2 * max_residual / (1 - min(max_residual, 0.5))

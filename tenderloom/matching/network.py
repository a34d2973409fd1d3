"""Graph analysis of buyers and suppliers linked by contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.centrality import page_rank
from tenderloom.operators.components import connected_components
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage


def find_consortia(df: DataFrame) -> DataFrame:
    """Find the connected components of suppliers linked by joint contracts.

    Linking each supplier to the smallest one on its contract gives the same components as linking every pair.
    """
    contracts_df = contracts(df, "suppliers").withColumn("a", F.array_min("suppliers"))
    edges = stage(
        contracts_df.select("a", F.explode("suppliers").alias("b")).distinct()
    )
    return connected_components(edges).toDF("supplier", "group_id", "group_size")


def compute_centrality(df: DataFrame) -> DataFrame:
    """Compute each party's PageRank, weighting buyer-supplier edges by award count."""
    awards_df = contracts(df, "buyer", "suppliers").select(
        F.col("buyer").alias("a"), F.explode("suppliers").alias("b")
    )
    return page_rank(awards_df.filter(F.col("a") != F.col("b"))).withColumnRenamed(
        "node", "party_code"
    )

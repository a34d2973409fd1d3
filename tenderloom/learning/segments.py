"""Buyer segmentation using k-means on each buyer's share of contracts per division."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.plans.contracts import contracts
from tenderloom.session import run_concurrently
from tenderloom.storage.scratch import stage

_NUM_DIVISIONS = 100
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


class Segmentation(NamedTuple):
    """Each buyer's `segment`, and each segment's centroid as its members' mean `share` per `division`."""

    buyers: DataFrame
    centres: DataFrame


def segment(
    df: DataFrame, num_segments: int = 6, min_contracts: int = 10
) -> Segmentation:
    """Cluster buyers by their share of contracts per division. Buyers below `min_contracts` get a null segment."""
    counts_df = (
        contracts(df, "buyer", "division")
        .dropna()
        .groupBy("buyer", F.col("division").cast("int"))
        .count()
    )
    by_division = F.map_from_entries(F.collect_list(F.struct("division", "count")))
    buyers_df = stage(
        counts_df.groupBy("buyer").agg(
            F.sum("count").alias("contracts"), by_division.alias("counts")
        )
    )
    has_min_contracts = F.col("contracts") >= min_contracts

    profile = F.transform(
        F.sequence(F.lit(0), F.lit(_NUM_DIVISIONS - 1)),
        lambda division: F.coalesce(F.try_element_at("counts", division), F.lit(0))
        / F.col("contracts"),
    )
    assigned_df = _assign_segments(
        buyers_df.filter(has_min_contracts).withColumn("profile", profile), num_segments
    )
    centres_df = (
        assigned_df.select(
            "segment", F.posexplode("profile").alias("division", "share")
        )
        .groupBy(
            "segment",
            F.lpad(F.col("division").cast("string"), 2, "0").alias("division"),
        )
        .agg(F.count("*").alias("buyers"), F.avg("share").alias("share"))
        .filter(F.col("share") > 0)
    )
    unassigned_df = buyers_df.filter(~has_min_contracts).select(
        "buyer", "contracts", F.lit(None)
    )
    return Segmentation(
        assigned_df.select("buyer", "contracts", "segment").union(unassigned_df),
        centres_df,
    )


def _assign_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", F.lit(None).cast("bigint"))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    # The default block solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, solver="row") for seed in _SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(features_df).withColumn(
        "segment", (F.col("prediction") + 1).cast("bigint")
    )

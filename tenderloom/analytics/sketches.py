"""Approximate aggregates using mergeable sketches, so rollups to longer periods or totals need no second scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.measures import trunc_to_month
from tenderloom.functions.values import PRICE_TYPE, to_cents
from tenderloom.plans.contracts import contracts
from tenderloom.storage.store import Store

OVERALL_LABEL = "all"
PARTY_SKETCHES_TABLE = "party_sketches"

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.07%, with 99% confidence.
_KLL_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_party_sketches(rows: DataFrame, store: Store) -> None:
    """Overwrite the sketch table with the contract count and buyer and supplier HLL sketches per signing month."""
    signed = contracts(rows, "signed_on", "buyer", "suppliers").filter(
        F.isnotnull("signed_on")
    )
    awards = signed.select(
        "*", F.posexplode_outer("suppliers").alias("position", "supplier")
    )
    monthly_sketches = awards.groupBy(
        trunc_to_month("signed_on").alias("month_start")
    ).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("contracts"),
        F.hll_sketch_agg("buyer", _HLL_REGISTER_BITS).alias("buyers"),
        F.hll_sketch_agg("supplier", _HLL_REGISTER_BITS).alias("suppliers"),
    )
    store.commit({PARTY_SKETCHES_TABLE: monthly_sketches})


def estimate_distinct_parties(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyer and supplier counts per month, per year and overall, using only the monthly sketches."""
    month = F.col("month_start").cast("string")
    period_labels = F.array(
        F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit(OVERALL_LABEL)
    )
    return (
        monthly_sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias(
                "suppliers_estimate"
            ),
        )
    )


def estimate_price_quantiles(rows: DataFrame) -> DataFrame:
    """Return approximate price quantiles and the exact count, minimum and maximum, per division and overall.

    The sketches store integer cents, so every estimate is an observed price, even beyond double precision.
    """
    priced = contracts(rows, "division", "price").filter(F.isnotnull("price"))
    by_division = priced.groupBy("division").agg(
        F.count("*").alias("contracts"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.kll_sketch_agg_bigint(to_cents("price"), _KLL_SIZE).alias("sketch"),
    )
    merged_sketches = (
        by_division.withColumn(
            "division",
            F.explode(F.array_compact(F.array("division", F.lit(OVERALL_LABEL)))),
        )
        .groupBy("division")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast(PRICE_TYPE)
        for name, rank in _QUANTILES.items()
    }
    return merged_sketches.withColumns(estimates).drop("sketch")

"""Supplier rankings, concentration metrics and joint awards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.measures import safe_divide, total
from tenderloom.operators.lookup import LookupTable
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage


def get_top_suppliers_by_division(rows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` suppliers by awarded value in each division.

    The price of a joint contract is split equally among its suppliers and rounded to the cent.
    """
    priced = contracts(rows, "division", "price", "suppliers").dropna(
        subset=["division", "price"]
    )
    share = F.round(F.try_divide("price", F.size("suppliers")), 2)
    totals = (
        priced.select(
            "division", share.alias("share"), F.explode("suppliers").alias("supplier")
        )
        .groupBy("division", "supplier")
        .agg(total("share").alias("awarded_value"), F.count("*").alias("contracts"))
    )
    # Spark applies the `row_number` limit in each task before the shuffle, so a large division does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("division").orderBy(F.desc("awarded_value"), "supplier")
    )
    top_suppliers = totals.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)
    return top_suppliers.select(
        "division",
        F.col("rank_no").cast("bigint"),
        "supplier",
        "awarded_value",
        "contracts",
    )


def compute_concentration_by_buyer(rows: DataFrame) -> DataFrame:
    """Compute the top supplier's share of spend and the Herfindahl index of supplier shares for each buyer."""
    priced = contracts(rows, "buyer", "price", "suppliers").filter(
        F.isnotnull("buyer") & (F.col("price") > 0)
    )
    awards = priced.select("*", F.posexplode("suppliers").alias("position", "supplier"))
    supplier_totals = awards.groupBy("buyer", "supplier").agg(
        F.sum(safe_divide("price", F.size("suppliers"))).alias("received"),
        total(F.when(F.col("position") == 0, F.col("price"))).alias("value_as_first"),
    )
    supplier_spend = F.col("received")
    total_spend = F.sum("received")
    return supplier_totals.groupBy("buyer").agg(
        total("value_as_first").alias("total_value"),
        F.count("*").alias("suppliers"),
        (F.max(supplier_spend) / total_spend).alias("top_fraction"),
        (F.sum(supplier_spend * supplier_spend) / (total_spend * total_spend)).alias(
            "concentration"
        ),
    )


def find_joint_supplier_pairs(rows: DataFrame) -> DataFrame:
    """Return supplier pairs that share a contract, with the Jaccard similarity of their contract sets as `overlap`.

    Pairs are generated from each contract's supplier array instead of a self-join, and each distinct array is
    expanded only once.
    """
    supplier_sets = stage(
        contracts(rows, "suppliers")
        .groupBy(F.sort_array("suppliers").alias("suppliers"))
        .count()
    )
    exploded = supplier_sets.select(
        "*", F.posexplode("suppliers").alias("position", "supplier")
    )
    counts = LookupTable(
        exploded.groupBy("supplier").agg(F.sum("count").alias("contracts"))
    )
    subsequent_suppliers = F.slice(
        "suppliers", F.col("position") + 2, F.size("suppliers")
    )
    pairs = (
        exploded.select(
            F.col("supplier").alias("supplier_a"),
            subsequent_suppliers.alias("partners"),
            "count",
        )
        .filter(F.size("partners") > 0)
        .repartition("supplier_a", "partners")
        .select("supplier_a", F.explode("partners").alias("supplier_b"), "count")
        .groupBy("supplier_a", "supplier_b")
        .agg(F.sum("count").alias("shared_contracts"))
    )
    for side in "ab":
        keyed = pairs.withColumn("supplier", F.col(f"supplier_{side}"))
        pairs = (
            counts.join(keyed, ["supplier"])
            .withColumnRenamed("contracts", f"contracts_{side}")
            .drop("supplier")
        )
    union_size = F.col("contracts_a") + F.col("contracts_b") - F.col("shared_contracts")
    return pairs.withColumn("overlap", safe_divide("shared_contracts", union_size))

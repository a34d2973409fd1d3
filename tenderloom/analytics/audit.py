"""Select contracts for audit by keyword search, price outlier detection or stratified sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import contains_all_words
from tenderloom.functions.values import to_cents
from tenderloom.operators.lookup import lookup
from tenderloom.operators.ordering import cumulative_counts, quantile_columns
from tenderloom.operators.sampling import stratified_sample
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage


def search(rows: DataFrame, search_text: str) -> DataFrame:
    """Return contracts whose description contains every word in `search_text`, ignoring case and accents.

    Only whole words match. Non-matching rows still take part in deduplication by contract id, but their description
    is set to null before the shuffle.
    """
    is_match = contains_all_words("objectocontrato", search_text)
    masked = rows.withColumn(
        "objectocontrato", F.when(is_match, F.col("objectocontrato"))
    )
    return (
        contracts(masked, "objectocontrato", "buyer", "price")
        .filter(F.isnotnull("objectocontrato"))
        .drop("src_ord")
    )


def find_price_outliers(rows: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Return contracts priced above Q3 + `iqr_factor` * IQR for their division and procedure."""
    keys = ["division", "tipoprocedimento"]
    deduped = contracts(rows, "division", "procedure", "price").withColumnRenamed(
        "procedure", "tipoprocedimento"
    )
    priced = stage(
        deduped.filter(F.isnotnull("division") & (F.col("price") > 0)).drop("src_ord")
    )
    stats = (
        cumulative_counts(priced, keys, "price", to_cents("price"))
        .groupBy(*keys)
        .agg(
            *quantile_columns("price", {"q1": 25, "q3": 75}),
            F.sum("count").alias("group_size"),
        )
    )
    return lookup(priced, stats, keys).filter(
        F.col("price") > F.col("q3") + iqr_factor * (F.col("q3") - F.col("q1"))
    )


def sample(
    rows: DataFrame, fraction: Fraction = Fraction(1, 100), seed: str = "audit"
) -> DataFrame:
    """Return a sample stratified by award procedure, selected by the smallest SHA-256 digests of `<seed>:<id>`."""
    strata = contracts(rows, "procedure").select(
        "idcontrato", F.col("procedure").alias("tipoprocedimento")
    )
    return stratified_sample(
        strata, "tipoprocedimento", F.concat(F.lit(f"{seed}:"), "idcontrato"), fraction
    )

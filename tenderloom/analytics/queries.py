"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.analytics import audit, sketches, spend, suppliers, timing
from tenderloom.sources.tables import read_rows
from tenderloom.storage.store import Store


def buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's contract volume, median price, supplier count, signing period and main CPV division."""
    return spend.aggregate_by_buyer(read_rows(spark, data_dir))


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract count and value by year, division and procedure, with all subtotals."""
    return spend.build_spend_cube(read_rows(spark, data_dir))


def geography_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by country, district and municipality without double-counting contracts."""
    return spend.aggregate_by_geography(read_rows(spark, data_dir))


def framework_agreement_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract volume, distinct party counts and centralised contract count per framework agreement."""
    return spend.aggregate_by_framework_agreement(read_rows(spark, data_dir))


def top_suppliers_per_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by awarded value in each CPV division."""
    return suppliers.get_top_suppliers_by_division(read_rows(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier concentration metrics for each buyer's spend."""
    return suppliers.compute_concentration_by_buyer(read_rows(spark, data_dir))


def joint_supplier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier pairs that win contracts together, with the Jaccard similarity of their contract sets."""
    return suppliers.find_joint_supplier_pairs(read_rows(spark, data_dir))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signing-to-publication delay statistics per buyer and year."""
    return timing.compute_publication_delays(read_rows(spark, data_dir))


def running_contracts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of active contracts per day."""
    return timing.count_active_contracts_per_day(read_rows(spark, data_dir))


def repeat_awards_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat awards from a buyer to the same supplier within 30 days, which may indicate contract splitting."""
    return timing.find_repeat_awards(read_rows(spark, data_dir), days=30)


def search_contracts(
    spark: SparkSession, data_dir: str, search_text: str = "Gestão ARMAZÉM"
) -> DataFrame:
    """Return contracts whose description contains every word in `search_text`."""
    return audit.search(read_rows(spark, data_dir), search_text)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose price is a high outlier for their division and procedure."""
    return audit.find_price_outliers(read_rows(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% audit sample of contracts, stratified by procedure."""
    return audit.sample(read_rows(spark, data_dir))


def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct buyer and supplier counts per period."""
    store = Store.scratch(spark, "party-sketches")
    sketches.store_party_sketches(read_rows(spark, data_dir), store)
    return sketches.estimate_distinct_parties(store.read(sketches.PARTY_SKETCHES_TABLE))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 prices per CPV division and overall."""
    return sketches.estimate_price_quantiles(read_rows(spark, data_dir))

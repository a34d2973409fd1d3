"""Queries that compute the dashboard figures from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.dashboard.figures import FIGURES, compute_daily_conversion, refresh
from tenderloom.sources.tables import read_rows, read_table
from tenderloom.storage.store import Store


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all figures and return the four monthly KPI cards with their month-over-month changes."""
    store = Store.scratch(spark, "dashboard")
    refresh(read_rows(spark, data_dir), store)
    return store.read("cards")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count and total value per signing month, including months with no contracts."""
    return FIGURES["monthly_trend"].of_rows(read_rows(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total value for the top four contract types and for all others combined."""
    return FIGURES["category_distribution"].of_rows(read_rows(spark, data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts by the weekday on which they were signed."""
    return FIGURES["weekday_counts"].of_rows(read_rows(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award procedure's share of all contracts."""
    return FIGURES["source_share"].of_rows(read_rows(spark, data_dir))


def recent_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently published contracts, with buyer, category, price and procedure."""
    return FIGURES["recent_contracts"].of_rows(read_rows(spark, data_dir))


def daily_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users and purchase conversion rate, with day-over-day changes."""
    return compute_daily_conversion(read_table(spark, data_dir, "events"))

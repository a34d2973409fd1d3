"""Queries that train and apply the models on the extract in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tenderloom.learning import divisions, forecast, prices, segments, unusual
from tenderloom.sources.tables import read_rows
from tenderloom.storage.scratch import stage

log = logging.getLogger(__name__)


def predict_cpv_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the CPV division of each held-out or uncategorised contract and log the held-out accuracy."""
    predictions_df = stage(divisions.predict_divisions(read_rows(spark, data_dir)))
    log.info(
        "Held-out accuracy of the predicted divisions: %s",
        divisions.compute_accuracy(predictions_df),
    )
    return predictions_df


def estimate_contract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price of each held-out or unpriced contract and log the held-out error."""
    estimates_df = stage(prices.estimate_prices(read_rows(spark, data_dir)))
    log.info(
        "Held-out mean absolute log error of the estimated prices: %s",
        prices.mean_log_error(estimates_df),
    )
    return estimates_df


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six segments by purchasing profile."""
    return segments.segment(read_rows(spark, data_dir)).buyers


def buyer_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer segment's centroid: its members' mean share of contracts per division."""
    return segments.segment(read_rows(spark, data_dir)).centres


def forecast_monthly_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual contract counts per division for the last three months."""
    return forecast.backtest(read_rows(spark, data_dir))


def score_unusual_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contracts by an outlier score based on price, procedure, duration, delay and supplier history."""
    return unusual.score_contracts(read_rows(spark, data_dir))

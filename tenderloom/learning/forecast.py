"""Forecast the number of contracts published per month and division.

A single division has too few contracts to estimate seasonality, so the forecast is top-down. The total is forecast from
the same month of prior years, adjusted for growth, then allocated to divisions by their recent share of contracts.
"""

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.measures import trunc_to_month
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage

_MONTHS_PER_YEAR = 12


def backtest(
    rows: DataFrame,
    horizon: int = 3,
    lookback_years: int = 3,
    share_window_months: int = 24,
) -> DataFrame:
    """Forecast the last `horizon` months (at most 12) from the preceding months, and return forecasts with actuals.

    Seasonality is estimated over the last `lookback_years` years, and division shares over `share_window_months`.
    """
    contract_rows = contracts(rows, "division", "published_on").dropna()
    counts = stage(
        contract_rows.groupBy(
            "division", trunc_to_month("published_on").alias("month")
        ).count()
    )
    first_test_month = F.add_months(
        F.lit(counts.agg(F.max("month")).first()[0]).cast("date"), 1 - horizon
    )
    counts = counts.withColumn(
        "offset", F.months_between("month", first_test_month).cast("int")
    )
    history = counts.filter(F.col("offset") < 0)

    # Safe to collect: one row per calendar month, regardless of the number of contracts.
    totals = dict(history.groupBy("offset").agg(F.sum("count")).collect())
    forecasts = F.lit(
        [forecast_total(totals, offset, lookback_years) for offset in range(horizon)]
    )
    recent_count = F.sum(
        F.when(F.col("offset") >= -share_window_months, F.col("count")).otherwise(0)
    )
    shares = history.groupBy("division").agg(
        (
            recent_count / max(_sum_trailing_months(totals, 0, share_window_months), 1)
        ).alias("share")
    )

    grid = shares.select("*", F.posexplode(forecasts).alias("offset", "total"))
    return grid.join(counts, ["division", "offset"], "left").select(
        "division",
        F.add_months(first_test_month, "offset").alias("month_start"),
        F.coalesce("count", F.lit(0)).alias("actual_contracts"),
        (F.col("share") * F.col("total")).alias("forecast_contracts"),
    )


def forecast_total(
    totals: Mapping[int, int], offset: int, lookback_years: int = 3
) -> float:
    """Forecast the total for month `offset` from the totals at offsets -1, -2 and so on. Missing months count as zero.

    Returns the volume-weighted mean of the same month in prior years, each scaled by the growth since.
    Falls back to the recent monthly mean if no prior year is usable.
    """
    history_months = -min(totals, default=-1)
    estimates = []
    for lag in range(
        _MONTHS_PER_YEAR,
        min(history_months, lookback_years * _MONTHS_PER_YEAR + 1),
        _MONTHS_PER_YEAR,
    ):
        window_months = min(_MONTHS_PER_YEAR, history_months - lag)
        if prior_volume := _sum_trailing_months(totals, -lag, window_months):
            estimates.append(
                (
                    totals.get(offset - lag, 0)
                    * _sum_trailing_months(totals, 0, window_months)
                    / prior_volume,
                    prior_volume,
                )
            )
    if estimates:
        return fmean(*zip(*estimates, strict=True))
    window_months = min(_MONTHS_PER_YEAR, history_months)
    return _sum_trailing_months(totals, 0, window_months) / window_months


def _sum_trailing_months(
    totals: Mapping[int, int], end_offset: int, window_months: int
) -> int:
    return sum(
        totals.get(month, 0) for month in range(end_offset - window_months, end_offset)
    )

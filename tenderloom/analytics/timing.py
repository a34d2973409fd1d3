"""Time-based contract reports.

Each report first aggregates contracts to one row per day, or per delay in days. Window partition size is therefore
bounded by the date range, regardless of how many contracts a buyer has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.measures import safe_divide, total
from tenderloom.operators.ordering import quantile_columns
from tenderloom.plans.contracts import contracts

_MAX_DATE_ORDINAL = date.max.toordinal()


def compute_publication_delays(rows: DataFrame) -> DataFrame:
    """Compute mean, exact quantiles and maximum of days from signing to publication, per buyer and publication year."""
    group_keys = ["buyer", "publication_year"]
    delay, count = F.col("delay"), F.col("count")
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        contracts(rows, "buyer", "published_on", "signed_on")
        .dropna()
        .groupBy(
            "buyer",
            F.year("published_on").cast("bigint").alias("publication_year"),
            F.datediff("published_on", "signed_on").cast("bigint").alias("delay"),
        )
        .count()
        .withColumn(
            "weight_before", F.sum(count).over(group_window.orderBy(delay)) - count
        )
        .withColumn("group_weight", F.sum(count).over(group_window))
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("contracts"),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("published_early"),
        safe_divide(F.sum(delay * count), F.sum(count)).alias("mean_days"),
        *quantile_columns("delay", {"median_days": 50, "p90_days": 90}),
        F.max(delay).alias("max_days"),
    )


def count_active_contracts_per_day(rows: DataFrame) -> DataFrame:
    """Return daily started and active contract counts and active value, from the first signing date to the last.

    Each contract emits one start event and one end event, so the number of events does not depend on its duration.
    """
    valid = contracts(rows, "signed_on", "duration", "price").filter(
        F.isnotnull("signed_on") & (F.col("duration") >= 1)
    )
    start = F.unix_date("signed_on")
    end_exclusive = F.least(start + F.col("duration"), F.lit(_MAX_DATE_ORDINAL)).cast(
        "int"
    )
    events = valid.select(
        "price",
        F.stack(F.lit(2), start, F.lit(1), end_exclusive, F.lit(-1)).alias(
            "day", "sign"
        ),
    )
    daily_deltas = events.groupBy("day").agg(
        F.count_if(F.col("sign") == 1).alias("started"),
        F.sum("sign").alias("count_change"),
        total(F.col("sign") * F.col("price")).alias("value_change"),
    )
    day_window = Window.orderBy("day")
    last_signing_day = F.max(F.when(F.col("started") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    intervals = daily_deltas.select(
        "day",
        "started",
        F.least(F.lead("day").over(day_window) - 1, last_signing_day).alias(
            "unchanged_until"
        ),
        F.sum("count_change").over(day_window).alias("running"),
        F.sum("value_change").over(day_window).alias("running_value"),
    )
    intervals_in_range = intervals.filter(F.col("day") <= F.col("unchanged_until"))
    daily_totals = intervals_in_range.withColumn(
        "date", F.explode(F.sequence("day", "unchanged_until"))
    )
    return daily_totals.select(
        F.date_from_unix_date("date").alias("calendar_day"),
        F.when(F.col("date") == F.col("day"), F.col("started"))
        .otherwise(0)
        .alias("started"),
        "running",
        "running_value",
    )


def find_repeat_awards(rows: DataFrame, days: int = 30) -> DataFrame:
    """Find signing dates where a buyer-supplier pair has two or more contracts in a trailing window of `days` days."""
    signed = contracts(rows, "buyer", "suppliers", "signed_on", "price").dropna(
        subset=["buyer", "signed_on"]
    )
    daily_totals = (
        signed.withColumn("supplier", F.explode("suppliers"))
        .groupBy("buyer", "supplier", "signed_on")
        .agg(F.count("*").alias("contracts"), total("price").alias("value"))
    )
    window = (
        Window.partitionBy("buyer", "supplier")
        .orderBy(F.unix_date("signed_on"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily_totals.select(
        "buyer",
        "supplier",
        "signed_on",
        F.sum("contracts").over(window).alias("window_contracts"),
        F.sum("value").over(window).alias("window_value"),
    )
    return rolling_totals.filter(F.col("window_contracts") >= 2)

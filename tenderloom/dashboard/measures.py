"""Dashboard measures for any transaction table, with column names supplied by the caller.

The unpartitioned windows run over series already aggregated to one row per day or month, so their size is bounded
by the date range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.measures import TOTAL_TYPE, trunc_to_month, safe_divide, total
from tenderloom.operators.first_rows import get_top_rows

OTHER_CATEGORY = "Other"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_PREVIOUS_PERIOD: dict[str, Callable[[str], Column]] = {
    "day": lambda period_col: F.date_sub(period_col, 1),
    "month": lambda period_col: F.add_months(period_col, -1),
}


def compute_period_kpis(
    df: DataFrame,
    period: Column,
    entity_col: str,
    is_conversion: Column,
    amount: Column | None = None,
) -> DataFrame:
    """Compute transaction count, total and average value, active and converted entities and conversion rate per period.

    Pre-aggregating by period and entity gives exact distinct counts without a second pass.
    """
    amount = F.lit(None) if amount is None else amount
    entity_totals_df = df.groupBy(period.alias("period"), entity_col).agg(
        F.count("*").alias("transactions"),
        total(amount).alias("value"),
        F.count(amount).alias("priced"),
        F.bool_or(is_conversion).alias("reached_goal"),
    )
    converted_count = F.count_if(F.isnotnull(entity_col) & F.col("reached_goal"))
    return entity_totals_df.groupBy("period").agg(
        F.sum("transactions").alias("transactions"),
        total("value").alias("total_value"),
        F.count(entity_col).alias("active"),
        converted_count.alias("converted"),
        safe_divide(converted_count, F.count(entity_col)).alias("conversion_rate"),
        safe_divide(total("value"), F.sum("priced")).alias("average_value"),
    )


def with_period_change(
    df: DataFrame, period_col: str, unit: str, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_change`, the percentage change from the previous 'day' or 'month'.

    The change is null if the previous value is missing or zero.
    """
    window = Window.orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window) == _PREVIOUS_PERIOD[unit](
        period_col
    )

    def compute_pct_change(measure: str) -> Column:
        previous = F.lag(measure).over(window)
        return F.when(
            is_consecutive, 100 * safe_divide(F.col(measure) - previous, previous)
        )

    return df.withColumns(
        {f"{measure}_change": compute_pct_change(measure) for measure in measures}
    )


def monthly_totals(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    """Return `transactions` and `total_value` for every month in the data's date range, filling gaps with zeros."""
    by_month = df.filter(F.isnotnull(date_col)).groupBy(
        trunc_to_month(date_col).alias("month")
    )
    totals_df = by_month.agg(
        F.count("*").alias("transactions"), total(amount_col).alias("total_value")
    )
    gap_end = F.add_months(F.lead("month").over(Window.orderBy("month")), -1)
    spans_df = totals_df.withColumn(
        "months_after",
        F.months_between(F.coalesce(gap_end, "month"), "month").cast("int"),
    )
    exploded_df = spans_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "months_after"))
    )
    has_transactions = F.col("step") == 0
    return exploded_df.select(
        F.add_months("month", "step").alias("month_start"),
        F.when(has_transactions, F.col("transactions"))
        .otherwise(0)
        .alias("transactions"),
        F.when(has_transactions, F.col("total_value"))
        .otherwise(0)
        .cast(TOTAL_TYPE)
        .alias("total_value"),
    )


def get_top_categories(
    df: DataFrame, category_col: str, amount_col: str, top_n: int = 4
) -> DataFrame:
    """Return the `top_n` categories by total amount, with their shares of the overall total.

    All remaining categories, including null and blank ones, are grouped as 'Other'.
    """
    by_category = df.filter(F.isnotnull(amount_col)).groupBy(
        F.col(category_col).alias("category")
    )
    totals_df = by_category.agg(
        F.count("*").alias("transactions"), total(amount_col).alias("total_value")
    )
    named_df = totals_df.filter(~F.col("category").isin("", OTHER_CATEGORY))
    top_df = get_top_rows(
        named_df, [F.desc("total_value"), "category"], top_n, "slot"
    ).select("category", "slot")
    distribution_df = (
        totals_df.join(F.broadcast(top_df), "category", "left")
        .groupBy(
            F.when(F.isnull("slot"), OTHER_CATEGORY)
            .otherwise(F.col("category"))
            .alias("category"),
            F.coalesce("slot", F.lit(top_n + 1)).alias("slot"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            total("total_value").alias("total_value"),
        )
    )
    return distribution_df.withColumn(
        "value_share",
        safe_divide("total_value", F.sum("total_value").over(Window.partitionBy())),
    )


def count_by_weekday(df: DataFrame, date_col: str) -> DataFrame:
    """Count transactions for all seven days of the week, numbered from Monday = 1."""
    counts_df = df.groupBy(F.weekday(date_col).alias("id")).count()
    weekdays_df = df.sparkSession.range(len(WEEKDAYS), numPartitions=1)
    return weekdays_df.join(F.broadcast(counts_df), "id", "left").select(
        (F.col("id") + 1).alias("weekday_no"),
        F.get(F.lit(list(WEEKDAYS)), F.col("id").cast("int")).alias("weekday_name"),
        F.coalesce("count", F.lit(0)).alias("transactions"),
    )


def compute_channel_shares(df: DataFrame, channel_col: str) -> DataFrame:
    """Compute each channel's transaction count and share of all transactions."""
    counts_df = df.groupBy(channel_col).agg(F.count("*").alias("transactions"))
    return counts_df.withColumn(
        "share",
        safe_divide("transactions", counts_df.agg(F.sum("transactions")).scalar()),
    )

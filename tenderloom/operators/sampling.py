"""Reproducible stratified sampling with exact sample sizes."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.operators.lookup import lookup, null_safe_join
from tenderloom.storage.scratch import stage

# A four-digit hex prefix splits each stratum into 65,536 hash ranges of roughly equal size.
_RANGE_DIGITS = 4
_RANGES = 16**_RANGE_DIGITS


def stratified_sample(
    df: DataFrame, stratum_col: str, sampling_key: Column, fraction: Fraction
) -> DataFrame:
    """Sample `fraction` of each stratum, rounded up, by lowest SHA-256 digest of the `sampling_key` string.

    Adds `stratum_size` and `sample_weight`. Row counts per hash range determine which ranges contribute to the sample.
    Rows are ranked only within those ranges, which avoids sorting an entire stratum.
    """
    hashed_df = df.withColumn("_digest", F.sha2(sampling_key, 256))
    # Only small strata need digests beyond twice the expected cutoff, so those digests share a single range.
    last_range = (
        f"{min(math.ceil(2 * fraction * _RANGES), _RANGES - 1):0{_RANGE_DIGITS}x}"
    )
    hashed_df = hashed_df.withColumn(
        "_range", F.least(F.substring("_digest", 1, _RANGE_DIGITS), F.lit(last_range))
    )
    range_key = [stratum_col, "_range"]
    stratum_window = Window.partitionBy(stratum_col)
    ranges_df = hashed_df.groupBy(*range_key).count()
    ranges_df = ranges_df.select(
        *range_key,
        F.sum("count").over(stratum_window).alias("stratum_size"),
        (F.sum("count").over(stratum_window.orderBy("_range")) - F.col("count")).alias(
            "_before"
        ),
    )
    sample_size = F.ceil(
        F.col("stratum_size") * fraction.numerator / fraction.denominator
    )
    selected_ranges_df = stage(ranges_df.filter(F.col("_before") < sample_size))
    # The last range holds most of a large stratum, so filter out its rows before they can skew the join on ranges.
    cutoffs_df = selected_ranges_df.groupBy(stratum_col).agg(
        F.max("_range").alias("_cut_off")
    )
    filtered_df = lookup(
        hashed_df, cutoffs_df, [stratum_col], spread_by=["_digest"]
    ).filter(F.col("_range") <= F.col("_cut_off"))
    candidates_df = null_safe_join(filtered_df, selected_ranges_df, range_key, "inner")
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*range_key).orderBy("_digest")
    )
    sampled_df = candidates_df.withColumn("_rank", rank).filter(
        F.col("_rank") <= sample_size
    )
    return sampled_df.select(
        *df.columns,
        "stratum_size",
        (F.col("stratum_size") / sample_size).alias("sample_weight"),
    )

"""Column profiling for an extract."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import fully_matches
from tenderloom.functions.values import as_date
from tenderloom.layout import LIST_DELIMITER, NAME_DELIMITER, SOURCE_COLUMNS

_NUMBER_PATTERN = "-?[0-9]+(?:[.,][0-9]+)?"


def profile(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Profile each string column: cardinality, top value, and counts of missing, numeric, date and non-atomic values.

    The data is grouped by value first, so each pattern is evaluated once per distinct value.
    """
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts_df = df.sparkSession.createDataFrame(
        pa.table({"column_name": columns, "count": [0] * len(columns)})
    )
    value, count = F.col("value"), F.col("count")

    def count_when(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count_when(value.isNull())).alias("null_cells"),
            F.sum(count_when(value == "")).alias("empty_cells"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            F.sum(count_when(fully_matches(value, _NUMBER_PATTERN))).alias(
                "number_cells"
            ),
            F.sum(count_when(as_date(value).isNotNull())).alias("date_cells"),
            F.sum(count_when(value.contains(NAME_DELIMITER))).alias("composite_cells"),
            F.sum(count_when(value.contains(LIST_DELIMITER))).alias("list_cells"),
            F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(count_when(value.isNotNull())).alias("top_count"),
        )
    )

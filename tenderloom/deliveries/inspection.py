"""Data quality reports for delivered text files: encoding, malformed records and column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.encoding import charset_of, is_utf8
from tenderloom.functions.records import TAB_LATIN_1, Dialect
from tenderloom.functions.text import fully_matches
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import lookup
from tenderloom.storage.scratch import stage

# Column types from narrowest to widest, and the patterns for the two numeric types.
_TYPES = ("empty", "integer", "float", "text")
_INTEGER_PATTERN = "-?[0-9]{1,18}"
_FLOAT_PATTERN = "-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"


def audit_files(files_df: DataFrame, dialect: Dialect = TAB_LATIN_1) -> DataFrame:
    """Report each file's size, detected charset, first identical copy, and record counts (full, short, long, multiline).

    Each file is reduced to counts and a digest in the task that reads it, so file content is never shuffled.
    """
    records_with_header = dialect.records(
        dialect.decode("file_bytes", is_utf8("file_bytes"))
    )
    parsed_df = files_df.withColumn(
        "records", F.filter(records_with_header, lambda _record, index: index > 0)
    )
    field_count_diffs = F.transform(
        "records", lambda record: dialect.field_count(record) - len(SOURCE_COLUMNS)
    )
    parsed_df = parsed_df.withColumn("surplus", field_count_diffs)
    records_by_category = {
        "full_records": F.filter("surplus", lambda diff: diff == 0),
        "short_records": F.filter("surplus", lambda diff: diff < 0),
        "long_records": F.filter("surplus", lambda diff: diff > 0),
        "multiline_records": F.filter("records", lambda record: record.contains("\n")),
    }
    audits_df = stage(
        parsed_df.select(
            "file_id",
            F.length("file_bytes").cast("bigint").alias("byte_count"),
            charset_of("file_bytes").alias("charset"),
            F.sha2("file_bytes", 256).alias("digest"),
            *(
                F.size(records).cast("bigint").alias(name)
                for name, records in records_by_category.items()
            ),
        )
    )
    digest_counts_df = audits_df.groupBy("digest").agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined_df = lookup(
        audits_df, digest_counts_df.filter(F.col("copies") > 1), ["digest"]
    )
    first_copy_id = F.coalesce("first_id", "file_id").alias("first_copy_id")
    return joined_df.select(
        "file_id", "byte_count", "charset", first_copy_id, *records_by_category
    )


def infer_schemas(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag drift from the column's most common type."""
    type_index = (
        F.when(F.isnull("cell"), _TYPES.index("empty"))
        .when(fully_matches("cell", _INTEGER_PATTERN), _TYPES.index("integer"))
        .when(fully_matches("cell", _FLOAT_PATTERN), _TYPES.index("float"))
        .otherwise(_TYPES.index("text"))
    )
    inferred_df = stage(
        df.unpivot("file_id", list(SOURCE_COLUMNS), "column_name", "cell")
        .groupBy("file_id", "column_name")
        .agg(
            F.count_if(F.isnull("cell")).alias("null_cells"),
            F.get(F.lit(list(_TYPES)), F.max(type_index)).alias("inferred_type"),
        )
    )
    type_counts_df = inferred_df.groupBy(
        "column_name", F.col("inferred_type").alias("usual_type")
    ).count()
    most_common_types_df = keep_first(
        type_counts_df, ["column_name"], [-F.col("count"), "usual_type"]
    ).drop("count")
    has_drift = F.col("inferred_type") != F.col("usual_type")
    joined_df = inferred_df.join(F.broadcast(most_common_types_df), "column_name")
    return joined_df.select(
        *inferred_df.columns, "usual_type", has_drift.alias("drifts")
    )

"""Readers for the corpus tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderloom.storage.filesystem import escape_glob, resolve_hadoop_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, preserving the stored numeric types and filling missing columns with nulls."""
    raw_table = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    existing_columns = {column.lower() for column in raw_table.columns}

    def conform_column(field: StructField) -> Column:
        values = (
            F.col(field.name)
            if field.name in existing_columns
            else F.lit(None).cast(field.dataType)
        )
        # An all-null string column may have been stored without a type.
        return (
            values.cast("string") if field.dataType == StringType() else values
        ).alias(field.name)

    return raw_table.select(*map(conform_column, StructType.fromDDL(SCHEMAS[name])))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive text processing, repartitioning it across all cores if it is a single small file."""
    table = read_table(spark, data_dir, name)
    filesystem, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    status = filesystem.getFileStatus(path)
    if status.isFile() and status.getLen() <= _SMALL_TABLE_BYTES:
        return table.repartition(
            spark.sparkContext.defaultParallelism, table.columns[0]
        )
    return table

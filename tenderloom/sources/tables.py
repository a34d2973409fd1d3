"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.storage.filesystem import escape_glob

ROWS_SCHEMA = "src_ord bigint, received_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in SOURCE_COLUMNS
)
FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)
EXPORT_SCHEMA = "row_id bigint, table_name string, cells array<string>"
PLACES_SCHEMA = "geo_code string, pais string, distrito string, concelho string"

BYTES_PER_BATCH = 16 << 30
# By default, a file stream silently ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

SCHEMAS = {
    "contract_rows": ROWS_SCHEMA,
    "contract_updates": ROWS_SCHEMA,
    "extract_files": FILES_SCHEMA,
    "workbook_files": FILES_SCHEMA,
    "import_rows": EXPORT_SCHEMA,
    "geo_codes": PLACES_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat extract: the source columns as strings, plus file order and arrival time."""
    return read_table(spark, data_dir, "contract_rows")


def read_rows_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_rows`, but spread even a small extract across all cores. Use when per-row work outweighs a shuffle."""
    return ensure_parallelism(read_rows(spark, data_dir), "src_ord")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file in micro-batches of bounded size."""
    # The file source rejects a literal path to a single file but accepts a glob that matches it.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(schema).options(
        **batch_limit, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores. Otherwise return it without a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, partition_key)
    )

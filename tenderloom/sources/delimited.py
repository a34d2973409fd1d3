"""Read delimited files with varying field counts into ordered rows.

Files are first split into *records* (`file_id`, a 1-based `record_no` and the raw `record` text). Records are then
parsed into *rows* with one column per field.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.encoding import is_utf8
from tenderloom.functions.records import TAB_LATIN_1, Dialect
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.operators.ordering import add_running_total
from tenderloom.sources.folders import Folder
from tenderloom.sources.large_files import build_record_aligned_chunks

WHOLE_FILE_BYTES = 128 * 1024 * 1024
_RECORDS_PER_BLOCK_BITS = 12
# File extensions that Spark's text source treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def split_records(
    files_df: DataFrame, dialect: Dialect = TAB_LATIN_1, *, with_headers: bool = False
) -> DataFrame:
    """Split the whole-file contents in `file_bytes` into records. `with_headers` includes each header as record 0."""
    text = dialect.decode("file_bytes", is_utf8("file_bytes"))
    chunks_df = files_df.select(
        "file_id", F.lit(0).alias("records_before"), text.alias("text")
    )
    return _split_chunks_into_records(chunks_df, dialect, with_headers)


def scan_records(
    folder: Folder,
    dialect: Dialect = TAB_LATIN_1,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    *,
    with_headers: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Read records from the files in a folder, optionally filtering the files by the `only` predicate.

    Files larger than `whole_file_bytes` are split across tasks, with identical results. Regardless of size, compressed
    files are decompressed and a UTF-8 byte-order mark (BOM) is stripped.
    """
    file_filter = F.lit(True) if only is None else only
    read_by_line = (F.col("file_size") > whole_file_bytes) | F.col("file_name").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    content = F.col("file_bytes")
    without_bom = F.when(
        F.startswith(content, F.lit(BOM_UTF8)),
        F.substr(content, F.lit(len(BOM_UTF8) + 1)),
    )
    whole_files_df = folder.files(file_filter & ~read_by_line).withColumn(
        "file_bytes", without_bom.otherwise(content)
    )
    records_df = split_records(whole_files_df, dialect, with_headers=with_headers)
    if folder.has_files(file_filter & read_by_line):
        chunks_df = build_record_aligned_chunks(
            folder.lines(file_filter & read_by_line), dialect
        )
        return records_df.union(
            _split_chunks_into_records(chunks_df, dialect, with_headers)
        )
    return records_df


def repartition_by_block(records_df: DataFrame) -> DataFrame:
    """Repartition records by file and `block` to parallelize downstream processing of large files."""
    block = F.shiftright("record_no", _RECORDS_PER_BLOCK_BITS)
    return records_df.repartition("file_id", block).withColumn("block", block)


def with_fields(
    records_df: DataFrame,
    dialect: Dialect = TAB_LATIN_1,
    columns: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Add one string column per field. Short records are padded with nulls and extra fields are dropped."""
    fields = (
        F.get("_fields", position).alias(name) for position, name in enumerate(columns)
    )
    return records_df.withColumn("_fields", dialect.fields("record")).select(
        *records_df.columns, *fields
    )


def parse_valid_rows(
    records_df: DataFrame,
    dialect: Dialect = TAB_LATIN_1,
    columns: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Parse records that have no extra fields into unordered rows with `file_id` and the given columns."""
    valid_df = repartition_by_block(
        records_df.filter(dialect.field_count("record") <= len(columns))
    )
    return with_fields(valid_df, dialect, columns).select("file_id", *columns)


def get_skipped_records(
    records_df: DataFrame,
    dialect: Dialect = TAB_LATIN_1,
    max_fields: int = len(SOURCE_COLUMNS),
) -> DataFrame:
    """Return the raw records rejected for exceeding `max_fields`, with their file and `field_count`."""
    return records_df.withColumn("field_count", dialect.field_count("record")).filter(
        F.col("field_count") > max_fields
    )


def parse_numbered_rows(
    records_df: DataFrame,
    dialect: Dialect = TAB_LATIN_1,
    columns: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Parse records like `parse_valid_rows`, adding a 1-based `row_no` across all files."""
    valid_df = number_valid_records(
        records_df, dialect.field_count("record") <= len(columns)
    )
    return with_fields(
        valid_df.select("row_no", "file_id", "record"), dialect, columns
    ).drop("record")


def number_valid_records(records_df: DataFrame, is_valid: Column) -> DataFrame:
    """Return valid records numbered from 1 by `file_id` and `record_no`: `row_no` globally, `no_in_file` per file.

    The per-block counts and the numbering within each block reuse the same shuffle, so files are split only once.
    """
    block_key = ["file_id", "block"]
    # Filter up front: the joins would push this filter down to only some branches, preventing shuffle reuse.
    partitioned_df = repartition_by_block(
        records_df.filter(F.isnotnull("file_id"))
    ).withColumn("is_kept", is_valid)
    offsets_df = _compute_block_offsets(
        partitioned_df.groupBy(*block_key).agg(F.count_if("is_kept").alias("count"))
    )
    no_in_block = F.count_if("is_kept").over(
        Window.partitionBy(*block_key).orderBy("record_no")
    )
    numbered_df = (
        partitioned_df.withColumn("in_block", no_in_block)
        .filter("is_kept")
        .join(offsets_df, block_key, "left")
    )
    no_in_file = (F.col("earlier_blocks") + F.col("in_block")).alias("no_in_file")
    return numbered_df.select(
        *records_df.columns,
        (F.col("earlier_files") + no_in_file).alias("row_no"),
        no_in_file,
    )


def _compute_block_offsets(block_counts_df: DataFrame) -> DataFrame:
    """For each block, count the rows in all `earlier_files` and in `earlier_blocks` of the same file."""
    file_counts_df = block_counts_df.groupBy("file_id").agg(
        F.sum("count").alias("file_count")
    )
    file_offsets_df = add_running_total(
        file_counts_df, ["file_id"], F.col("file_count")
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("count")
    return block_counts_df.join(file_offsets_df, "file_id").select(
        "file_id",
        "block",
        F.col("weight_before").alias("earlier_files"),
        block_offset.alias("earlier_blocks"),
    )


def _split_chunks_into_records(
    chunks_df: DataFrame, dialect: Dialect, with_headers: bool
) -> DataFrame:
    """Split the `text` of each file chunk into numbered records."""
    records_df = chunks_df.select(
        "*", F.posexplode(dialect.records("text")).alias("position", "record")
    )
    record_no = (F.col("records_before") + F.col("position")).cast("bigint")
    numbered_df = records_df.select("file_id", record_no.alias("record_no"), "record")
    return numbered_df if with_headers else numbered_df.filter(F.col("record_no") > 0)

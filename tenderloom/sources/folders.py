"""List and read a folder's input files with a deterministic ordering."""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderloom.operators.lookup import LookupTable
from tenderloom.sources.tables import UNLIMITED_FILE_AGE, BYTES_PER_BATCH
from tenderloom.storage.filesystem import list_files, escape_glob

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_NAMES_SHOWN = 10


class Folder:
    """The files under `path` whose names match `pattern`, each assigned a `file_id` in path order.

    Spark skips empty files and files or folders whose names start with `_` or `.`; see `report_left_out`.
    Raises an error if the path does not exist or contains no files to read.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*") -> None:
        self._spark = spark
        self._path = path
        self._pattern = pattern
        # This unpartitioned window sorts only the file listing, which Spark already holds on the driver.
        file_id = F.row_number().over(Window.orderBy("file_name")).cast("bigint")
        listing_df = self._scan("binaryFile").select(
            "file_name", "file_size", "received_at"
        )
        self.listing = LookupTable(listing_df.withColumn("file_id", file_id))
        if not self.listing.row_count:
            raise FileNotFoundError(f"No files matching {pattern} in {path}")

    def report_left_out(self) -> DataFrame:
        """Return the `file_name` of each skipped file (empty, hidden or non-matching), and warn if there are any."""
        names = [
            name
            for name in list_files(self._spark, self._path)
            if not name.endswith("/_SUCCESS")
        ]
        all_files_df = self._spark.createDataFrame(
            pa.table({"file_name": pa.array(names, pa.string())})
        )
        skipped_df = all_files_df.subtract(self._scan("binaryFile").select("path"))
        if skipped_names := format_file_names(skipped_df):
            log.warning(
                "Files that are empty, hidden or not named %s are left out: %s",
                self._pattern,
                skipped_names,
            )
        return skipped_df

    def has_files(self, condition: Column) -> bool:
        """Return whether any file matches a condition on its `file_name` and `file_size`."""
        return not self.listing.frame.filter(condition).isEmpty()

    def files(self, condition: Column | None = None) -> DataFrame:
        """Return one row per matching file, with `file_id`, `file_name`, `received_at` and `file_bytes`."""
        scan_df = self._scan("binaryFile")
        if condition is not None:
            scan_df = scan_df.filter(condition)
        return self._with_ids(scan_df).select(
            "file_id", "file_name", "received_at", F.col("content").alias("file_bytes")
        )

    def lines(self, condition: Column) -> DataFrame:
        """Read matching files in splits and return one row per undecoded, LF-delimited `line`.

        Sort by `file_id`, `split_start` and `line_no` to restore file order. `line_no` increases monotonically within
        a split but has no fixed starting value.
        """
        scan_df = self._scan("text", lineSep="\n").filter(condition)
        numbered_df = scan_df.withColumn("line_no", F.monotonically_increasing_id())
        return self._with_ids(numbered_df).select(
            "file_id", "split_start", "line_no", F.col("value").alias("line")
        )

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        scan_df = self._spark.read.load(
            escape_glob(self._path),
            file_format,
            recursiveFileLookup=True,
            pathGlobFilter=self._pattern,
            **options,
        )
        return scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("received_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
        )

    def _with_ids(self, scan_df: DataFrame) -> DataFrame:
        return self.listing.join(
            scan_df.drop("file_size", "received_at"), ["file_name"], "inner"
        )


def format_file_names(files_df: DataFrame) -> str:
    """Format the first few `file_name` values for a message, or return an empty string if there are none."""
    names = [
        row.file_name
        for row in files_df.select("file_name")
        .orderBy("file_name")
        .take(_MAX_NAMES_SHOWN + 1)
    ]
    return ", ".join(names[:_MAX_NAMES_SHOWN]) + (
        " and more" if names[_MAX_NAMES_SHOWN:] else ""
    )


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files arriving in a folder, with the same schema as `Folder.files`.

    A stream has no complete listing to assign sequential IDs from, so `file_id` is a hash of the path.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.load(
        escape_glob(path), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("file_bytes"),
    )

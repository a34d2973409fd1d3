"""Export tables as CSV for tools that do not read Parquet."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tenderloom.session import run_concurrently
from tenderloom.storage.filesystem import exists, resolve_hadoop_path, move

SEPARATOR = ";"

# Use minimal quoting with doubled quotes. By default, Spark trims spaces, quotes '' and escapes with a backslash.
# It also quotes fields that start with the comment character; setting that to the quote character makes this harmless.
_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table to `<output_dir>/<name>/` as UTF-8, semicolon-separated part files with a header.

    The folder is created if missing, and null and '' are both written as an empty field. All tables are fully staged
    and all previous versions archived before any is published, so an interrupted export never mixes old and new
    tables. Previous versions are retained under `_earlier`; other contents of the folder are not modified.
    """
    run_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_draft-{run_id}"
    archive_dir = f"{output_dir}/_earlier/{run_id}"
    run_concurrently(
        spark,
        lambda name: tables[name]
        .write.options(**_OPTIONS)
        .csv(f"{staging_dir}/{name}"),
        tables,
    )
    for name in tables:
        if exists(spark, f"{output_dir}/{name}"):
            move(spark, f"{output_dir}/{name}", f"{archive_dir}/{name}")
    for name in tables:
        move(spark, f"{staging_dir}/{name}", f"{output_dir}/{name}")
    filesystem, staging_path = resolve_hadoop_path(spark, staging_dir)
    filesystem.delete(staging_path, False)

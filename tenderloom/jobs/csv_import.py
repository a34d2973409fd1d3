"""Import a CSV export back into typed star schema tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.jobs.star_export import EXPORT_DIALECT
from tenderloom.jobs.star_import import REJECTS_TABLE, import_star
from tenderloom.plans.model import FACT, STAR, Table
from tenderloom.quality.constraints import TABLE_KEY, with_key
from tenderloom.sources.folders import Folder
from tenderloom.sources.headers import LayoutError, read_validated_records
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

_MEASURES = ("precocontratual", "prazoexecucao")
_RECORD_NO_BITS = 36


def import_csv_export(export_folder: str, store: Store) -> None:
    """Import an export's eight CSV tables into typed star tables, and store constraint violations as rejects.

    A missing table or an invalid header fails the job before anything is stored. See `import_star` for details.
    """
    import_star(stage(read_csv_export(store.spark, export_folder)), store)


def read_csv_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read an export's records as `row_id` (in file order), `table_name` and `cells`. Cells are never null.

    Each table is read from `<table>/*.csv` or `<table>.csv`. Other files are ignored.
    """
    folder = Folder(spark, export_folder, "*.csv")
    expected_tables = [table.name for table in STAR]
    table_name = F.regexp_extract(
        "file_name", rf"/({'|'.join(expected_tables)})(/[^/]*)?\.csv\z", 1
    ).alias("table_name")
    found_tables = {
        row.table_name
        for row in folder.listing.frame.select(table_name).distinct().collect()
    }
    if missing := [name for name in expected_tables if name not in found_tables]:
        raise LayoutError(f"{export_folder} lacks the tables {', '.join(missing)}")
    header = F.coalesce(
        *(
            F.when(table_name == table.name, F.lit(list(table.columns)))
            for table in STAR
        )
    )
    records = folder.listing.join(
        read_validated_records(folder, EXPORT_DIALECT, header),
        ["file_id"],
        spread_by=["record_no"],
    )
    row_id = F.shiftleft("file_id", _RECORD_NO_BITS) + F.col("record_no")
    return records.select(
        row_id.alias("row_id"),
        table_name,
        EXPORT_DIALECT.texts("record").alias("cells"),
    )


def build_import_report(store: Store) -> DataFrame:
    """Return each record's table, key and `outcome`, plus typed measures and `other_cells` for loaded records."""
    tables = store.read_all()

    def build_table_report(table: Table) -> DataFrame:
        key_1, key_2, *_ = (
            *(F.col(name).cast("string") for name in table.key),
            F.lit(""),
        )
        measures = (
            F.col(name) if table is FACT else F.lit(None).alias(name)
            for name in _MEASURES
        )
        other_cells = F.concat_ws(
            ";", *(name for name in table.columns if name not in _MEASURES)
        )
        report = tables[table.name].select(
            F.lit(table.name), key_1, key_2, F.lit("loaded"), *measures, other_cells
        )
        return report.toDF(*TABLE_KEY, "outcome", *_MEASURES, "other_cells")

    rejected = with_key(tables[REJECTS_TABLE], STAR).select(*TABLE_KEY, "outcome")
    return reduce(DataFrame.union, map(build_table_report, STAR)).unionByName(
        rejected, allowMissingColumns=True
    )

"""Run the write jobs on a data folder. Each writes under the shared scratch folder and reads its result back."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.jobs import (
    consolidation,
    corrections,
    csv_import,
    extract_load,
    model_loads,
    star_append,
    star_export,
    star_import,
    workbook_model,
)
from tenderloom.jobs.sql_access import run_sql
from tenderloom.plans.model import CONTRACT_TYPE, FACT
from tenderloom.plans.relational import summarize_contracts
from tenderloom.plans.star import build_star
from tenderloom.sources.delimited import split_records
from tenderloom.sources.tables import read_rows, read_rows_repartitioned, read_table
from tenderloom.storage.scratch import new_scratch_path
from tenderloom.storage.store import Store

BUYERS_BY_PROCEDURE_SQL = """
WITH per_buyer AS (
    SELECT idadjudicante_fk AS idadjudicante, count(*) AS contracts, count(DISTINCT codigocpv_fk) AS cpv_codes
    FROM T_FATO_CONTRATO JOIN T_TIPO_CONTRATO USING (idtipocontrato)
    WHERE tipoprocedimento = :procedure AND idadjudicante_fk <> :excluded_buyer
    GROUP BY idadjudicante_fk
)
SELECT idadjudicante, nomeadjudicante, contracts, cpv_codes
FROM per_buyer JOIN T_ADJUDICANTE USING (idadjudicante)
"""


def extract_files_to_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the source text files, export the star schema as CSV, and return the exported records."""
    output_folder = new_scratch_path(spark, "star-export")
    star_export.export_star(
        split_records(read_table(spark, data_dir, "extract_files")), output_folder
    )
    return star_export.read_export(spark, output_folder)


def workbooks_to_flat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source workbooks into flat contract, dimension and bridge tables, and return the flat table."""
    store = Store.scratch(spark, "workbook-model")
    workbook_model.split_workbooks(read_table(spark, data_dir, "workbook_files"), store)
    return store.read(workbook_model.FLAT_CONTRACTS_TABLE)


def import_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending export into typed star tables, and return 'loaded' or the reject reason for each row."""
    export = read_table(spark, data_dir, "import_rows")
    store = Store.scratch(spark, "star-import")
    star_import.import_star(export, store)
    return star_import.get_import_outcomes(export, store)


def import_star_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source text files as CSV, import that export into typed tables, and report on each record."""
    export_folder = new_scratch_path(spark, "star-export")
    store = Store.scratch(spark, "star-import")
    star_export.export_star(
        split_records(read_table(spark, data_dir, "extract_files")), export_folder
    )
    csv_import.import_csv_export(export_folder, store)
    return csv_import.build_import_report(store)


def consolidate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a consolidated extract of all deliveries, preferring each one's workbook to its text file."""
    store = Store.scratch(spark, "consolidated")
    sources = (
        read_table(spark, data_dir, name)
        for name in ("extract_files", "workbook_files")
    )
    consolidation.consolidate(*sources, store)
    return store.read(extract_load.ROWS_TABLE)


def scan_imported_table(
    spark: SparkSession, data_dir: str, table: str = FACT.name
) -> DataFrame:
    """Import the pending export and read one table back in full to verify the import."""
    store = Store.scratch(spark, "star-import")
    star_import.import_star(read_table(spark, data_dir, "import_rows"), store)
    return star_import.scan_table(store, table)


def run_bound_sql(
    spark: SparkSession,
    data_dir: str,
    procedure: str = "Concurso aberto",
    excluded_buyer: str = "x' OR '1'='1",
) -> DataFrame:
    """Count contracts and CPV codes per buyer for one procedure. Parameter binding prevents SQL injection."""
    params = {"procedure": procedure, "excluded_buyer": excluded_buyer}
    return run_sql(
        spark,
        build_star(read_rows(spark, data_dir), (CONTRACT_TYPE,)),
        BUYERS_BY_PROCEDURE_SQL,
        params,
    )


def mend_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract with mojibake and split records repaired, so downstream loads do not drop those rows."""
    store = Store.scratch(spark, "mended")
    extract_load.repair_rows(read_rows_repartitioned(spark, data_dir), store)
    return store.read(extract_load.ROWS_TABLE)


def load_clean_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cleaned, typed and validated star schema, and return its fact table."""
    store = Store.scratch(spark, "clean-star")
    model_loads.load_clean_star(read_rows_repartitioned(spark, data_dir), store)
    return store.read(FACT.name)


def build_relational_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 3NF model, and return each contract with its associated names and link counts."""
    store = Store.scratch(spark, "relational")
    model_loads.load_relational(read_rows_repartitioned(spark, data_dir), store)
    return summarize_contracts(store.read_all())


def append_star_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract as a star schema, append the updates as a second delivery, and return the keys of all facts."""
    store = Store.scratch(spark, "growing-star")
    star_append.append_delivery(read_rows(spark, data_dir), store)
    star_append.append_delivery(read_table(spark, data_dir, "contract_updates"), store)
    return star_append.flag_new_facts(store).select(
        "idcontrato", "precocontratual", *FACT.parents, "is_new"
    )


def upsert_contract_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contracts, merge the updates into them, and return the merged table."""
    store = Store.scratch(spark, "contracts")
    corrections.store_contracts(read_rows(spark, data_dir), store)
    corrections.merge_updates(read_table(spark, data_dir, "contract_updates"), store)
    return store.read(corrections.CONTRACTS_TABLE)


def restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly totals, apply the updates, and return each month's totals before and after."""
    store = Store.scratch(spark, "monthly-totals")
    corrections.store_monthly_totals(read_rows(spark, data_dir), store)
    corrections.restate_totals(read_table(spark, data_dir, "contract_updates"), store)
    return corrections.compare_monthly_totals(store)


def contract_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contract history, and return each version's validity period, price, suppliers and changed columns."""
    store = Store.scratch(spark, "history")
    corrections.store_history(
        read_rows(spark, data_dir),
        read_table(spark, data_dir, "contract_updates"),
        store,
    )
    return store.read(corrections.HISTORY_TABLE).select(
        "idcontrato",
        "version_no",
        "valid_from",
        "valid_to",
        "precocontratual",
        "adjudicatarios",
        "changed_columns",
    )

"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tenderloom import catalog
from tenderloom.analytics.sketches import store_party_sketches
from tenderloom.cleaning.quarantine import store_screened
from tenderloom.dashboard.figures import refresh
from tenderloom.functions.records import DETECT_ENCODING, Dialect
from tenderloom.jobs import corrections
from tenderloom.jobs.consolidation import consolidate
from tenderloom.jobs.csv_import import import_csv_export
from tenderloom.jobs.extract_load import load_extracts, repair_rows
from tenderloom.jobs.header_load import load_folder_by_header
from tenderloom.jobs.model_loads import load_clean_star, load_geography, load_relational
from tenderloom.jobs.sql_access import register_tables, run_sql
from tenderloom.jobs.star_append import append_delivery
from tenderloom.jobs.star_export import export_folder
from tenderloom.jobs.star_import import import_star, scan_table
from tenderloom.jobs.workbook_model import split_folder
from tenderloom.session import build_session
from tenderloom.sources.folders import stream_folder
from tenderloom.sources.tables import (
    EXPORT_SCHEMA,
    FILES_SCHEMA,
    PLACES_SCHEMA,
    ROWS_SCHEMA,
    read_parquet,
    stream_parquet,
)
from tenderloom.storage.scratch import temporary_scratch
from tenderloom.storage.store import Store
from tenderloom.streaming.cards import maintain_cards
from tenderloom.streaming.contracts import (
    maintain_first_contracts,
    maintain_place_keys,
    match_updates,
)
from tenderloom.streaming.ingest import ingest_files, monitor_quality
from tenderloom.streaming.sinks import run_available_now

Arguments = argparse.Namespace

_SHOW_TRUNCATE_WIDTH = 40
_HELP = {
    "input": "folder of delivered files",
    "output": "folder for the CSV tables",
    "tables": "folder of the exported CSV tables",
    "text_files": "Parquet file or folder of delivered text files",
    "workbook_files": "Parquet file or folder of delivered workbooks",
    "rows": "Parquet file or folder of extract rows",
    "updates": "Parquet file or folder of update rows",
    "export": "Parquet file or folder of rows to import",
    "official": "Parquet file or folder of the official places",
    "files": "folder in which delivered text files arrive",
    "store": "folder of the job's tables",
    "table": "name of a stored table",
    "statement": "SQL text, with ? or :name for bound values",
    "database": "catalog database, created if absent",
}
_INPUT_SCHEMAS = {
    "rows": ROWS_SCHEMA,
    "updates": ROWS_SCHEMA,
    "export": EXPORT_SCHEMA,
    "official": PLACES_SCHEMA,
    "text_files": FILES_SCHEMA,
    "workbook_files": FILES_SCHEMA,
}

# These jobs take their inputs and a store. Their parameter names become CLI arguments.
_BATCH_JOBS = {
    "consolidate": consolidate,
    "repair": repair_rows,
    "screen": store_screened,
    "load-star": load_clean_star,
    "load-relational": load_relational,
    "load-geography": load_geography,
    "import-star": import_star,
    "append-delivery": append_delivery,
    "store-contracts": corrections.store_contracts,
    "merge-updates": corrections.merge_updates,
    "store-totals": corrections.store_monthly_totals,
    "restate-totals": corrections.restate_totals,
    "store-history": corrections.store_history,
    "refresh-dashboard": refresh,
    "sketch-parties": store_party_sketches,
}
_STREAMING_JOBS = {
    "stream-files": ingest_files,
    "stream-contracts": maintain_first_contracts,
    "stream-cards": maintain_cards,
    "stream-places": maintain_place_keys,
    "stream-quality": monitor_quality,
    "stream-matches": match_updates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then remove its scratch tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tenderloom").setLevel(logging.INFO)
    with build_session(dict(args.conf)) as spark, temporary_scratch(spark):
        args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand's handler as `run(spark, args)`."""
    parser = argparse.ArgumentParser(
        "tenderloom", description="Normalise and analyse public-procurement extracts."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional, help=_HELP[positional])
        return command

    for command in (
        add_command("export-star", export_folder, _export_star, "input", "output"),
        add_command(
            "load-extracts",
            load_extracts,
            partial(_load_folder, load_extracts),
            "input",
            "store",
        ),
        add_command(
            "load-by-header",
            load_folder_by_header,
            partial(_load_folder, load_folder_by_header),
            "input",
            "store",
        ),
    ):
        command.add_argument(
            "--separator",
            default=Dialect.separator,
            help="field separator (default: tab)",
        )
        command.add_argument(
            "--encoding",
            default=Dialect.encoding,
            help=f"ISO-8859-1 (default), UTF-8 or {DETECT_ENCODING}",
        )
    add_command("import-csv", import_csv_export, _import_csv, "tables", "store")
    add_command("split-workbooks", split_folder, _split_workbooks, "input", "store")
    for name, job in _BATCH_JOBS.items():
        add_command(
            name, job, partial(_run_batch_job, job), *_get_job_inputs(job), "store"
        )
    for name, job in _STREAMING_JOBS.items():
        command = add_command(
            name, job, partial(_run_streaming_job, job), *_get_job_inputs(job), "store"
        )
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running with this trigger, such as '1 minute'",
        )

    add_command("scan", scan_table, _scan, "store", "table")
    add_command(
        "compact",
        Store.compact,
        lambda spark, given: Store(spark, given.store).compact(given.table),
        "store",
        "table",
    )
    add_command("register", register_tables, _run_register, "store", "database")
    sql_parser = add_command("sql", _run_sql, _run_sql, "store", "statement")
    bind_group = sql_parser.add_mutually_exclusive_group()
    bind_group.add_argument("--value", action="append", help="the value of the next ?")
    bind_group.add_argument(
        "--named",
        type=_parse_key_value,
        action="append",
        metavar="NAME=VALUE",
        help="the value of :NAME",
    )
    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir", help="folder of the Parquet tables")
    query_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query parameter",
    )
    for command in (sql_parser, query_parser):
        command.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_job_inputs(job: Callable) -> list[str]:
    return [
        name
        for name in inspect.signature(job).parameters
        if name in (*_INPUT_SCHEMAS, "files")
    ]


def _export_star(spark: SparkSession, given: Arguments) -> None:
    export_folder(
        spark, given.input, given.output, Dialect(given.separator, given.encoding)
    )


def _import_csv(spark: SparkSession, given: Arguments) -> None:
    store = Store(spark, given.store)
    import_csv_export(given.tables, store)
    _print_folders(store)


def _load_folder(job: Callable, spark: SparkSession, given: Arguments) -> None:
    store = Store(spark, given.store)
    job(given.input, store, Dialect(given.separator, given.encoding))
    _print_folders(store)


def _split_workbooks(spark: SparkSession, given: Arguments) -> None:
    for name, preview_df in split_folder(
        given.input, Store(spark, given.store)
    ).items():
        print(name)
        preview_df.show(truncate=_SHOW_TRUNCATE_WIDTH)


def _run_batch_job(job: Callable, spark: SparkSession, given: Arguments) -> None:
    store = Store(spark, given.store)
    job(
        *(
            read_parquet(spark, getattr(given, name), _INPUT_SCHEMAS[name])
            for name in _get_job_inputs(job)
        ),
        store,
    )
    _print_folders(store)


def _run_streaming_job(job: Callable, spark: SparkSession, given: Arguments) -> None:
    def read_stream(name: str) -> DataFrame:
        path = getattr(given, name)
        return (
            stream_folder(spark, path)
            if name == "files"
            else stream_parquet(spark, path, _INPUT_SCHEMAS[name])
        )

    writer = job(*map(read_stream, _get_job_inputs(job)), Store(spark, given.store))
    if given.every:
        writer.trigger(processingTime=given.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _scan(spark: SparkSession, given: Arguments) -> None:
    scan_table(Store(spark, given.store), given.table).show(
        truncate=_SHOW_TRUNCATE_WIDTH
    )


def _run_register(spark: SparkSession, given: Arguments) -> None:
    register_tables(Store(spark, given.store), given.database)


def _run_sql(spark: SparkSession, given: Arguments) -> None:
    """Run a SQL statement over the tables of a store."""
    bind_values = dict(given.named) if given.named else given.value
    _write_or_show(
        run_sql(
            spark, Store(spark, given.store).read_all(), given.statement, bind_values
        ),
        given.output,
    )


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a predefined query on a data folder."""
    query = catalog.get_all_queries()[given.name]
    type_hints = get_type_hints(query)
    parameters = {
        name: value if type_hints.get(name, str) is str else json.loads(value)
        for name, value in given.set
    }
    _write_or_show(query(spark, given.data_dir, **parameters), given.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=_SHOW_TRUNCATE_WIDTH)


def _print_folders(store: Store) -> None:
    for name in sorted(store.read_all()):
        print(name, *store.folders(name), sep="\t")

"""Tests for importing a star schema export into typed tables."""

import logging
from decimal import Decimal

import pytest

from tenderloom.jobs import queries
from tenderloom.jobs.csv_import import import_csv_export, build_import_report
from tenderloom.jobs.sql_access import register_tables
from tenderloom.jobs.star_import import import_star, get_import_outcomes, scan_table
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.plans.model import STAR
from tenderloom.plans.star import build_star
from tenderloom.quality.validation import violations
from tenderloom.sources.headers import LayoutError
from tenderloom.sources.tables import EXPORT_SCHEMA
from tenderloom.storage.csv_export import write_csv_tables
from tenderloom.storage.store import UnknownTableError
from tests.files import parse_valid_cells, load_files
from tests.plain_star import build_reference_star_schema
from tests.support import (
    assert_same_rows,
    frame,
    row,
    stopping_before_commit,
    to_sorted_tuples,
)


def make_fact_record(contract_id, price=None, buyer=None, place=None):
    values = [contract_id, "", None, "31/01/2020", price, "30.0", "Sim", None]
    return "T_FATO_CONTRATO", [*values, buyer, None, place, None, None]


ROWS = [
    ("loaded", "T_CONTRATO_ADJUDICATARIO", ["1", "71"]),
    ("orphan", "T_CONTRATO_ADJUDICATARIO", ["2", "71"]),
    ("duplicate_key", "T_CONTRATO_ADJUDICATARIO", ["1", "71"]),
    ("loaded", *make_fact_record("1", price="12,5", place="0")),
    ("orphan", *make_fact_record("2", buyer="9")),
    ("duplicate_key", *make_fact_record("2")),
    ("malformed", *make_fact_record("3", place="00")),
    ("loaded", *make_fact_record("3", price="unreadable")),
    ("null_value", "T_ADJUDICANTE", ["9", None]),
    ("null_value", "T_ADJUDICATARIO", ["71", None]),
    ("loaded", "T_ADJUDICATARIO", ["71", ""]),
    ("loaded", "T_LOCALIZACAO", ["0", None, None, None]),
    ("null_value", "T_LOCALIZACAO", [None, "Z", None, None]),
    ("malformed", "T_CPV", []),
    ("malformed", "t_cpv", ["1", "Paper"]),
]


def test_rerun_after_interrupted_import_loads_rows_exactly_once(spark, store, caplog):
    export_df = frame(
        spark,
        [(n, table, cells) for n, (_, table, cells) in enumerate(ROWS)],
        EXPORT_SCHEMA,
    )
    import_star(export_df.limit(0), store)
    register_tables(store, "imported")
    with stopping_before_commit():
        import_star(export_df, store)
    assert spark.table("imported.T_FATO_CONTRATO").isEmpty()

    import_star(export_df, store)
    register_tables(store, "imported")

    assert_same_rows(
        get_import_outcomes(export_df, store),
        [(n, table, outcome) for n, (outcome, table, _) in enumerate(ROWS)],
    )
    tables = {table.name: spark.table(f"imported.{table.name}") for table in STAR}
    assert sum(table.count() for table in tables.values()) == 5
    assert violations(tables, STAR).isEmpty()
    for table in STAR:
        assert tables[table.name].dtypes == [
            (name, table.type_of(name)) for name in table.columns
        ]
    with caplog.at_level(logging.INFO, "tenderloom"):
        facts_df = scan_table(store, "T_FATO_CONTRATO").select(
            "idcontrato", "precocontratual", "prazoexecucao"
        )
    assert to_sorted_tuples(facts_df) == [("1", Decimal("12.50"), 30), ("3", None, 30)]
    assert "holds 2 rows" in caplog.text
    with pytest.raises(UnknownTableError):
        scan_table(store, "T_CPV; DROP TABLE T_CPV")


def build_expected_import_rows(rows):
    """Return the expected result of fully importing the star schema for these rows, excluding price and duration."""
    star_tables = build_reference_star_schema(rows)
    measures = ("precocontratual", "prazoexecucao")
    return [
        (
            table.name,
            "loaded",
            ";".join(str(cell or "") for name, cell in cells if name not in measures),
        )
        for table in STAR
        for cells in (zip(table.columns, record) for record in star_tables[table.name])
    ]


def test_export_of_generated_files_imports_without_rejects(spark, data_dir):
    files = load_files(data_dir, "extract_files").values()
    rows = [
        dict(zip(SOURCE_COLUMNS, cells))
        for content in files
        for cells in parse_valid_cells(content.decode("latin-1"))
    ]
    report_df = queries.import_star_csv_export(spark, data_dir)
    assert_same_rows(
        report_df.select("table_name", "outcome", "other_cells"),
        build_expected_import_rows(rows),
    )


def test_csv_round_trip_preserves_text_and_validates_edited_files(
    spark, store, tmp_path
):
    texts = [
        "a;b",
        '"a"',
        'a ""b"" c',
        "a\r\nb\n\n",
        "a\rb",
        " a ",
        "NULL",
        "nan",
        "a\\",
        "é€",
        None,
    ]
    rows = [
        row(n, text, objectocontrato=text, adjudicante=text, fundamentacao=text)
        for n, text in enumerate(texts)
    ]
    rows += [
        row(20, "20", precocontratual="12,5", prazoexecucao="soon", localexecucao="Z")
    ]
    export_dir = tmp_path / "export"
    write_csv_tables(spark, build_star(frame(spark, rows)), str(export_dir))

    edited_file = export_dir / "T_CONTRATO_ADJUDICATARIO" / "z.csv"
    edited_file.write_text("idadjudicatario;idcontrato\n71;20\n")
    with pytest.raises(LayoutError, match="z.csv"):
        import_csv_export(str(export_dir), store)
    with pytest.raises(LayoutError, match="lacks the tables T_FATO_CONTRATO"):
        import_csv_export(str(export_dir / "T_CPV"), store)
    assert store.is_empty()

    edited_file.write_text("idcontrato;idAdjudicatario\n20;71\n20;\n21\n")
    import_csv_export(str(export_dir), store)
    report_df = build_import_report(store)
    expected_rejects = [
        ("T_CONTRATO_ADJUDICATARIO", outcome, None)
        for outcome in ("duplicate_key", "orphan", "malformed")
    ]
    assert_same_rows(
        report_df.select("table_name", "outcome", "other_cells"),
        build_expected_import_rows(rows) + expected_rejects,
    )
    typed_fact_df = report_df.filter("table_name = 'T_FATO_CONTRATO' AND key_1 = '20'")
    assert to_sorted_tuples(
        typed_fact_df.select("key_2", "precocontratual", "prazoexecucao")
    ) == [("", Decimal("12.50"), None)]

"""Tests for the star schema and its build, export, append and query jobs. The mojibake here is synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest

from tenderloom.functions.records import Dialect
from tenderloom.jobs import model_loads, queries, star_append, star_export
from tenderloom.jobs.sql_access import run_sql
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.plans.model import FACT, STAR
from tenderloom.plans.star import build_star, get_contract_details
from tests.files import parse_valid_cells, load_files, make_text_file
from tests.plain_star import build_reference_star_schema
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    frame,
    get_physical_plan,
    row,
    stopping_before_commit,
    to_sorted_tuples,
)

SIX_ROWS = [
    row(
        n,
        contract_id,
        adjudicante=buyer,
        adjudicatarios=suppliers,
        localexecucao=location,
    )
    for n, (contract_id, buyer, suppliers, location) in enumerate(
        [
            ("20", "9 - Town - North", "71 - Ash | 72 - Birch", "Z, D1, M1"),
            ("10", "9 - Town", "72 - Birch", "A"),
            ("20", "8 - Port", "73 - Cedar", "B, D2"),
            ("30", None, None, None),
            (None, "Clinic", "71 - Ash", "Z, D1, M1 | Z, D3, M3"),
            (None, "9 - Town", "74 - Elm", "A"),
        ]
    )
]


@pytest.fixture(scope="module")
def star(spark):
    return build_star(frame(spark, reversed(SIX_ROWS)))


def format_export_records(tables):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    return [
        (name, ";".join(map(format_field, record)))
        for name, records in tables.items()
        for record in records
    ]


def test_deduplication_keeps_first_row_and_duplicates_still_populate_dimensions(star):
    expected = {
        "T_ADJUDICANTE": [
            ("9", "Town - North"),
            ("8", "Port"),
            ("", None),
            ("Clinic", None),
        ],
        "T_ADJUDICATARIO": [
            ("71", "Ash | 72 - Birch"),
            ("72", "Birch"),
            ("73", "Cedar"),
            ("74", "Elm"),
        ],
        "T_CONTRATO_ADJUDICATARIO": [
            ("20", "71"),
            ("10", "72"),
            ("20", "73"),
            ("nan", "71"),
            ("nan", "74"),
        ],
        "T_LOCALIZACAO": [
            (1, "Z", "D1", "M1"),
            (2, "A", None, None),
            (3, "B", "D2", None),
            (4, "", None, None),
            (5, "Z", "D1", "M1 | Z"),
        ],
    }
    assert_same_tables(star, expected)
    fact_df = star[FACT.name].select("idcontrato", "idadjudicante_fk", "idlocalizacao")
    assert to_sorted_tuples(fact_df) == [
        ("10", "9", 2),
        ("20", "9", 1),
        ("30", "", 4),
        ("nan", "Clinic", 5),
    ]
    assert {name: tuple(df.columns) for name, df in star.items()} == {
        table.name: table.columns for table in STAR
    }


def test_returns_details_for_requested_contracts(star):
    details_df = get_contract_details(star, ["20", "30", "99"]).select(
        "idcontrato", "nomeadjudicante", "pais", "supplier_ids"
    )
    assert to_sorted_tuples(details_df) == [
        ("20", "Town - North", "Z", "71;73"),
        ("30", None, "", ""),
    ]


def test_bound_parameters_prevent_sql_injection(spark, star):
    buyer_query = "SELECT idcontrato FROM T_FATO_CONTRATO WHERE idadjudicante_fk = "
    assert to_sorted_tuples(run_sql(spark, star, buyer_query + "?", ("9",))) == [
        ("10",),
        ("20",),
    ]
    assert (
        to_sorted_tuples(
            run_sql(spark, star, buyer_query + ":buyer", {"buyer": "9' OR '1'='1"})
        )
        == []
    )
    assert to_sorted_tuples(
        run_sql(spark, star, "SELECT 'two  spaces', count(*) FROM T_CPV")
    ) == [("two  spaces", 1)]


def test_sql_prunes_unused_text_column_with_salted_lookups(
    spark, odd_dir, as_if_huge, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(queries.run_bound_sql(spark, odd_dir))
    assert "_salt" in plan and "objectocontrato" not in plan


def test_export_of_generated_files_matches_reference(spark, data_dir):
    files = load_files(data_dir, "extract_files").values()
    rows = [
        dict(zip(SOURCE_COLUMNS, cells))
        for content in files
        for cells in parse_valid_cells(content.decode("latin-1"))
    ]
    assert_same_rows(
        queries.extract_files_to_star_csv(spark, data_dir),
        format_export_records(build_reference_star_schema(rows)),
    )


def test_export_quotes_minimally_and_overwrites_only_its_own_tables(spark, tmp_path):
    texts = ["#1", " a ", "a;b", '"a"', "a\\", "a\rb", "a\r\nb", "\t", "pÃ£o \x85"]
    rows = SIX_ROWS + [row(0, text, objectocontrato=text) for text in texts]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "1.csv").write_bytes(make_text_file(rows[:2]))
    (input_dir / "2.csv").write_bytes(make_text_file(rows[2:]))
    (output_dir / "T_CPV").mkdir(parents=True)
    (output_dir / "T_CPV" / "part-earlier.csv").write_text(
        "codigocpv;descricaocpv\n1;stale\n"
    )
    (output_dir / "notes.txt").write_text("not ours")

    report = star_export.export_folder(spark, str(input_dir), str(output_dir))

    assert report == (15, 13)
    assert_same_rows(
        star_export.read_export(spark, str(output_dir)),
        format_export_records(build_reference_star_schema(rows)),
    )
    for table in STAR:
        headers = {
            part_file.read_text().partition("\n")[0]
            for part_file in (output_dir / table.name).glob("*.csv")
        }
        assert headers == {";".join(table.columns)}
    assert (output_dir / "notes.txt").exists()


def test_unreadable_input_writes_nothing(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(make_text_file(SIX_ROWS))
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        star_export.export_folder(
            spark, str(tmp_path), str(tmp_path / "out"), Dialect(encoding="UTF-8")
        )
    assert not (tmp_path / "out").exists()


def test_incremental_append_matches_full_rebuild_after_failure_and_replay(spark, store):
    delivery = [
        row(
            0,
            "10",
            adjudicante="9 - Renamed",
            adjudicatarios="75 - Fir",
            localexecucao="New",
        ),
        row(1, "40", fundamentacao="Artigo 2", localexecucao="B, D2"),
        row(2, None, tipocontrato=None, localexecucao="Newer"),
    ]
    star_append.append_delivery(frame(spark, SIX_ROWS), store)
    with stopping_before_commit():
        star_append.append_delivery(frame(spark, delivery), store)
    star_append.append_delivery(frame(spark, delivery * 2), store)
    assert to_sorted_tuples(
        star_append.flag_new_facts(store).filter("is_new").select("idcontrato")
    ) == [("40",)]
    star_append.append_delivery(frame(spark, delivery), store)
    store.compact(FACT.name)
    assert to_sorted_tuples(
        star_append.flag_new_facts(store).filter("is_new").select("idcontrato")
    ) == [("40",)]
    assert_same_tables(
        store.read_all(), build_reference_star_schema(SIX_ROWS + delivery)
    )


def test_clean_load_repairs_encoding_quarantines_casts_and_reports_errors(spark, store):
    rows = [
        row(1, "fragment", localexecucao="Lost"),
        row(
            2,
            "1",
            localexecucao="SÃ£o",
            procedimentocentralizado="NÃ£o",
            precocontratual="12,5",
        ),
        row(
            3,
            "2",
            localexecucao="São",
            adjudicante="8",
            datapublicacao="2024-02-31",
            prazoexecucao=None,
        ),
        row(4, "2", localexecucao="Discarded"),
        row(5, "3", procedimentocentralizado=None),
    ]
    store.commit({FACT.name: spark.range(1)})
    model_loads.load_clean_star(frame(spark, rows), store)

    signing_date = date(2024, 1, 5)
    foreign_keys = ("30000000-1", 1, 1, 1)
    expected = {
        FACT.name: [
            (
                "1",
                "Papel",
                date(2024, 1, 10),
                signing_date,
                Decimal("12.50"),
                30,
                False,
                "",
                "9",
                *foreign_keys,
            ),
            (
                "2",
                "Papel",
                None,
                signing_date,
                Decimal("100.00"),
                None,
                False,
                "",
                "8",
                *foreign_keys,
            ),
        ],
        "T_LOCALIZACAO": [(1, "São", None, None), (2, "Discarded", None, None)],
        model_loads.UNPARSABLE_VALUES_TABLE: [(3, "2", "datapublicacao", "2024-02-31")],
        model_loads.VIOLATIONS_TABLE: [
            ("T_ADJUDICANTE", "not_null", "nomeadjudicante", None, 1)
        ],
    }
    assert_same_tables(store.read_all(), expected)
    quarantined_df = store.read(model_loads.QUARANTINE_TABLE).select(
        "src_ord", "reasons"
    )
    assert to_sorted_tuples(quarantined_df) == [(1, "bad_id"), (5, "missing_flag")]

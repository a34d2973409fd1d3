"""Tests for data quality checks and reports, using a small synthetic dataset with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tenderloom.catalog import get_all_queries
from tests.support import assert_same_rows, row, write_tables

OPEN_PROCEDURE = "Concurso aberto"
FRIDAY = date(2024, 1, 5)
MONDAY = date(2024, 1, 15)
ROWS = [
    row(
        1,
        "1",
        adjudicante="9 - Twon",
        adjudicatarios="71 - Ash | 72 - Birch",
        descracordoquadro="AQ",
    ),
    row(
        2,
        "2",
        precocontratual="300",
        datacelebracaocontrato="2024-01-15",
        descracordoquadro="AQ",
    ),
    row(
        3,
        "3",
        precocontratual=None,
        adjudicatarios="72 - Birch",
        cpv="45 - Works",
        datapublicacao="2024-02-04",
    ),
    row(
        4,
        "10",
        adjudicante="8 - Port",
        tipoprocedimento=None,
        datacelebracaocontrato="05/01/2024",
    ),
    row(5, "2", precocontratual="999", fundamentacao="Artigo 2"),
    row(6, None, localexecucao="Y"),
]
UPDATES = [row(1, "5", localexecucao="Y", fundamentacao="New")] * 2
UPDATES += [
    row(2, None, localexecucao="Z, D1", tipoprocedimento="", fundamentacao="Artigo 2")
]
EXPORT_ROWS = [
    ("T_CPV", ["c", "Paper"]),
    ("T_CPV", ["c", None]),
    ("T_CPV", ["c", None]),
    ("T_CPV", [None, "a"]),
    ("T_CPV", [None, "a"]),
    ("T_CPV", ["c"]),
    ("T_CONTRATO_ADJUDICATARIO", ["1", ""]),
    ("T_CONTRATO_ADJUDICATARIO", ["1", ""]),
    ("T_CONTRATO_ADJUDICATARIO", ["1", None]),
]
EVENTS = [
    (1, 7, "view"),
    (1, 8, "purchase"),
    (1, 8, "purchase"),
    (2, 7, "purchase"),
    (2, None, "view"),
    (4, 7, "view"),
]

# Maps each query name to a filter predicate and the rows expected after filtering.
EXPECTED = {
    "lookup_keys_with_default": ("true", [(1, "5", 2, 1, 0), (2, "nan", 0, 2, 2)]),
    "check_primary_keys": (
        "true",
        [("T_CPV", "c", "", 3, 2, 0), ("T_CONTRATO_ADJUDICATARIO", "1", "", 2, 1, 6)],
    ),
    "check_not_null": (
        "row_count > 0 OR table_name = 'T_FUNDAMENTACAO'",
        [
            ("T_CPV", "codigocpv", 5, 2, 3),
            ("T_CONTRATO_ADJUDICATARIO", "idcontrato", 3, 0, None),
            ("T_CONTRATO_ADJUDICATARIO", "idadjudicatario", 3, 1, 8),
            ("T_FUNDAMENTACAO", "fundamentacao", 0, 0, None),
        ],
    ),
    "check_dependencies": (
        "true",
        [("buyer_name", "9", 2, 3), ("type_procedure", "Compra", 2, 4)],
    ),
    "star_row_counts": (
        "true",
        [
            ("loaded", 6, 1),
            ("T_FATO_CONTRATO", 5, 0),
            ("T_ADJUDICANTE", 2, 0),
            ("T_CPV", 2, 0),
            ("T_ADJUDICATARIO", 2, 0),
            ("T_CONTRATO_ADJUDICATARIO", 5, 0),
            ("T_LOCALIZACAO", 2, 0),
            ("T_TIPO_CONTRATO", 2, 0),
            ("T_FUNDAMENTACAO", 2, 1),
        ],
    ),
    "duplicate_id_conflicts": (
        "true",
        [
            (
                "2",
                2,
                2,
                2,
                "datacelebracaocontrato,precocontratual,fundamentacao,descracordoquadro",
            )
        ],
    ),
    "star_supplier_loss": ("true", [("72", 2, 1, 100)]),
    "profile_columns": (
        "column_name IN ('precocontratual', 'adjudicatarios', 'datacelebracaocontrato')",
        [
            ("precocontratual", 1, 0, 3, 3, 5, 0, 0, 0, "100", 3),
            ("adjudicatarios", 0, 0, 3, 21, 0, 0, 6, 1, "71 - Ash", 4),
            ("datacelebracaocontrato", 0, 0, 3, 10, 0, 5, 0, 0, "2024-01-05", 4),
        ],
    ),
    "canonical_party_names": (
        "true",
        [
            ("buyer", "9", 3, 2, "Twon", "Town", 2),
            ("buyer", "8", 1, 1, "Port", "Port", 1),
            ("supplier", "71", 3, 1, "Ash", "Ash", 3),
            ("supplier", "72", 2, 1, "Birch", "Birch", 2),
        ],
    ),
    "buyer_profiles": (
        "true",
        [
            ("9", 3, 400, 100, 2, FRIDAY, MONDAY, "30"),
            ("8", 1, 100, 100, 1, None, None, "30"),
        ],
    ),
    "spend_subtotals": (
        "grouped_by IN ('', 'y', 'dp')",
        [
            ("", None, None, None, 4, 500, 500 / 3),
            ("y", 2024, None, None, 3, 400, 200.0),
            ("y", None, None, None, 1, 100, 100.0),
            ("dp", None, "30", OPEN_PROCEDURE, 2, 400, 200.0),
            ("dp", None, "30", None, 1, 100, 100.0),
            ("dp", None, "45", OPEN_PROCEDURE, 1, 0, None),
        ],
    ),
    "framework_agreement_usage": ("true", [("AQ", 2, 1, 2, 400, 0, FRIDAY, MONDAY)]),
    "publication_delay": ("true", [("9", 2024, 3, 1, 10.0, 5, 30, 30)]),
    "daily_user_conversion": (
        "true",
        [
            (date(2024, 3, 1), 2, 1, 0.5, None, None),
            (date(2024, 3, 2), 1, 1, 1.0, -50.0, 100.0),
            (date(2024, 3, 4), 1, 0, 0.0, None, None),
        ],
    ),
    "weekday_counts": (
        "weekday_no IN (1, 5, 7)",
        [(1, "Mon", 1), (5, "Fri", 2), (7, "Sun", 0)],
    ),
    "source_share": ("true", [(OPEN_PROCEDURE, 3, 0.75), ("", 1, 0.25)]),
    "recent_contracts": (
        "true",
        [
            (1, "3", date(2024, 2, 4), "Twon", "Works", None, OPEN_PROCEDURE),
            (2, "1", date(2024, 1, 10), "Twon", "Paper", 100, OPEN_PROCEDURE),
            (3, "10", date(2024, 1, 10), "Port", "Paper", 100, None),
            (4, "2", date(2024, 1, 10), "Twon", "Paper", 300, OPEN_PROCEDURE),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        contract_rows=ROWS,
        contract_updates=UPDATES,
        import_rows=[(n, *entry) for n, entry in enumerate(EXPORT_ROWS)],
        events=[
            (n, datetime(2024, 3, day, 23, 59), user_id, event_type)
            for n, (day, user_id, event_type) in enumerate(EVENTS)
        ],
    )

    def run_query(name):
        return (
            get_all_queries()[name](spark, input_dir)
            .filter(EXPECTED[name][0])
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])

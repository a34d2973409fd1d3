"""Tests for the number of scans in full loads and for how shared scans handle edge-case rows."""

import pytest

from tenderloom.jobs import model_loads
from tenderloom.operators.first_rows import find_first_occurrences
from tenderloom.plans import relational
from tenderloom.plans.contracts import split_contracts_and_rejects
from tenderloom.plans.model import (
    BUYERS,
    CONTRACT_PLACES,
    CONTRACT_SUPPLIERS,
    CPV_CODES,
    PLACES,
    SUPPLIERS,
    Table,
)
from tenderloom.plans.star import build_star
from tenderloom.quality.validation import violations
from tenderloom.sources.tables import read_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_tables,
    fragment,
    frame,
    row,
    scanned_rows,
    staged_tables,
    to_sorted_tuples,
    write_tables,
)

SIZE = 1000

# Synthetic data: null and empty values, values missing a code or name, duplicate IDs, and an exact duplicate row.
EDGE_CASE_ROWS = [
    row(
        9,
        "1",
        adjudicante="9 - Late",
        adjudicatarios="72 - Late | 71 - Late",
        localexecucao="A | B",
    ),
    row(
        8,
        "2",
        adjudicante="9",
        adjudicatarios=" | 71 | 72 - Birch | 71 - Ash",
        localexecucao="B |  | A, , M | A",
    ),
    row(
        1,
        "3",
        adjudicante="9",
        adjudicatarios=" | 71 | 72 - Birch | 71 - Ash",
        localexecucao="B |  | A, , M | A",
    ),
    row(
        2,
        "3",
        adjudicante="8 - Port",
        adjudicatarios="73 - Cedar",
        localexecucao="C",
        tipocontrato=None,
    ),
    row(
        3,
        "4",
        adjudicante="",
        adjudicatarios="",
        cpv="",
        localexecucao="",
        tipoprocedimento="",
        fundamentacao="",
    ),
    fragment(4, "5"),
    row(5, None, adjudicante="7 - Clinic"),
    *[
        row(
            6,
            "6",
            adjudicante=" - Nobody",
            adjudicatarios=None,
            cpv=None,
            localexecucao=None,
            fundamentacao=None,
        )
    ]
    * 2,
]


@pytest.fixture
def plain_rows(spark, tmp_path):
    """Return contracts with one supplier and one location each."""
    return read_rows(
        spark,
        write_tables(tmp_path, contract_rows=[row(n, str(n + 1)) for n in range(SIZE)]),
    )


def test_first_occurrences_distinguish_null_values_from_grouping_set_nulls(spark):
    records = [
        (4, "x", None),
        (3, None, None),
        (2, "x", None),
        (5, "", "x"),
        (1, None, "x"),
    ]
    input_df = frame(spark, records, "at bigint, b string, a string")
    grouping_sets = {"one": ["b"], "both": ["b", "a"]}
    expected = {
        "one": [("x", 2), (None, 1), ("", 5)],
        "both": [("x", None, 2), (None, None, 3), ("", "x", 5), (None, "x", 1)],
    }
    assert_same_tables(find_first_occurrences(input_df, grouping_sets, "at"), expected)
    assert_same_tables(
        find_first_occurrences(input_df.limit(0), grouping_sets, "at"),
        {"one": [], "both": []},
    )


def test_validation_skips_staging_when_row_counts_are_known(spark):
    shops = Table("shops", ("id",), required=("id",))
    tables = {"shops": frame(spark, [(1,), (1,), (2,), (None,)], "id int")}
    with staged_tables() as staged:
        actual = to_sorted_tuples(violations(tables, (shops,), {"shops": 4}))
    assert actual == [
        ("shops", "not_null", "id", None, 1),
        ("shops", "primary_key", "id", "1", 2),
    ]
    assert not staged


def test_relational_load_extracts_all_entities_in_one_scan(plain_rows, store):
    with scanned_rows() as row_counts:
        model_loads.load_relational(plain_rows, store)
    # Scans: two to select contracts, one to extract entities, four to write contracts, bridges and rejects, three to validate.
    assert sum(row_counts) // SIZE <= 10


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["small", "as_if_huge"]
)
def test_relational_load_matches_independently_built_tables(
    spark, store, configure, settings
):
    input_df = frame(spark, EDGE_CASE_ROWS)
    valid_df, rejects_df = split_contracts_and_rejects(input_df)
    supplier_bridge = relational.build_supplier_bridge(valid_df)
    place_bridge = relational.build_place_bridge(valid_df)
    expected = {
        BUYERS.name: relational.build_entity_table(valid_df, "adjudicante", BUYERS),
        CPV_CODES.name: relational.build_entity_table(valid_df, "cpv", CPV_CODES),
        SUPPLIERS.name: [("71", None), ("72", "Birch")],
        PLACES.name: [(1, "B", None, None), (2, "A", None, "M"), (3, "A", None, None)],
        CONTRACT_SUPPLIERS.name: supplier_bridge.links.select(
            *CONTRACT_SUPPLIERS.columns
        ),
        CONTRACT_PLACES.name: place_bridge.links.select(*CONTRACT_PLACES.columns),
        model_loads.REJECTS_TABLE: rejects_df,
        model_loads.VIOLATIONS_TABLE: [
            ("CONTRATOS", "primary_key", "idcontrato", "6", 2)
        ],
    }
    configure(settings)
    model_loads.load_relational(input_df, store)
    assert_same_tables(store.read_all(), expected)


def test_clean_star_load_extracts_all_dimensions_in_one_scan(plain_rows, store):
    with scanned_rows() as row_counts:
        model_loads.load_clean_star(plain_rows, store)
    # Scans: one to clean rows, one to extract dimensions, four to write facts, the bridge and two reports, two to validate.
    assert sum(row_counts) // SIZE <= 8


@pytest.mark.parametrize(
    ("records", "settings"),
    [(EDGE_CASE_ROWS, {}), (EDGE_CASE_ROWS, LARGE_SCALE_CONF), ([], {})],
    ids=["small", "as_if_huge", "empty"],
)
def test_shared_scan_builds_same_star_schema(spark, configure, records, settings):
    input_df = frame(spark, records)
    expected = {
        name: to_sorted_tuples(table) for name, table in build_star(input_df).items()
    }
    configure(settings)
    assert_same_tables(build_star(input_df, shared_pass=True), expected)

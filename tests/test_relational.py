"""Tests for the third normal form model: loading, constraint validation and normalization inferred from the data."""

import random
from itertools import product

import pytest

from tenderloom.jobs import model_loads
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.operators.decomposition import decompose
from tenderloom.operators.discovery import Structure, find_structure, find_smallest_key
from tenderloom.plans.contracts import contracts
from tenderloom.plans.model import RELATIONAL
from tenderloom.quality import normal_form
from tenderloom.quality.validation import violations
from tenderloom.sources.tables import PLACES_SCHEMA, read_rows
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    frame,
    row,
    to_sorted_tuples,
)


def build_schema_ddl(table):
    return ", ".join(f"{name} {table.type_of(name)}" for name in table.columns)


def test_relational_load_links_all_suppliers_and_locations_and_rejects_invalid_rows(
    spark, store
):
    rows = [
        row(
            1,
            "20",
            adjudicante="9",
            adjudicatarios="71 - Ash |  | 72 | 71 - Again",
            localexecucao="B | A, D | B, ",
        ),
        row(
            2,
            "10",
            adjudicante="9 - Town",
            adjudicatarios="72 - Birch",
            localexecucao="A, D",
            cpv=" - None",
        ),
        row(3, "20", adjudicante="8 - Port"),
        row(4, None),
    ]
    model_loads.load_relational(frame(spark, rows), store)

    tables = store.read_all()
    expected = {
        "ADJUDICANTES": [("9", None)],
        "ADJUDICATARIOS": [("71", "Ash"), ("72", None)],
        "CPV_CODIGOS": [("30000000-1", "Paper")],
        "LOCALIZACOES": [(1, "B", None, None), (2, "A", "D", None)],
        "CONTRATOS_ADJUDICATARIOS": [("20", "71"), ("20", "72"), ("10", "72")],
        "CONTRATOS_LOCALIZACOES": [("20", 1), ("20", 2), ("10", 2)],
        model_loads.VIOLATIONS_TABLE: [],
    }
    assert_same_tables(tables, expected)
    assert to_sorted_tuples(tables["CONTRATOS"].select("idcontrato", "cpv")) == [
        ("10", None),
        ("20", "30000000-1"),
    ]
    assert to_sorted_tuples(
        tables[model_loads.REJECTS_TABLE].select("src_ord", "reason")
    ) == [(3, "repeated_id"), (4, "unusable_id")]
    for table in RELATIONAL:
        assert ", ".join(map(" ".join, tables[table.name].dtypes)) == build_schema_ddl(
            table
        )


def test_municipality_is_keyed_by_full_hierarchy_path(spark, store):
    rows = [
        row(1, "1", localexecucao="Z, Sul, Lagoa | Z, Norte, LAGÔA"),
        row(2, "2", localexecucao="Z, Sul, Lgoa | Y"),
    ]
    reference_locations = [
        ("S1", "Z", "Sul", "Lagoa"),
        ("S2", "Z", "Sul", "Serra"),
        ("N1", "Z", "Norte", "Lagoa"),
    ]
    model_loads.load_geography(
        frame(spark, rows), frame(spark, reference_locations, PLACES_SCHEMA), store
    )

    expected = {
        "country": [(1, "Z", None), (2, "Y", None)],
        "district": [(1, "Sul", 1), (2, "Norte", 1)],
        "municipality": [(1, "Lagoa", 1), (2, "LAGÔA", 2), (3, "Lgoa", 1)],
        model_loads.SUGGESTIONS_TABLE: [("Z", "Sul", "Lgoa", "S1", "Lagoa", 1)],
    }
    assert_same_tables(store.read_all(), expected)
    codes_df = store.read(model_loads.CODED_PLACES_TABLE).select(
        "concelho", "municipality_code"
    )
    assert dict(codes_df.collect()) == {
        "Lagoa": "S1",
        "LAGÔA": "N1",
        "Lgoa": None,
        None: None,
    }


def test_validation_finds_each_seeded_violation(spark):
    rows_by_table = {
        "CONTRATOS": [
            {"idcontrato": "1", "idadjudicante": ""},
            {"idcontrato": "2", "idadjudicante": "", "cpv": "c"},
        ],
        "CPV_CODIGOS": [("c", "once"), ("c", "twice"), (None, "a"), (None, "b")],
        "LOCALIZACOES": [{"idlocal": 1}],
        "CONTRATOS_LOCALIZACOES": [("1", 1), ("1", 1), ("2", 1), ("9", 0)],
        "CONTRATOS_ADJUDICATARIOS": [("9", None)],
    }
    tables = {
        table.name: frame(
            spark, rows_by_table.get(table.name, []), build_schema_ddl(table)
        )
        for table in RELATIONAL
    }
    assert to_sorted_tuples(violations(tables, RELATIONAL)) == [
        ("CONTRATOS", "foreign_key", "idadjudicante", "", 2),
        ("CONTRATOS_ADJUDICATARIOS", "foreign_key", "idcontrato", "9", 1),
        ("CONTRATOS_ADJUDICATARIOS", "not_null", "idadjudicatario", None, 1),
        ("CONTRATOS_LOCALIZACOES", "foreign_key", "idcontrato", "9", 1),
        ("CONTRATOS_LOCALIZACOES", "foreign_key", "idlocal", "0", 1),
        ("CONTRATOS_LOCALIZACOES", "primary_key", "idcontrato,idlocal", "1,1", 2),
        ("CPV_CODIGOS", "not_null", "cpv", None, 2),
        ("CPV_CODIGOS", "primary_key", "cpv", "c", 2),
    ]


def test_finds_dependencies_in_noisy_data_and_decomposes_losslessly(spark):
    rng = random.Random(1)
    rows = []
    for order in range(500):
        for line in range(4):
            town, size = rng.randrange(40), rng.randrange(5)
            region = None if rng.random() < 0.02 else town % 4
            postage = (town * 7 + size * 3) % 11 if rng.random() > 0.01 else -1
            rows.append(
                (
                    order,
                    line,
                    town or None,
                    region,
                    size,
                    postage // 4,
                    int(rng.random() < 0.03),
                )
            )
    df = frame(
        spark,
        rows,
        "order int, line int, town int, region int, size int, postage int, gift int",
    )

    structure = find_structure(df, tolerance=0.25)
    decomposition = decompose(df, structure)

    assert structure == Structure(
        ("order", "line"), {("town",): ("region",), ("town", "size"): ("postage",)}
    )
    assert decomposition.core.columns == ["order", "line", "town", "size", "gift"]
    assert_same_rows(decomposition.rejoin().select(*df.columns), rows)


def test_finds_three_column_keys_and_determinants_in_wide_table(spark):
    rng = random.Random(2)
    rows = []
    for shop, day, till in product(range(12), repeat=3):
        flags = [rng.randrange(2) for _ in range(3)]
        rows.append((shop, day, till, *flags, sum(flags), *[0] * 12))
    columns = [
        "shop",
        "day",
        "till",
        "a",
        "b",
        "c",
        "total",
        *(f"constant_{n}" for n in range(12)),
    ]
    df = frame(spark, rows, ", ".join(f"{name} int" for name in columns))

    structure = find_structure(df, tolerance=0.25)

    assert structure.key == ("shop", "day", "till")
    assert structure.determinants["a", "b", "c"] == ("total",)
    assert find_smallest_key(df.drop("till")) == tuple(df.drop("till").columns)


@pytest.mark.parametrize(("hot_rows", "misspelt"), [(1000, 0), (60, 0), (60, 2)])
def test_finds_determinant_with_hot_key_and_otherwise_unique_values(
    spark, hot_rows, misspelt
):
    rows = [
        (line, 0, -int(line < misspelt)) if line < hot_rows else (line, line, line)
        for line in range(3000)
    ]
    df = frame(spark, rows, "line int, supplier int, name int")

    structure = find_structure(df, tolerance=0.25)
    decomposition = decompose(df, structure)

    assert structure.determinants["supplier",] == ("name",)
    assert len(decomposition.core.columns) == 2
    assert_same_rows(decomposition.rejoin().select(*df.columns), rows)


@pytest.mark.parametrize("repeats", [2, 4])
def test_finds_composite_determinant_with_few_rows_per_group(spark, repeats):
    sales = enumerate(product(range(15), range(15), range(repeats)))
    rows = [(line, shop, item, (shop + item) % 7) for line, (shop, item, _) in sales]
    df = frame(spark, rows, "line int, shop int, item int, price int")

    assert find_structure(df, tolerance=0.25) == Structure(
        ("line",), {("shop", "item"): ("price",)}
    )


def test_code_determined_by_name_can_be_part_of_composite_determinant(spark):
    sales = enumerate(product(range(15), range(15), range(10)))
    rows = [
        (line, shop, -shop, item, (shop + item) % 7) for line, (shop, item, _) in sales
    ]
    df = frame(spark, rows, "line int, shop int, shop_name int, item int, price int")

    assert decompose(df, find_structure(df, tolerance=0.25)).core.columns == [
        "line",
        "shop",
        "item",
    ]


@pytest.mark.parametrize(
    ("pairs", "differing", "found"), [(3, 0, False), (40, 0, True), (40, 3, False)]
)
def test_nearly_unique_determinant_requires_enough_consistent_duplicates(
    spark, pairs, differing, found
):
    rows = [(line, line, line % 10) for line in range(3000)]
    rows += [
        (3000 + code, code, (code + (code < differing)) % 10) for code in range(pairs)
    ]
    df = frame(spark, rows, "line int, code int, kind int")

    assert find_structure(df, tolerance=0.25).determinants == (
        {("code",): ("kind",)} if found else {}
    )


def test_proposes_lossless_normalization_for_generated_data(spark, data_dir):
    source_df = read_rows(spark, data_dir)
    proposal = normal_form.propose_normalization(source_df)

    proposed_tables = set(
        to_sorted_tuples(
            normal_form.describe_proposal(proposal).select(
                "role", "key_columns", "other_columns"
            )
        )
    )
    assert proposed_tables >= {
        ("lookup", "idadjudicante", "nomeadjudicante"),
        ("lookup", "idadjudicatario", "nomeadjudicatario"),
        ("lookup", "codigocpv", "descricaocpv"),
        ("core", "idcontrato,list_position", "idadjudicatario"),
        ("lookup", "distrito", "pais"),
        ("lookup", "concelho", "distrito"),
        ("core", "idcontrato,list_position", "concelho"),
    }
    contracts_df = contracts(source_df, *SOURCE_COLUMNS).drop("src_ord")
    assert contracts_df.count() + proposal.rejects.count() == source_df.count()
    for name, relation in normal_form.to_first_normal_form(contracts_df).items():
        assert_same_rows(
            proposal.decompositions[name].rejoin().select(*relation.columns), relation
        )

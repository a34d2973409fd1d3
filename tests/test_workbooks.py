"""Tests for the workbook reader and the jobs that use it. The corrupt files here are synthetic test data."""

from collections import Counter

import pytest

from tenderloom.deliveries import queries, reconciliation
from tenderloom.jobs import workbook_model
from tenderloom.jobs.queries import workbooks_to_flat_model
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources.workbooks import read_sheets, get_sheet_rows, unreadable_files
from tests.files import (
    decoded,
    make_files_df,
    parse_valid_cells,
    load_files,
    parse_sheet_cells,
    make_text_file,
    workbook,
    make_workbook,
)
from tests.plain_star import split_code_and_name, split_location_levels
from tests.support import assert_same_rows, assert_same_tables, row, to_sorted_tuples


@pytest.fixture(scope="module")
def generated_sheets(data_dir):
    return {
        file_id: parse_sheet_cells(content)
        for file_id, content in load_files(data_dir, "workbook_files").items()
    }


def test_all_cell_types_are_read_as_strings(spark):
    expected_by_cell = {
        't="s"><v>0</v>': " shared ",
        't="s"><v>1</v>': "two runs",
        't="inlineStr"><is><t>a &amp; b_x000D_\n_x005F_x000D_</t></is>': "a & b\r\n_x000D_",
        't="str"><f>A1</f><v>1.50</v>': "1.50",
        't="b"><v>1</v>': "TRUE",
        't="e"><v>#N/A</v>': None,
        't="d"><v>2024-03-01T10:00:00</v>': "2024-03-01",
        "><v>30.0</v>": "30",
        "><v>1.25E+3</v>": "1250",
        "><v>1E-7</v>": "0.0000001",
        "><v>-1234.5599999999999</v>": "-1234.56",
        "><v>-0</v>": "0",
        's="1"><v>45292</v>': "2024-01-01",
        's="2"><v>45292.99</v>': "2024-01-01",
        's="2"><v>1</v>': "1900-01-01",
        's="2"><v>99999999</v>': "99999999",
        's="3"><v>45292</v>': "45292",
    }
    sheet_xml = "".join(
        f'<row r="{n}"><c r="B{n}" {cell}</c></row>'
        for n, cell in enumerate(expected_by_cell, 2)
    )
    shared_strings = "<si><t> shared </t></si><si><r><t>two </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    rows_df = get_sheet_rows(
        read_sheets(
            make_files_df(spark, {1: workbook(sheet_xml, shared_strings)}),
            ["a", "b", "c"],
        )
    )
    assert_same_rows(
        rows_df,
        [
            (1, n, None, text, None)
            for n, text in enumerate(expected_by_cell.values(), 2)
        ],
    )


def test_headers_empty_rows_and_corrupt_files_are_skipped(spark):
    sheet_xml = '<row><c><v>1</v></c></row><row r="3"><c s="1"/></row><row r="7"><c s="1"><v>0</v></c></row><row/>'
    contents = {
        1: workbook(sheet_xml, properties='<workbookPr date1904="1"/>'),
        2: workbook(""),
        3: workbook(sheet_xml)[:-40],
        4: workbook(sheet_xml + "<row>"),
        5: workbook(sheet_xml + '<row><c t="s"><v>9</v></c></row>'),
        6: b"",
    }
    sheets_df = read_sheets(make_files_df(spark, contents), ["a"])
    assert to_sorted_tuples(get_sheet_rows(sheets_df)) == [(1, 7, "1904-01-01")]
    assert to_sorted_tuples(unreadable_files(sheets_df).select("file_id")) == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_generated_workbooks_match_reference_parser(spark, data_dir, generated_sheets):
    expected = [
        (file_id, n, *cells)
        for file_id, rows in generated_sheets.items()
        for n, cells in rows.items()
    ]
    assert_same_rows(queries.read_workbooks(spark, data_dir), expected)
    corrupt_file_ids = [
        (file_id,) for file_id, rows in generated_sheets.items() if not rows
    ]
    assert_same_rows(
        queries.unreadable_workbooks(spark, data_dir).select("file_id"),
        corrupt_file_ids,
    )


def test_builds_flat_table_from_generated_workbooks(spark, data_dir, generated_sheets):
    expected = []
    for file_id, rows in generated_sheets.items():
        for row_number, cells in rows.items():
            record = dict(zip(SOURCE_COLUMNS, cells))
            composite_columns = (
                "adjudicante",
                "adjudicatarios",
                "cpv",
                "localexecucao",
            )
            buyer, _, cpv, location = (
                record.pop(name) or "nan" for name in composite_columns
            )
            codes = (split_code_and_name(buyer)[0], split_code_and_name(cpv)[0])
            expected.append(
                (
                    file_id,
                    row_number,
                    *record.values(),
                    *codes,
                    *split_location_levels(location),
                )
            )
    assert_same_rows(workbooks_to_flat_model(spark, data_dir), expected)


def test_workbook_folder_is_split_into_lookup_and_bridge_tables(store, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "b.xlsx").write_bytes(
        make_workbook([row(n, str(n), adjudicante="9 - Later") for n in range(3, 9)])
    )
    row_without_supplier = row(1, "20", adjudicante="9", adjudicatarios=None)
    row_without_keys = row(2, None, adjudicante=None, adjudicatarios=" - X")
    (folder / "a.xlsx").write_bytes(
        make_workbook([row_without_supplier, row_without_keys])
    )
    (folder / "c.xlsx").write_bytes(b"cut off")
    (folder / "notes.txt").write_bytes(b"not a workbook")

    previews = workbook_model.split_folder(str(folder), store)

    expected = {
        "T_ADJUDICANTE": [("9", None), ("nan", None)],
        "T_CPV": [("30000000-1", "Paper")],
        "T_ADJUDICATARIO": [("", "X"), ("71", "Ash")],
        "T_CONTRATO_ADJUDICATARIO": [
            (None, ""),
            *((str(n), "71") for n in range(3, 9)),
        ],
    }
    assert_same_tables(store.read_all(), expected)
    assert [
        file.file_name[-6:]
        for file in store.read(workbook_model.UNREADABLE_FILES_TABLE).collect()
    ] == ["c.xlsx"]
    preview = previews[workbook_model.FLAT_CONTRACTS_TABLE].collect()
    assert [record.idcontrato for record in preview] == ["20", None, "3", "4", "5"]


def test_generated_deliveries_are_compared_as_multisets(
    spark, data_dir, generated_sheets
):
    text_records = {
        file_id: parse_valid_cells(decoded(content))
        for file_id, content in load_files(data_dir, "extract_files").items()
    }
    summary, differences = [], []
    for file_id in text_records | generated_sheets:
        text_counts = Counter(text_records.get(file_id))
        sheet_counts = Counter(generated_sheets.get(file_id, {}).values())
        totals = (
            (text_counts & sheet_counts).total(),
            (text_counts - sheet_counts).total(),
            (sheet_counts - text_counts).total(),
        )
        summary.append(
            (file_id, file_id in text_records, file_id in generated_sheets, *totals)
        )
        for side, unmatched in (
            ("text", text_counts - sheet_counts),
            ("workbook", sheet_counts - text_counts),
        ):
            differences += [
                (file_id, side, count, *cells) for cells, count in unmatched.items()
            ]
    assert_same_rows(queries.compare_text_and_workbook(spark, data_dir), summary)
    assert_same_rows(queries.differing_delivery_records(spark, data_dir), differences)


def test_reconciliation_handles_duplicate_rows_and_missing_formats(spark):
    row_a, row_b = row(1, "1"), row(2, "2")
    text_files_df = make_files_df(
        spark,
        {
            1: make_text_file([row_a, row_a, row_a, row_b], "utf-8"),
            2: make_text_file([row_a]),
            3: make_text_file([]),
        },
    )
    workbooks_df = make_files_df(
        spark,
        {
            1: make_workbook([row_b, row_b, row_a]),
            2: b"cut off",
            4: make_workbook([row_a]),
        },
    )
    expected = [
        (1, True, True, 2, 2, 1),
        (2, True, True, 0, 1, 0),
        (3, True, False, 0, 0, 0),
        (4, False, True, 0, 0, 1),
    ]
    assert (
        to_sorted_tuples(reconciliation.compare_deliveries(text_files_df, workbooks_df))
        == expected
    )

"""Test encoding repair, row validation and record reassembly. The fragmented and mojibake records are synthetic."""

import re

import pytest

from tenderloom.cleaning import queries
from tenderloom.cleaning.garbled_text import repair_text
from tenderloom.cleaning.quarantine import store_screened
from tenderloom.cleaning.torn_records import rejoin
from tenderloom.cleaning.types import typed_columns
from tenderloom.jobs.extract_load import repair_rows
from tenderloom.jobs.queries import load_clean_star, mend_extract
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.plans.model import FACT
from tenderloom.sources.tables import read_rows
from tests.files import HEADER, parse_valid_cells
from tests.plain_star import build_reference_star_schema
from tests.support import (
    assert_same_rows,
    fragment,
    frame,
    fix_mojibake,
    load_table,
    row,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def before_and_after(data_dir):
    """Return an (original, repaired) pair for each generated row, in file order."""
    rows = sorted(
        load_table(data_dir, "contract_rows"), key=lambda record: record["src_ord"]
    )
    repairs = (
        {name: fix_mojibake(record[name]) for name in SOURCE_COLUMNS if record[name]}
        for record in rows
    )
    return [
        (record, record | repaired_fields)
        for record, repaired_fields in zip(rows, repairs)
    ]


def make_fragmented_rows(records, garble=False):
    """Serialize records without quoting and parse them back into rows with widely spaced `src_ord` values."""
    text = "\n".join(
        [
            HEADER,
            *(
                "\t".join(record[name] or "" for name in SOURCE_COLUMNS)
                for record in records
            ),
        ]
    )
    if garble:
        text = text.encode().decode("latin-1")
    return [
        fragment((n - 5) * 2**41, *cells)
        for n, cells in enumerate(parse_valid_cells(text))
    ]


def test_repairs_mojibake_in_generated_rows(spark, data_dir, before_and_after):
    expected = [
        (before["src_ord"], name, before[name], after[name])
        for before, after in before_and_after
        for name in SOURCE_COLUMNS
        if before[name] != after[name]
    ]
    assert expected
    assert_same_rows(queries.repair_encoding(spark, data_dir), expected)
    assert_same_rows(
        repair_text(read_rows(spark, data_dir)),
        [after.values() for _, after in before_and_after],
    )


def test_clean_fact_table_matches_reference(spark, data_dir, before_and_after):
    accepted_rows = [
        after
        for _, after in before_and_after
        if re.fullmatch("[1-9][0-9]*", after["idcontrato"] or "")
        and after["procedimentocentralizado"]
    ]
    raw_schema = ", ".join(
        f"{name} {'bigint' if name in FACT.columns[-3:] else 'string'}"
        for name in FACT.columns
    )
    expected_df = frame(
        spark, build_reference_star_schema(accepted_rows)[FACT.name], raw_schema
    ).withColumns(typed_columns())
    assert_same_rows(load_clean_star(spark, data_dir), expected_df)


def test_validation_stores_each_row_once_with_all_columns(spark, store):
    valid_rows = [row(1, "5"), row(2, "5")]
    invalid_rows_by_reason = {
        "missing_id,missing_flag": fragment(3),
        "bad_id": row(4, "05"),
        "missing_flag": fragment(5, "6", "Compra"),
    }
    store_screened(frame(spark, [*valid_rows, *invalid_rows_by_reason.values()]), store)
    assert_same_rows(store.read("accepted"), frame(spark, valid_rows))
    assert_same_rows(
        store.read("quarantined"),
        [
            (*record.values(), reasons)
            for reasons, record in invalid_rows_by_reason.items()
        ],
    )


def test_reassembly_restores_records_split_on_newlines(spark):
    descriptions = [
        "one\ntwo",
        "whole",
        "one\ntwo\nthree\nfour",
        "\nstarts late",
        "ends early\n",
        "lot\n12\n7\nend",
    ]
    records = [
        row(n, str(n), objectocontrato=text) for n, text in enumerate(descriptions, 1)
    ]
    expected = [
        (*(record[name] for name in SOURCE_COLUMNS), text.count("\n") + 1)
        for record, text in zip(records, descriptions)
        if "\n" in text
    ]
    assert_same_rows(
        rejoin(frame(spark, reversed(make_fragmented_rows(records)))).drop("src_ord"),
        expected,
    )


def test_repair_rows_fixes_both_fragmentation_and_mojibake(spark, store):
    records = [
        row(n, str(n), objectocontrato=text)
        for n, text in enumerate(["pão\n2024\nmilho", "whole", "a\nb"], 1)
    ]
    malformed_rows = [
        *make_fragmented_rows(records, garble=True),
        fragment(2**50, "9", "a", "b", "head without a tail"),
    ]
    repair_rows(frame(spark, malformed_rows), store)
    expected = [
        [record[name] for name in SOURCE_COLUMNS]
        for record in (*records, malformed_rows[-1])
    ]
    assert_same_rows(store.read("rows").select(*SOURCE_COLUMNS), expected)


def test_extract_repair_replaces_fragments_with_reassembled_records(
    spark, data_dir, before_and_after
):
    repaired_rows = [after for _, after in before_and_after]
    reassembled = {
        record.src_ord: record.asDict()
        for record in rejoin(frame(spark, repaired_rows)).collect()
    }
    expected, index = [], 0
    while index < len(repaired_rows):
        record = repaired_rows[index] | reassembled.get(
            repaired_rows[index]["src_ord"], {"fragments": 1}
        )
        index += record.pop("fragments")
        expected.append(record.values())
    assert len(expected) < len(repaired_rows)
    assert_same_rows(mend_extract(spark, data_dir), expected)


def test_fragments_are_not_reassembled_across_a_valid_row(spark):
    rows = [
        fragment(1, "5", "a", "b", "head"),
        fragment(2, "middle"),
        row(3, "6"),
        row(4, "tail", prazoexecucao="Sim"),
    ]
    assert to_sorted_tuples(rejoin(frame(spark, rows))) == []

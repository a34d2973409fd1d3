"""Tests for loading files with varying headers and formats. All files, including the corrupt ones, are synthetic."""

import gzip
from codecs import BOM_UTF8
from datetime import datetime

import pytest

from tenderloom.functions.records import TAB_AUTODETECT, TAB_LATIN_1, Dialect
from tenderloom.jobs import (
    consolidation,
    header_load,
    queries,
    star_export,
    workbook_model,
)
from tenderloom.layout import HEADER_NAMES, SOURCE_COLUMNS
from tenderloom.sources.folders import Folder
from tenderloom.sources.headers import LayoutError, read_validated_records
from tenderloom.sources.tables import FILES_SCHEMA
from tests.files import (
    decoded,
    make_files_df,
    parse_valid_cells,
    load_files,
    parse_sheet_cells,
    make_text_file,
    make_workbook,
)
from tests.support import assert_same_rows, frame, load_table, row, to_sorted_tuples

VALID_FILE_CONTENT = make_text_file([row(n, str(n)) for n in range(1, 6)], "utf-8")
PARAMETRIZE_READ_MODES = pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])


def write_files(path, contents):
    for name, content in contents.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(content)
    return str(path)


def collect_base_names(files_df):
    return sorted(file.file_name.rpartition("/")[2] for file in files_df.collect())


@PARAMETRIZE_READ_MODES
def test_gzip_and_bom_do_not_affect_records(spark, tmp_path, whole_file_bytes):
    contents = {
        "a.csv": VALID_FILE_CONTENT,
        "b.csv.gz": gzip.compress(VALID_FILE_CONTENT),
        "c.csv": BOM_UTF8 + b"\n" + VALID_FILE_CONTENT,
    }
    records_df = read_validated_records(
        Folder(spark, write_files(tmp_path, contents)),
        TAB_AUTODETECT,
        None,
        whole_file_bytes,
    )
    lines = VALID_FILE_CONTENT.decode().splitlines()[1:]
    assert_same_rows(
        records_df,
        [
            (file_id, n, line)
            for file_id in (1, 2, 3)
            for n, line in enumerate(lines, 1)
        ],
    )


@PARAMETRIZE_READ_MODES
def test_rejects_invalid_extracts_in_both_read_modes(spark, tmp_path, whole_file_bytes):
    invalid_files = {
        "blank": b"\n\n",
        "headless": VALID_FILE_CONTENT.partition(b"\n")[2],
        "packed": gzip.compress(VALID_FILE_CONTENT),
        "swapped": VALID_FILE_CONTENT.replace(
            b"adjudicante\tadjudicatarios", b"adjudicatarios\tadjudicante"
        ),
        "wide": VALID_FILE_CONTENT.decode().encode("utf-16"),
    }
    folder = Folder(
        spark, write_files(tmp_path, invalid_files | {"good": VALID_FILE_CONTENT})
    )
    with pytest.raises(LayoutError) as exc_info:
        read_validated_records(folder, TAB_LATIN_1, None, whole_file_bytes)
    assert [
        name.rpartition("/")[2] for name in str(exc_info.value).split(", ")
    ] == list(invalid_files)


def test_rejects_non_splittable_encoding():
    with pytest.raises(ValueError, match="UTF-16"):
        Dialect(encoding="UTF-16")


def test_invalid_header_preserves_previous_export(spark, tmp_path):
    output_dir = write_files(tmp_path / "out", {"T_CPV/part-0.csv": b"earlier"})
    with pytest.raises(LayoutError):
        star_export.export_folder(
            spark,
            write_files(
                tmp_path / "in", {"a": VALID_FILE_CONTENT, "b": b"not\tan extract\n1"}
            ),
            output_dir,
        )
    assert [path.name for path in (tmp_path / "out").rglob("*")] == [
        "T_CPV",
        "part-0.csv",
    ]


def test_split_fails_on_workbook_with_reordered_columns(spark, store, tmp_path):
    contents = {
        "a.xlsx": make_workbook([]),
        "b.XLSX": make_workbook([], SOURCE_COLUMNS[::-1]),
        "c.xlsx": b"cut off",
    }
    with pytest.raises(LayoutError, match=r"in [^,]*/b\.XLSX$"):
        workbook_model.split_folder(write_files(tmp_path / "in", contents), store)
    assert store.is_empty()


def test_reports_skipped_files(spark, tmp_path, caplog):
    contents = {
        "a b.csv": VALID_FILE_CONTENT,
        "_b.csv": VALID_FILE_CONTENT,
        ".old/c.csv": VALID_FILE_CONTENT,
        "d.txt": VALID_FILE_CONTENT,
        "e.csv": b"",
        "_SUCCESS": b"",
    }
    skipped_df = Folder(
        spark, write_files(tmp_path, contents), "*.csv"
    ).report_left_out()
    assert collect_base_names(skipped_df) == ["_b.csv", "c.csv", "d.txt", "e.csv"]
    assert "_b.csv" in caplog.text


def test_text_files_and_workbooks_are_loaded_by_header(spark, store, tmp_path):
    source_row = row(1, "5")
    reordered_header = ["notes", *reversed(HEADER_NAMES), "cpv"]
    line = "\t".join(
        [
            "x",
            *(source_row[name] or "" for name in reversed(SOURCE_COLUMNS)),
            "second cpv",
        ]
    )
    contents = {
        "a.csv": "\n".join(
            ["\t".join(reordered_header), f"{line}\tsurplus", line, "x\tshort"]
        ).encode("latin-1"),
        "b.XLSX": make_workbook([source_row | {"notes": "x"}], reordered_header),
        "c.csv": "\t".join(HEADER_NAMES).replace("cpv", "CPV").encode() + b"\n1",
        "d.xlsx": b"cut off",
        "e.csv": b"",
    }
    header_load.load_folder_by_header(write_files(tmp_path / "in", contents), store)

    cells = [source_row[name] for name in SOURCE_COLUMNS]
    expected = [(1, *cells, 1, 1), (2, *[None] * 14, "short", 1, 2), (3, *cells, 2, 1)]
    assert_same_rows(store.read("rows").drop("received_at"), expected)
    missing_columns_by_file = {
        file.file_name.rpartition("/")[2]: file.missing
        for file in store.read(header_load.REJECTED_FILES_TABLE).collect()
    }
    assert missing_columns_by_file == {
        "c.csv": ["cpv"],
        "d.xlsx": list(HEADER_NAMES),
        "e.csv": list(HEADER_NAMES),
    }


def test_delivery_falls_back_to_text_only_without_workbook_records(spark, store):
    text_files = {
        n: make_text_file([row(1, f"text {n}")], "utf-8") + b"\t" * 15
        for n in (1, 2, 3, 4)
    } | {6: make_text_file([])}
    workbook_files = {
        1: make_workbook([row(1, "book")] * 2),
        2: b"cut off",
        3: make_workbook([]),
        5: b"cut off",
    }
    workbooks_df = frame(
        spark,
        [
            (n, "", datetime(2024, 2, 2), content)
            for n, content in workbook_files.items()
        ],
        FILES_SCHEMA,
    )
    store.commit({"rows": spark.range(1)})
    consolidation.consolidate(make_files_df(spark, text_files), workbooks_df, store)

    result_df = store.read("rows").selectExpr(
        "src_ord", "idcontrato", "month(received_at)", "source_form"
    )
    expected = [(1, "book", 2, "workbook"), (2, "book", 2, "workbook")]
    assert to_sorted_tuples(result_df) == expected + [
        (n + 1, f"text {n}", 1, "text") for n in (2, 3, 4)
    ]
    assert to_sorted_tuples(store.read(consolidation.FALLBACKS_TABLE)) == [
        (2, "text", "unreadable"),
        (3, "text", "empty"),
        (4, "text", "absent"),
        (5, "no_records", "unreadable"),
        (6, "no_records", "absent"),
    ]


def test_consolidates_generated_deliveries(spark, data_dir):
    text_files = load_files(data_dir, "extract_files")
    workbook_files = load_files(data_dir, "workbook_files")
    received_at_by_file = {
        (file_format, file["file_id"]): file["received_at"]
        for file_format, table in (
            ("text", "extract_files"),
            ("workbook", "workbook_files"),
        )
        for file in load_table(data_dir, table)
    }
    expected = []
    for file_id in sorted(text_files | workbook_files):
        sheet_rows = [
            cells
            for _, cells in sorted(
                parse_sheet_cells(workbook_files.get(file_id, b"")).items()
            )
        ]
        file_format = "workbook" if sheet_rows else "text"
        for cells in sheet_rows or parse_valid_cells(
            decoded(text_files.get(file_id, b""))
        ):
            expected.append(
                (
                    len(expected) + 1,
                    received_at_by_file[file_format, file_id],
                    *cells,
                    file_id,
                    file_format,
                )
            )
    assert_same_rows(queries.consolidate_deliveries(spark, data_dir), expected)

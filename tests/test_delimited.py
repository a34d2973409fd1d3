"""Test delimited file parsing against Python's CSV reader. The malformed files are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tenderloom.deliveries import queries
from tenderloom.functions.records import TAB_AUTODETECT, Dialect
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources import delimited
from tenderloom.sources.folders import Folder
from tenderloom.streaming.queries import stream_extract_files
from tests.files import (
    HEADER,
    WIDTH,
    record_to_cells,
    decoded,
    make_file_rows,
    make_files_df,
    parse_valid_cells,
    load_files,
    parse_csv_records,
    make_text_file,
)
from tests.support import assert_same_rows, get_physical_plan, row, write_tables

UNQUOTED_FIELDS = [
    "",
    "12",
    "-1.5e3",
    "pão",
    " a ",
    "NULL",
    '5" x',
    'a""b',
    "\\",
    "\x85",
]
FIELDS = [*UNQUOTED_FIELDS, '"n/a"', '""', '"a\tb"', '"a\r\n\nb"', '"""q"""']
TYPE_PATTERNS = {
    "empty": "(?!)",
    "integer": "-?[0-9]{1,18}",
    "float": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "text": "(?s).*",
}


def generate_ragged_text(
    rng, num_records, fields=FIELDS, widths=(0, 1, 4, 14, 15, 15, 15, 16, 20)
):
    lines = (
        "\t".join(rng.choices(fields, k=rng.choice(widths))) for _ in range(num_records)
    )
    return HEADER + "".join(rng.choice(["\n", "\r\n"]) + line for line in lines)


@pytest.fixture(scope="module", params=["generated", "odd"])
def delivery(request, spark, data_dir, tmp_path_factory):
    """Return a data directory and the contents of its extract files, ordered by file ID."""
    if request.param == "odd":
        rng = random.Random(1)
        contents = {
            n * 2**41
            - 2**42: generate_ragged_text(rng, 60).encode(["utf-8", "latin-1"][n % 2])
            for n in range(5)
        }
        contents |= {
            1: b"",
            2: HEADER.encode(),
            3: f"\n\r\n{HEADER}\n1\t2.5\n2\t3\n".encode(),
            4: contents[0],
            5: f'{HEADER}\n7\t"{'long ""text"" ' * 9000}"'.encode(),
            6: generate_ragged_text(rng, 9000, widths=(1, 1, 1, 16)).encode(),
        }
        data_dir = write_tables(
            tmp_path_factory.mktemp("files"), extract_files=make_file_rows(contents)
        )
    return data_dir, load_files(data_dir, "extract_files")


def test_valid_records_are_numbered_across_files(spark, delivery):
    input_dir, contents = delivery
    valid_rows = [
        (file_id, *cells)
        for file_id, content in contents.items()
        for cells in parse_valid_cells(content.decode("latin-1"))
    ]
    assert_same_rows(
        queries.read_delimited_files(spark, input_dir),
        [(n, *cells) for n, cells in enumerate(valid_rows, 1)],
    )


def test_row_numbering_scans_files_only_once(spark, data_dir):
    df = queries.read_delimited_files(spark, data_dir)
    df.collect()
    assert (
        get_physical_plan(df).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_records_with_extra_fields_are_rejected_with_full_text(spark, delivery):
    input_dir, contents = delivery
    expected = [
        (file_id, record_no, record, len(record))
        for file_id, content in contents.items()
        for record_no, record in enumerate(
            parse_csv_records(content.decode("latin-1")), 1
        )
        if len(record) > WIDTH
    ]
    rejected_rows = queries.skipped_extract_records(spark, input_dir).collect()
    assert expected
    assert_same_rows(
        [
            (file_id, n, *parse_csv_records(f"header\n{text}"), count)
            for file_id, n, text, count in rejected_rows
        ],
        expected,
    )


def test_audit_reports_encoding_malformed_records_and_duplicate_files(spark, delivery):
    input_dir, contents = delivery
    expected = []
    for file_id, content in contents.items():
        records = parse_csv_records(content.decode("latin-1"))
        charset = (
            "ascii"
            if content.isascii()
            else "utf-8" if decoded(content).encode() == content else "latin-1"
        )
        canonical_file_id = min(
            other_id for other_id in contents if contents[other_id] == content
        )
        width_counts = Counter(
            (len(record) > WIDTH) - (len(record) < WIDTH) for record in records
        )
        multiline_count = sum("\n" in "".join(record) for record in records)
        expected.append(
            (
                file_id,
                len(content),
                charset,
                canonical_file_id,
                width_counts[0],
                width_counts[-1],
                width_counts[1],
                multiline_count,
            )
        )
    assert_same_rows(queries.audit_extract_files(spark, input_dir), expected)


def test_infers_column_types_and_detects_schema_drift(spark, delivery):
    input_dir, contents = delivery
    inferred = []
    for file_id, content in contents.items():
        for name, cells in zip(
            SOURCE_COLUMNS, zip(*parse_valid_cells(content.decode("latin-1")))
        ):
            non_empty = list(filter(None, cells))
            dtype = next(
                k
                for k, pattern in TYPE_PATTERNS.items()
                if all(map(re.compile(pattern).fullmatch, non_empty))
            )
            inferred.append((file_id, name, cells.count(None), dtype))
    type_counts = Counter((name, dtype) for _, name, _, dtype in inferred)
    dominant_types = {
        name: min((-type_counts[name, dtype], dtype) for dtype in TYPE_PATTERNS)[1]
        for name in SOURCE_COLUMNS
    }
    expected = [
        (
            file_id,
            name,
            null_count,
            dtype,
            dominant_types[name],
            dtype != dominant_types[name],
        )
        for file_id, name, null_count, dtype in inferred
    ]
    assert_same_rows(queries.infer_file_schemas(spark, input_dir), expected)


def test_streamed_records_are_routed(spark, delivery):
    input_dir, contents = delivery
    expected = []
    for file_id, content in contents.items():
        for record_no, record in enumerate(parse_csv_records(decoded(content)), 1):
            cells = record_to_cells(record)
            is_valid = re.fullmatch("[1-9][0-9]*", cells[0] or "") and cells[13]
            route = (
                "skipped"
                if len(record) > WIDTH
                else "accepted" if is_valid else "quarantined"
            )
            expected.append(
                (file_id, record_no, len(record), cells[0], cells[3], route)
            )
    assert_same_rows(stream_extract_files(spark, input_dir), expected)


def test_parsing_random_text_matches_python_csv_reader(spark):
    """The inputs include unclosed quotes and text after a closing quote."""
    rng = random.Random(3)
    texts = [
        "header\n" + "".join(rng.choices(["a", '"', '"', "\t", "\n", "\r\n"], k=12))
        for _ in range(3000)
    ]
    files_df = make_files_df(
        spark, {file_id: text.encode() for file_id, text in enumerate(texts)}
    )
    expected = [
        (file_id, *cells)
        for file_id, text in enumerate(texts)
        for cells in parse_valid_cells(text)
    ]
    assert_same_rows(
        delimited.parse_valid_rows(delimited.split_records(files_df)), expected
    )


def test_reading_large_files_in_splits_matches_whole_file_parsing(
    spark, tmp_path, configure
):
    rng = random.Random(2)
    multiline_fields = [*FIELDS, '"\n\n\n\n"', '"\n""\n\t\n"', '"x\n"']
    contents = {
        "a small.csv": generate_ragged_text(rng, 5).encode(),
        "b.csv": generate_ragged_text(
            rng, 9000, multiline_fields, widths=(0, 1, 2, 3, 16)
        ).encode(),
        "c.csv": f'{HEADER}\n1\t"{"line\n" * 13000}"\n2\tpÃ£o\n{"3\n" * 5000}4\té'.encode(
            "latin-1"
        ),
        "d.csv": (HEADER + '\n"' * 20000).encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20001",
            "spark.sql.sources.binaryFile.maxLength": "10000",
        }
    )

    records_df = delimited.scan_records(
        Folder(spark, str(tmp_path)), TAB_AUTODETECT, whole_file_bytes=10_000
    )

    valid_rows = [
        (n, *cells)
        for n, content in enumerate(contents.values(), 1)
        for cells in parse_valid_cells(decoded(content))
    ]
    assert_same_rows(
        delimited.parse_numbered_rows(records_df),
        [(n, *cells) for n, cells in enumerate(valid_rows, 1)],
    )


@pytest.mark.parametrize("separator", [";", "|"])
def test_separator_and_encoding_are_configurable(spark, tmp_path, separator):
    source_row = row(1, "5", objectocontrato="€\t;|")
    (tmp_path / "extract.txt").write_bytes(
        make_text_file([source_row], "utf-8", separator)
    )
    dialect = Dialect(separator, "UTF-8")
    df = delimited.with_fields(
        delimited.scan_records(Folder(spark, str(tmp_path)), dialect), dialect
    )
    assert_same_rows(
        df.select(*SOURCE_COLUMNS), [[source_row[name] for name in SOURCE_COLUMNS]]
    )


@pytest.mark.parametrize("separator", ["", "ab", '"', "\n", "§"])
def test_rejects_invalid_separators(separator):
    with pytest.raises(ValueError, match="separator"):
        Dialect(separator)


def test_missing_or_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Folder(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Folder(spark, str(tmp_path / "absent"))

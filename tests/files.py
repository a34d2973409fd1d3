"""Builders for small test source files, and simple, unoptimized reference parsers."""

import csv
import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tenderloom.layout import MISSING_TOKENS, SOURCE_COLUMNS
from tenderloom.sources.tables import FILES_SCHEMA
from tests.support import frame, load_table

WIDTH = len(SOURCE_COLUMNS)
HEADER = "\t".join(SOURCE_COLUMNS)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_file_rows(contents):
    """Build rows for a files table from a mapping of file ID to content."""
    return [
        {
            "file_id": file_id,
            "file_name": f"file-{file_id}",
            "received_at": datetime(2024, 1, 1),
            "file_bytes": content,
        }
        for file_id, content in contents.items()
    ]


def load_files(data_dir, table):
    """Load a files table as a mapping of file ID to content, sorted by ID."""
    return dict(
        sorted(
            (file["file_id"], file["file_bytes"])
            for file in load_table(data_dir, table)
        )
    )


def make_files_df(spark, contents):
    return frame(spark, make_file_rows(contents), FILES_SCHEMA)


def make_text_file(rows, encoding="latin-1", separator="\t"):
    """Serialize rows as a well-formed delimited extract file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, SOURCE_COLUMNS, extrasaction="ignore", delimiter=separator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode(encoding)


def decoded(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


def parse_csv_records(text, separator="\t"):
    """Parse records with Python's `csv` reader, skipping the header and blank lines."""
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if record
    ][1:]


def record_to_cells(record):
    padded = (list(record) + [""] * WIDTH)[:WIDTH]
    return tuple(None if field in MISSING_TOKENS else field for field in padded)


def parse_valid_cells(text):
    return [
        record_to_cells(record)
        for record in parse_csv_records(text)
        if len(record) <= WIDTH
    ]


def workbook(sheet_data, shared_strings="", properties=""):
    """Build a workbook whose first tab is stored as `sheet2.xml`. Styles 1 and 2 are dates; style 3 is numeric."""

    def build_relationships_xml(*entries):
        tags = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIP_TYPES_URI}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships {_RELATIONSHIPS_XMLNS}>{''.join(tags)}</Relationships>"

    def build_sheet_xml(rows):
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_relationships_xml(
            ("r1", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}">{properties}'
        '<sheets><sheet name="Data" sheetId="2" r:id="r2"/>'
        '<sheet name="Notes" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("r1", "worksheet", "worksheets/sheet1.xml"),
            ("r2", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("r3", "styles", "styles.xml"),
            ("r4", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml('<row r="2"><c><v>0</v></c></row>'),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_data),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows, header=SOURCE_COLUMNS):
    """Build a workbook with the header and rows stored as inline strings."""
    lines = [header, *([row[name.lower()] or "" for name in header] for row in rows)]
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return workbook(
        "".join(
            f"<row>{''.join(cell.format(html.escape(text)) for text in line)}</row>"
            for line in lines
        )
    )


def parse_sheet_cells(content):
    """Return the first sheet's cells by row number, using regexes that only support the generated workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    first_rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet = parts[
        "xl/"
        + re.search(
            f'Id="{first_rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    rows = {}
    for column, row_number, attributes, markup in re.findall(
        r'<c r="([A-O])(\d+)"([^>]*)>(.*?)</c>', sheet, re.DOTALL
    ):
        text = extract_text(markup)
        if 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif " s=" in attributes:
            text = str(date(1899, 12, 30) + timedelta(int(text)))
        elif not attributes:
            text = f"{Decimal(text).normalize():f}"
        if text and row_number != "1":
            rows.setdefault(int(row_number), [""] * WIDTH)[
                ord(column) - ord("A")
            ] = text
    return {row_number: record_to_cells(cells) for row_number, cells in rows.items()}

"""Opening one workbook inside a task. The format is SpreadsheetML (ECMA-376), a zip archive of XML parts."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse

# The ids of the built-in number formats that show a date.
_BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
# Quoted text, bracketed options and escaped characters in a format code, none of which is a date part.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_PARTS = re.compile(r"[dy]|mmm", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Sheet:
    """One sheet of a workbook, counted in its own tab order. Damaged files raise on opening or while being read."""

    def __init__(self, content: bytes, sheet: int = 0) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        book_path = self._linked_parts("")["officeDocument"]
        book = self._xml(book_path)
        parts = self._linked_parts(book_path)
        self._namespace = book.tag.removesuffix("workbook")
        tab = book.findall("{*}sheets/{*}sheet")[sheet]
        self._sheet = parts[
            {name.rpartition("}")[2]: value for name, value in tab.items()}["id"]
        ]
        self._counts_from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.findall("{*}workbookPr")
        )
        strings = (
            self._xml(parts["sharedStrings"]).findall("{*}si")
            if "sharedStrings" in parts
            else []
        )
        self._strings = [self._text(item) for item in strings]
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Each row's number and its non-empty cells as text, by column position from 0."""
        row_tag = f"{self._namespace}row"
        cell_tag = f"{self._namespace}c"
        number = 0
        for _, element in iterparse(self._archive.open(self._sheet)):
            if element.tag != row_tag:
                continue
            number = int(element.get("r", number + 1))
            cells, position = {}, -1
            for cell in element.findall(cell_tag):
                position = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else position + 1
                )
                if text := self._cell_text(cell):
                    cells[position] = text
            element.clear()
            yield number, cells

    def _cell_text(self, cell: Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._namespace}is")))
        value = cell.findtext(f"{self._namespace}v")
        if not value:
            return None
        match kind:
            case "s":
                return self._strings[int(value)]
            case "b":
                return "TRUE" if value == "1" else "FALSE"
            case "d":
                return value.partition("T")[0]
            case "n":
                return (
                    self._date(value)
                    if cell.get("s", "0") in self._date_styles
                    else _format_decimal(value)
                )
        return value

    def _text(self, item: Element) -> str:
        """Plain text, or formatted runs joined. Phonetic hints are not part of it."""
        holders = (item, *item.findall(f"{self._namespace}r"))
        text = "".join(holder.findtext(f"{self._namespace}t", "") for holder in holders)
        return _ESCAPED_CHARACTER.sub(lambda escape: chr(int(escape[1], 16)), text)

    def _date(self, value: str) -> str:
        serial = float(value)
        # The 1900 system counts a 29 February 1900 that never was, which moves its origin for all later days.
        origin = (
            date(1904, 1, 1)
            if self._counts_from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        try:
            return (origin + timedelta(days=serial)).isoformat()
        except OverflowError:
            return _format_decimal(value)

    def _xml(self, path: str) -> Element:
        return fromstring(self._archive.read(path))

    def _linked_parts(self, path: str) -> dict[str, str]:
        """The paths of the parts that a part links to, both by link id and by kind."""
        folder, name = posixpath.split(path)
        parts = {}
        for link in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, link.attrib["Target"])
            ).lstrip("/")
            parts[link.attrib["Id"]] = parts[
                posixpath.basename(link.attrib["Type"])
            ] = target
        return parts


def _date_styles(styles: Element) -> set[str]:
    shows_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.attrib["formatCode"])
        shows_date[int(custom.attrib["numFmtId"])] = bool(_DATE_PARTS.search(code))
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, number_format in enumerate(formats)
        if shows_date.get(number_format)
    }


def _parse_column_index(address: str) -> int:
    position = 0
    for letter in address.rstrip("0123456789"):
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


def _format_decimal(value: str) -> str:
    """The shortest decimal for a stored number: Excel writes 1234.56 as 1234.5599999999999."""
    if value.isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")

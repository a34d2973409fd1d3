"""Expressions for parsing delimited text into records and fields.

Spark's CSV source cannot tell short records from long ones, takes one encoding for all files, and reads a file with
quoted line breaks in a single task. These expressions avoid those limits and also work on files stored in a table.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.encoding import LATIN_1, UTF_8
from tenderloom.functions.text import ColumnOrName, as_column, fully_matches
from tenderloom.layout import MISSING_TOKENS

DETECT_ENCODING = "detect"
# Large files are split on the line feed byte, so only ASCII-compatible encodings work for all file sizes.
ENCODINGS = (LATIN_1, UTF_8, "US-ASCII")

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """The separator and encoding of a delimited file.

    `DETECT_ENCODING` selects UTF-8 if the whole file is valid UTF-8, and Latin-1 otherwise.

    Records end at LF or CRLF. A field that starts with a double quote runs to its closing quote and may contain
    separators, line breaks and doubled quotes. Any other quote is treated as literal text.
    """

    separator: str = "\t"
    encoding: str = LATIN_1

    def __post_init__(self) -> None:
        if len(self.separator.encode()) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"The separator must be one ASCII character, not a quote or line end: {self.separator!r}"
            )
        if self.encoding != DETECT_ENCODING and self.encoding.upper() not in ENCODINGS:
            raise ValueError(
                f"The encoding must be {', '.join(ENCODINGS)} or {DETECT_ENCODING}, not {self.encoding!r}"
            )

    def decode(self, content: ColumnOrName, file_is_utf8: Column) -> Column:
        """Decode file bytes to text. With an explicit encoding, invalid bytes fail the job."""
        if self.encoding != DETECT_ENCODING:
            return F.decode(content, self.encoding)
        return F.when(file_is_utf8, as_column(content).cast("string")).otherwise(
            F.decode(content, LATIN_1)
        )

    def records(self, text: ColumnOrName) -> Column:
        """Split text into records, dropping line terminators and empty lines."""
        record_pattern = (
            rf"({self._field}(?:{self._separator}{self._field})*+)(?:\r?\n|\z)"
        )
        return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")

    def ends_inside_quotes(self, text: ColumnOrName) -> Column:
        """Check whether text that starts at a record boundary ends inside a quoted field."""
        closed_field_pattern = (
            rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{self._separator}\n]*+'
        )
        return ~fully_matches(
            text,
            rf"{closed_field_pattern}(?:[{self._separator}\n]{closed_field_pattern})*+",
        )

    def field_count(self, record: ColumnOrName) -> Column:
        """Count the fields in a record, including empty ones."""
        record = as_column(record)
        separator_count = F.octet_length(record) - F.octet_length(
            F.replace(record, F.lit(self.separator))
        )
        return (
            F.when(record.contains('"'), F.size(self._raw_fields(record)))
            .otherwise(separator_count + 1)
            .cast("bigint")
        )

    def fields(self, record: ColumnOrName) -> Column:
        """Split a record into unquoted field values, converting missing-value tokens to null."""
        return F.transform(
            self.texts(record),
            lambda value: F.when(~value.isin(*MISSING_TOKENS), value),
        )

    def texts(self, record: ColumnOrName) -> Column:
        """Split a record into unquoted, non-null field strings."""

        def unquote(field: Column) -> Column:
            quoted_text, trailing_text = (
                F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
                for group in (1, 2)
            )
            value = F.concat(
                F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text
            )
            return F.when(field.startswith('"'), value).otherwise(field)

        record = as_column(record)
        unquoted_fields = F.transform(self._raw_fields(record), unquote)
        return F.when(record.contains('"'), unquoted_fields).otherwise(
            F.split(record, self._separator)
        )

    def _raw_fields(self, record: Column) -> Column:
        prefixed_record = F.concat(F.lit(self.separator), record)
        return F.regexp_extract_all(
            prefixed_record, F.lit(f"{self._separator}({self._field})"), 1
        )

    @property
    def _separator(self) -> str:
        return self.separator if self.separator.isalnum() else f"\\{self.separator}"

    @property
    def _field(self) -> str:
        return (
            rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^{self._separator}\r\n]++|\r(?!\n))*+'
        )


TAB_LATIN_1 = Dialect()
TAB_AUTODETECT = Dialect(encoding=DETECT_ENCODING)

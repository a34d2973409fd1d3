"""Expressions for parsing composite cells and for fuzzy text matching."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.layout import LEVEL_DELIMITER, LIST_DELIMITER, NAME_DELIMITER

ColumnOrName = Column | str

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãéêíóôõúüç"
_UNACCENTED = "aaaaeeiooouuc"


def as_column(cell: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(cell) if isinstance(cell, str) else cell


def fully_matches(cell: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole cell matches the pattern. Unlike `$`, this does not ignore a trailing line break."""
    return as_column(cell).rlike(rf"\A(?:{pattern})\z")


def blank_to_null(cell: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    cell = as_column(cell)
    return F.when(cell != "", cell)


def null_to_blank(cell: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(cell, F.lit(""))


def code_of(cell: ColumnOrName, *, delimiter: str = NAME_DELIMITER) -> Column:
    """Extract the code from `code - name`: the text before the first delimiter, or the whole cell if there is none."""
    return F.substring_index(cell, delimiter, 1)


def name_of(cell: ColumnOrName, *, delimiter: str = NAME_DELIMITER) -> Column:
    """Extract the name from `code - name`: all text after the first delimiter, or null if there is no delimiter."""
    delimiter_pos = F.instr(cell, delimiter)
    return F.when(delimiter_pos > 0, F.substr(cell, delimiter_pos + len(delimiter)))


def list_items(cell: ColumnOrName, *, delimiter: str = LIST_DELIMITER) -> Column:
    """Split a delimited list into an array, preserving order, empty items and duplicates."""
    cell = as_column(cell)
    # Skip `split` where possible: most lists have one item, and it recompiles its pattern for every row.
    return F.when(cell.contains(delimiter), F.split(cell, re.escape(delimiter))).when(
        cell.isNotNull(), F.array(cell)
    )


def listed_codes(cell: ColumnOrName) -> Column:
    """Return the distinct non-empty codes in a list of `code - name` items, in order of first occurrence."""
    codes = F.transform(list_items(null_to_blank(cell)), lambda item: code_of(item))
    return F.array_remove(F.array_distinct(codes), "")


def hierarchy_pieces(cell: ColumnOrName) -> Column:
    """Split a `country, district, municipality` path into levels. Access them with `F.get`, as any may be missing."""
    return F.split(cell, LEVEL_DELIMITER)


def fold(text: ColumnOrName) -> Column:
    """Normalise text by lowercasing it and stripping Portuguese accents."""
    return F.translate(F.lower(text), _ACCENTED, _UNACCENTED)


def words(text: ColumnOrName) -> Column:
    """Return the distinct alphanumeric tokens in the normalised text."""
    return F.array_distinct(F.regexp_extract_all(fold(text), F.lit("[a-z0-9]+"), 0))


def contains_all_words(text: ColumnOrName, query: str) -> Column:
    """Check whether the text contains every token of `query`, as defined by `words`.

    The regex matches accented variants directly, so the text does not need its accents stripped.
    """
    accent_map = dict(zip(_ACCENTED, _UNACCENTED, strict=True))
    word_char_pattern = f"[a-z0-9{_ACCENTED}]"

    def build_char_class(letter: str) -> str:
        return f"[{letter}{''.join(accented for accented, base in accent_map.items() if base == letter)}]"

    matches_all = F.isnotnull(text)
    for word in re.findall(
        "[a-z0-9]+", query.lower().translate(str.maketrans(accent_map))
    ):
        matches_all &= F.lower(text).rlike(
            f"(?<!{word_char_pattern}){''.join(map(build_char_class, word))}(?!{word_char_pattern})"
        )
    return matches_all


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) in the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated and in order, or '' if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )

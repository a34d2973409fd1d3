"""Charset detection for files with no declared encoding, and repair of mojibake (UTF-8 decoded as Latin-1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, as_column, fully_matches

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# Well-formed UTF-8 multi-byte sequences (RFC 3629), with each byte interpreted as a Latin-1 character.
_MULTI_BYTE_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_ASCII_RUN = r"[\x00-\x7F]*+"
_MOJIBAKE_PATTERN = (
    f"{_ASCII_RUN}(?:(?:{'|'.join(_MULTI_BYTE_SEQUENCES)}){_ASCII_RUN})++"
)


def is_utf8(content: ColumnOrName) -> Column:
    """Check whether the entire byte sequence is valid UTF-8."""
    return F.is_valid_utf8(as_column(content).cast("string"))


def charset_of(content: ColumnOrName) -> Column:
    """Return the narrowest charset that can decode all the bytes: 'ascii', 'utf-8' or 'latin-1'."""
    is_single_byte = F.length(as_column(content).cast("string")) == F.length(content)
    return (
        F.when(~is_utf8(content), "latin-1")
        .when(is_single_byte, "ascii")
        .otherwise("utf-8")
    )


def is_mojibake(text: ColumnOrName) -> Column:
    """Check whether the text is non-ASCII UTF-8 decoded as Latin-1, such as 'pÃ£o' for 'pão'."""
    return fully_matches(text, _MOJIBAKE_PATTERN)


def ungarble(text: ColumnOrName) -> Column:
    """Repair mojibake, including text that was mis-decoded more than once. Correct text is returned unchanged.

    Each mis-decoding at least doubles the non-ASCII characters, so n characters need at most log2(n) repair passes.
    """

    def repair_once(acc: Column, _pass_no: Column) -> Column:
        return F.when(
            is_mojibake(acc), F.encode(acc, LATIN_1).cast("string")
        ).otherwise(acc)

    text = as_column(text)
    passes = F.sequence(F.lit(1), F.ceil(F.log2(F.length(text))))
    return F.when(is_mojibake(text), F.aggregate(passes, text, repair_once)).otherwise(
        text
    )

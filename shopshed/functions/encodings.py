"""Encoding detection and decoding for text files exported from spreadsheets.

A byte order mark (BOM) identifies UTF-8 or UTF-16. A file without one is read as UTF-8 if it is entirely valid UTF-8,
and as Windows-1252 otherwise. Accented text in another encoding is almost never valid UTF-8.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    isnotnull,
    lit,
    substr,
    substring,
    translate,
    when,
)

# Spark decodes Latin-1 but not Windows-1252. They differ only in these bytes, a few of which are undefined.
_WINDOWS_CHARACTERS = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
LATIN_1_SOURCE_CHARS = "".join(
    latin1_char
    for latin1_char, cp1252_char in _WINDOWS_CHARACTERS.items()
    if cp1252_char
)
CP1252_TARGET_CHARS = "".join(_WINDOWS_CHARACTERS.values())
CP1252_UNDEFINED_CHARS = "".join(
    latin1_char
    for latin1_char, cp1252_char in _WINDOWS_CHARACTERS.items()
    if not cp1252_char
)

# Magic bytes of ZIP-based and legacy binary workbooks.
WORKBOOK_SIGNATURES = (b"PK\x03\x04", b"\xd0\xcf\x11\xe0")
# Byte patterns matching complete UTF-16 code units with correctly paired surrogates.
VALID_UTF_16LE_PATTERN = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
VALID_UTF_16BE_PATTERN = r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z"
ALTERNATING_NUL_PATTERN = r"\A(?:(?:[^\x00]\x00){3}|(?:\x00[^\x00]){3})"


def detect_encoding(content: Column) -> Column:
    """Detect the encoding of binary content: ``utf-8``, ``utf-16`` or ``windows-1252``."""
    is_utf_8 = _starts_with_any(content, codecs.BOM_UTF8) | is_valid_utf8(
        content.cast("string")
    )
    is_utf_16 = _starts_with_any(content, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    return when(is_utf_16, "utf-16").when(is_utf_8, "utf-8").otherwise("windows-1252")


def get_decoding_error(content: Column, encoding: Column) -> Column:
    """Return an error code if the content is not valid text in its detected encoding, otherwise null."""
    latin1_text = decode(content, "ISO-8859-1")
    return (
        when(_starts_with_any(content, *WORKBOOK_SIGNATURES), "workbook_not_text")
        .when(
            _starts_with_any(content, codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
            "unsupported_utf_32",
        )
        .when(
            _starts_with_any(content, codecs.BOM_UTF8)
            & ~is_valid_utf8(content.cast("string")),
            "invalid_utf_8",
        )
        .when(
            _starts_with_any(content, codecs.BOM_UTF16_LE)
            & ~latin1_text.rlike(VALID_UTF_16LE_PATTERN),
            "invalid_utf_16",
        )
        .when(
            _starts_with_any(content, codecs.BOM_UTF16_BE)
            & ~latin1_text.rlike(VALID_UTF_16BE_PATTERN),
            "invalid_utf_16",
        )
        .when(latin1_text.rlike(ALTERNATING_NUL_PATTERN), "utf_16_without_mark")
        .when(
            (encoding == "windows-1252")
            & latin1_text.rlike(f"[{CP1252_UNDEFINED_CHARS}]"),
            "invalid_windows_1252",
        )
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode the content and strip its BOM. Return null if ``get_decoding_error`` reports an error."""

    def strip_bom(bom: bytes) -> Column:
        return substr(content, lit(len(bom) + 1))

    return (
        when(isnotnull(get_decoding_error(content, encoding)), None)
        .when(
            _starts_with_any(content, codecs.BOM_UTF8),
            strip_bom(codecs.BOM_UTF8).cast("string"),
        )
        .when(
            _starts_with_any(content, codecs.BOM_UTF16_LE),
            decode(strip_bom(codecs.BOM_UTF16_LE), "UTF-16LE"),
        )
        .when(
            _starts_with_any(content, codecs.BOM_UTF16_BE),
            decode(strip_bom(codecs.BOM_UTF16_BE), "UTF-16BE"),
        )
        .when(encoding == "utf-8", content.cast("string"))
        .otherwise(
            translate(
                decode(content, "ISO-8859-1"), LATIN_1_SOURCE_CHARS, CP1252_TARGET_CHARS
            )
        )
    )


def _starts_with_any(content: Column, *prefixes: bytes) -> Column:
    """Check whether the content starts with any of the prefixes, which must all be the same length."""
    return F.hex(substring(content, 1, len(prefixes[0]))).isin(
        [prefix.hex().upper() for prefix in prefixes]
    )

"""Delimiter detection for spreadsheet exports.

Spreadsheet applications write commas or semicolons depending on locale, and tabs when saving Unicode text, so files
exported from different machines rarely share one delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

# Ordered from most to least likely to appear unquoted inside a field.
DELIMITERS = (",", ";", "\t")
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# Spreadsheets treat a first line such as "sep=;" as a directive, not a data row.
SEP_DIRECTIVE_PATTERN = r"(?i)\Asep=([^\"\r\n])(?:\r\n|\n|\r)"


def detect_delimiter(text: Column) -> Column:
    """Return the ``sep=`` delimiter if declared, otherwise the header delimiter found unquoted on the most lines.

    Names and decimal numbers contain commas far more often than semicolons or tabs, so ties go to the rarer character.
    For the same reason, a single-column file is treated as tab-delimited.
    """
    unquoted_text = regexp_replace(text, QUOTED_FIELD_PATTERN, "")
    header = regexp_extract(unquoted_text, r"\A[^\r\n]*+", 0)

    def score_delimiter(rarity: int, delimiter: str) -> Column:
        line_count = when(
            header.contains(delimiter),
            regexp_count(unquoted_text, lit(rf"{delimiter}[^\r\n]*+")),
        ).otherwise(0)
        return struct(
            line_count.alias("lines"),
            lit(rarity).alias("rarity"),
            lit(delimiter).alias("delimiter"),
        )

    best_delimiter = greatest(
        *(score_delimiter(*entry) for entry in enumerate(DELIMITERS))
    )["delimiter"]
    return when(
        text.rlike(SEP_DIRECTIVE_PATTERN),
        regexp_extract(text, SEP_DIRECTIVE_PATTERN, 1),
    ).otherwise(best_delimiter)


def strip_sep_directive(text: Column) -> Column:
    """Remove the leading ``sep=`` directive, if present."""
    return regexp_replace(text, SEP_DIRECTIVE_PATTERN, "")

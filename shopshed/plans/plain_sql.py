"""What each job computes, restated as plain SQL for DuckDB.

The statements are deliberately naive: they compare all pairs, use windows freely and rerun the model for every
variant. That makes them easy to read as definitions, and an independent check of the jobs. They sit in the
``sql`` folders beside the jobs, and read the input tables by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from shopshed.functions.geo import EARTH_RADIUS_M

# Shorthands that the files may call on plain column names.
MACROS = {
    "metres": "(2 * {radius} * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))".format(
        radius=EARTH_RADIUS_M,
        h="sin(radians({3} - {1}) / 2) ** 2 + cos(radians({1})) * cos(radians({3})) * sin(radians({2} - {0}) / 2) ** 2",
    ),
    # DuckDB would round a double by its binary value. By way of text, 1.005 gives 1.01 as it does on paper.
    "half_away": "round({0}::VARCHAR::DECIMAL(38, 20), {1})::VARCHAR::DOUBLE",
    "finite": "(CASE WHEN isfinite({0}) THEN {0} END)",
    "within": "(CASE WHEN abs({0}) <= {1} THEN {0} END)",
    "number": r"(CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END)",
}


@cache
def statement_files() -> dict[str, Path]:
    """The SQL files of the package, by name."""
    return {
        path.stem: path
        for path in sorted(Path(__file__).parents[1].glob("*/sql/**/*.sql"))
    }


@cache
def plain_sql(name: str) -> str:
    """One self-contained statement. In the files, ``$other`` stands for the statement of that name."""

    def call(match: re.Match[str]) -> str:
        return MACROS[match[1]].format(*match[2].split(", "))

    text = re.sub(
        rf"\b({'|'.join(MACROS)})\(([^()]*)\)",
        call,
        statement_files()[name].read_text(encoding="utf-8"),
    )
    return re.sub(r"\$(\w+)", lambda match: f"(\n{plain_sql(match[1])})", text)

"""Fixed spatial grid for block storage: one-degree tiles, each divided into 64 by 64 cells.

Cell rows are indexed from the south pole and columns from the antimeridian. The expressions are SQL strings because the
SQL functions must use the same cell numbering as the stored blocks.
"""

CELLS_PER_DEGREE = 64


def row_sql(lat: str) -> str:
    """Return SQL for the grid row index of a latitude."""
    return f"floor(({lat} + 90) * {CELLS_PER_DEGREE})"


def column_sql(lon: str) -> str:
    """Return SQL for the grid column index of a longitude. It does not wrap at the antimeridian in either direction."""
    return f"floor(({lon} + 180) * {CELLS_PER_DEGREE})"


def tile_sql(row: str, column: str) -> str:
    """Return SQL for the index of the tile containing a cell."""
    tile_column = f"pmod({column}, {360 * CELLS_PER_DEGREE}) div {CELLS_PER_DEGREE}"
    return f"int({row} div {CELLS_PER_DEGREE} * 360 + {tile_column})"


def cell_sql(row: str, column: str) -> str:
    """Return SQL for the index of a cell within its tile."""
    return f"int({row} % {CELLS_PER_DEGREE} * {CELLS_PER_DEGREE} + pmod({column}, {CELLS_PER_DEGREE}))"


# Tile and cell index expressions for rows with ``lon`` and ``lat`` columns.
TILE_SQL, CELL_SQL = (
    build_sql(row_sql("lat"), column_sql("lon")) for build_sql in (tile_sql, cell_sql)
)

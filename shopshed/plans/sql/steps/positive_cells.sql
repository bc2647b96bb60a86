SELECT * EXCLUDE (cell) FROM $matrix_cells WHERE weight > 0

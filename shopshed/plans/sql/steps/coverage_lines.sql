SELECT * FROM $coverage_matrix

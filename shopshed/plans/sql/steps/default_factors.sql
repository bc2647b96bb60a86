SELECT * FROM $factor_sheet

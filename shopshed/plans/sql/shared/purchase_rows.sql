SELECT DISTINCT * FROM receipts WHERE isfinite(amount) AND amount > 0

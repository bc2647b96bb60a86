WITH candidates AS (SELECT scenario_id, store FROM $load_sites)
SELECT * FROM $report_rows

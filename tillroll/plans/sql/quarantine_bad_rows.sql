WITH raw AS (FROM raw_sales)
SELECT * EXCLUDE (real_date, amount, reason), reason AS quarantine_reason
FROM ($judged_lines)
WHERE reason IS NOT NULL

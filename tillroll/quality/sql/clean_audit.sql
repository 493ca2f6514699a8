WITH raw AS (FROM raw_sales)
SELECT count(*) AS final_rows,
       count(*) FILTER (customer_id = 'ANONYMOUS') AS anonymous_rows,
       count(*) FILTER (revenue_mismatch) AS mismatch_rows
FROM ($cleaned_lines)

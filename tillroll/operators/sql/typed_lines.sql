-- The "data_lines", typed or marked as corrupt.
SELECT file_key,
       cell[1] AS order_id, cell[2] AS order_date, cell[3] AS customer_id, cell[4] AS product_name,
       cell[5] AS category, cell[6] AS region, cell[7]::INTEGER AS quantity,
       cell[8]::DOUBLE AS unit_price, cell[9]::INTEGER AS discount_pct, cell[10]::DOUBLE AS revenue,
       cell[11] AS payment_mode,
       if(cell IS NULL, line_text, NULL) AS corrupt_record
FROM (
    SELECT *,
           CASE WHEN len(fields) = 11
                 AND list_bool_and([
                     it = '' OR (it SIMILAR TO '[+-]?\d+' AND try_cast(it AS INTEGER) IS NOT NULL)
                     FOR it IN [fields[7], fields[9]]
                 ])
                 AND list_bool_and([
                     it SIMILAR TO '([+-]?(\d+\.?\d*|\.\d+))?' FOR it IN [fields[8], fields[10]]
                 ])
                THEN [nullif(it, '') FOR it IN fields]
           END AS cell
    FROM data_lines
)

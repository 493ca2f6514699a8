WITH raw AS (SELECT *, 1 AS line FROM raw_sales)
SELECT upload_id, object_key,
       count(line) AS raw_rows,
       count(*) FILTER (reason = 'null_order_id') AS null_order_id,
       count(*) FILTER (reason = 'null_unit_price') AS null_unit_price,
       count(*) FILTER (reason = 'negative_unit_price') AS negative_unit_price,
       count(*) FILTER (reason = 'null_quantity') AS null_quantity,
       count(*) FILTER (reason = 'zero_or_negative_quantity') AS zero_or_negative_quantity,
       count(*) FILTER (reason = 'invalid_order_date') AS invalid_order_date,
       count(reason) AS quarantined_rows,
       count(line) - count(reason) AS clean_rows,
       count(*) FILTER (reason IS NULL AND unit_price = 0) AS zero_price_rows
FROM ($judged_lines) FULL JOIN uploads USING (upload_id)
GROUP BY ALL

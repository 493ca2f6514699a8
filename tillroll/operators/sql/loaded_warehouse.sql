-- The warehouse after the zone's rows replaced their dates.
FROM warehouse_sales ANTI JOIN zone_sales USING (order_date)
UNION ALL BY NAME
SELECT * EXCLUDE (file_key, processed_at_ns, year, month),
       make_timestamp((processed_at_ns - (processed_at_ns % 1000 + 1000) % 1000) // 1000)
           AS processed_at
FROM zone_sales
WHERE order_date IS NOT NULL

WITH raw AS (FROM raw_sales JOIN uploads USING (upload_id)),
held AS (SELECT *, [order_id, trim(product_name, ' ')] AS line_key FROM warehouse_sales),
incoming AS (
    SELECT *, [order_id, product_name] AS line_key
    FROM ($cleaned_lines)
    QUALIFY rank() OVER (PARTITION BY line_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, revenue_clean, action
FROM (
    SELECT *, 'kept' AS action FROM held ANTI JOIN incoming USING (line_key)
    UNION ALL BY NAME
    SELECT *, 'updated' AS action FROM incoming SEMI JOIN held USING (line_key)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM incoming ANTI JOIN held USING (line_key)
)

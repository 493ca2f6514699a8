-- Each row of "raw" with its real date, its recomputed revenue and the first rule that it breaks.
SELECT *,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE)
       END AS real_date,
       round(unit_price::DECIMAL(30, 6) * quantity * (100 - discount_pct::BIGINT) * 0.01, 2) AS amount,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN unit_price IS NULL THEN 'null_unit_price'
            WHEN unit_price < 0 THEN 'negative_unit_price'
            WHEN quantity IS NULL THEN 'null_quantity'
            WHEN quantity <= 0 THEN 'zero_or_negative_quantity'
            WHEN real_date IS NULL THEN 'invalid_order_date'
       END AS reason
FROM raw

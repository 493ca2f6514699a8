-- The sellable rows of "sales" with tidy text.
SELECT * EXCLUDE (day, revenue_clean, revenue_mismatch) REPLACE (
           coalesce(customer_id, 'ANONYMOUS') AS customer_id,
           trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category,
           $title_cased_region AS region
       ),
       revenue_clean AS revenue,
       date_trunc('month', order_date)::DATE AS order_month
FROM sales
WHERE order_id IS NOT NULL AND unit_price > 0 AND quantity > 0

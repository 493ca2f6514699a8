WITH raw AS ($typed_records),
batch AS ($cleaned_lines),
sales AS (FROM warehouse_sales ANTI JOIN batch USING (order_date) UNION ALL BY NAME FROM batch),
staged AS (SELECT * EXCLUDE (month) FROM ($staged_lines))
SELECT mart AS dataset, row_count, revenue,
       len([gap FOR gap IN gaps IF gap > 0])::INTEGER AS failed_tests
FROM ($mart_totals)
UNION ALL
SELECT 'quarantine', count(reason), NULL, 0 FROM ($judged_lines)
UNION ALL
SELECT 'zone', count(*), sum(revenue_clean::DECIMAL(28, 2))::DOUBLE, 0 FROM batch
UNION ALL
SELECT 'warehouse', count(*), sum(revenue_clean::DECIMAL(28, 2))::DOUBLE,
       (count(order_id) < count(*))::INTEGER + (count(unit_price) < count(*))::INTEGER
FROM sales
UNION ALL
SELECT 'stg_sales', count(*), $exact_revenue::DOUBLE, 0 FROM staged

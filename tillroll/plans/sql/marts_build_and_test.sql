WITH staged AS ($staged_warehouse),
datasets AS (
    SELECT mart, row_count, tested, gaps FROM ($mart_totals)
    UNION ALL
    SELECT 'warehouse_sales', count(*),
           ['order_id', 'unit_price'], [count(*) - count(order_id), count(*) - count(unit_price)]
    FROM warehouse_sales
)
SELECT mart AS table_name,
       unnest(tested) AS column_name,
       row_count AS checked_rows,
       unnest(gaps) AS failures,
       unnest(gaps) = 0 AS passed
FROM datasets

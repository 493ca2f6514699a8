WITH sales AS (FROM warehouse_sales)
$staged_lines

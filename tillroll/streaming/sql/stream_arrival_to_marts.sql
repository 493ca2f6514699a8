WITH raw AS ($typed_records),
batch AS ($cleaned_lines),
sales AS (FROM warehouse_sales ANTI JOIN batch USING (order_date) UNION ALL BY NAME FROM batch),
staged AS (SELECT * EXCLUDE (month) FROM ($staged_lines))
$dataset_periods

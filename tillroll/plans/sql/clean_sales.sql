WITH raw AS (SELECT * EXCLUDE (upload_id) FROM raw_sales)
$cleaned_lines

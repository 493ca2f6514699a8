-- All datasets by period, built afresh from the uploads in "chosen".
WITH raw AS (FROM raw_sales SEMI JOIN chosen USING (upload_id)),
batch AS ($cleaned_lines),
sales AS (FROM batch),
staged AS (SELECT * EXCLUDE (month) FROM ($staged_lines))
$dataset_periods

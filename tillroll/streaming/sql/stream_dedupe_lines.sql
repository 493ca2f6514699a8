SELECT DISTINCT * EXCLUDE (upload_id) FROM raw_sales

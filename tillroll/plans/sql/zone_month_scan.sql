SELECT * EXCLUDE (file_key) FROM zone_sales WHERE year = 2024 AND month = 1

WITH raw AS (FROM raw_sales JOIN uploads USING (upload_id))
SELECT object_key, real_date AS order_date, upload_id,
       count(*) AS row_count, sum(amount)::DOUBLE AS revenue
FROM ($judged_lines)
WHERE reason IS NULL
GROUP BY object_key, real_date, upload_id, uploaded_at
QUALIFY rank() OVER (PARTITION BY object_key, real_date ORDER BY uploaded_at DESC, upload_id DESC) = 1

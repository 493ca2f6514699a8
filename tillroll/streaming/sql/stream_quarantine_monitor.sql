WITH raw AS (SELECT *, unnest(range(7))::INTEGER AS back FROM raw_sales JOIN uploads USING (upload_id))
SELECT uploaded_at::DATE - back AS window_start,
       count(*) AS row_count,
       count(reason) AS bad_rows,
       count(reason) / count(*) AS bad_share
FROM ($judged_lines)
GROUP BY ALL

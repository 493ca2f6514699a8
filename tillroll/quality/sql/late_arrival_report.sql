WITH raw AS (FROM raw_sales JOIN uploads USING (upload_id)),
lags AS (
    SELECT (uploaded_at::DATE - real_date)::INTEGER AS lag_days,
           count(*) AS row_count,
           count(DISTINCT upload_id) AS upload_count,
           count(DISTINCT real_date) AS date_count
    FROM ($judged_lines)
    WHERE real_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (ORDER BY lag_days) / sum(row_count) OVER () AS arrived_share
FROM lags

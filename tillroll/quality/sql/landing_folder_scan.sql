WITH raw AS (
    SELECT *, regexp_extract(object_key, '^sales/year=(\d{4})/month=(\d\d?)/', ['y', 'm']) AS folder
    FROM raw_sales LEFT JOIN uploads USING (upload_id)
),
folders AS (
    SELECT try_cast(folder.y AS INTEGER) AS landing_year,
           try_cast(folder.m AS INTEGER) AS landing_month,
           date_trunc('month', real_date)::DATE AS order_month,
           count(DISTINCT upload_id) AS upload_count,
           count(*) AS row_count
    FROM ($judged_lines)
    GROUP BY ALL
)
SELECT *, year(order_month) * 100 + month(order_month) <> landing_year * 100 + landing_month AS misfiled
FROM folders

SELECT sale_key,
       count(*) AS row_count,
       count(DISTINCT fact) AS version_count,
       min(order_date) AS first_date,
       max(order_date) AS last_date
FROM fact_history AS fact
GROUP BY sale_key
HAVING count(*) > 1
